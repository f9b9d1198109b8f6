"""Column profiling for feature tables before modelling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    inline,
    lit,
    percentile_approx,
    posexplode,
    row_number,
    stddev_samp,
    struct,
    when,
)

from larkwood.operators.relational.running import running_sums
from larkwood.sources.literals import create_dataframe

# The relative rank error of approximate quantiles is at most 1 / _SKETCH_ACCURACY.
_SKETCH_ACCURACY = 2_000


def _unpivot_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per value, keyed by feature `index`, which is cheaper than a name."""
    return df.select(posexplode(array(*features)).alias("index", "value"))


def profile_columns(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute non-null and null counts, range, mean and sample standard deviation per feature."""
    profiles = (
        _unpivot_features(df, features)
        .groupBy("index")
        .agg(
            F.count("value").alias("present"),
            count_if(col("value").isNull()).alias("missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            avg("value").alias("mean"),
            stddev_samp("value").alias("std_dev"),
        )
    )
    names = create_dataframe(
        df.sparkSession, enumerate(features), "index int, feature string"
    )
    return (
        names.join(profiles, "index", "left")
        .fillna(0, ["present", "missing"])
        .drop("index")
    )


def compute_label_distribution(df: DataFrame, label_col: str) -> DataFrame:
    """Return each non-null label's ascending rank (`position`), count (`rows`) and `share`."""
    counts = df.filter(col(label_col).isNotNull()).groupBy(label_col).count()
    ranked = running_sums(
        counts, None, [label_col], position=lit(1), through=col("count")
    )
    return ranked.select(
        label_col,
        col("position").cast("int"),
        col("count").alias("rows"),
        (col("count") / col("through_total")).alias("share"),
    )


def compute_deciles_by_label(
    df: DataFrame, label_col: str, measures: Sequence[str]
) -> DataFrame:
    """Compute approximate deciles per label and `measure` using mergeable sketches."""
    quantiles = [decile / 10 for decile in range(1, 10)]
    deciles = df.groupBy(label_col).agg(
        *(
            percentile_approx(name, quantiles, _SKETCH_ACCURACY).alias(name)
            for name in measures
        )
    )
    unpivoted = deciles.unpivot(label_col, list(measures), "measure", "deciles")
    exploded = unpivoted.select(
        label_col, "measure", posexplode("deciles").alias("decile", "value")
    )
    return exploded.withColumn("decile", col("decile") + 1)


def build_category_indexes(
    df: DataFrame, features: Sequence[str], max_categories: int
) -> DataFrame:
    """Assign category indexes for each feature with at most `max_categories` distinct values.

    Ordering matches MLlib's `VectorIndexer`: 0 first to preserve sparsity, then ascending.
    Returns `feature`, `value`, `category_index` and the value's row count as `rows`.
    """
    value_counts = _unpivot_features(df, features).groupBy("index", "value").count()
    feature_window = Window.partitionBy("index")
    rank = row_number().over(feature_window.orderBy(col("value") != 0, "value"))
    # One value over the limit is enough to exclude a feature, so no task needs to read more.
    top_values = value_counts.withColumn("place", rank).filter(
        col("place") <= max_categories + 1
    )
    with_cardinality = top_values.withColumn(
        "categories", F.max("place").over(feature_window)
    )
    return with_cardinality.filter(col("categories") <= max_categories).select(
        lit(list(features))[col("index")].alias("feature"),
        "value",
        (col("place") - 1).alias("category_index"),
        col("count").alias("rows"),
    )


def describe_columns(df: DataFrame) -> DataFrame:
    """Return each column's type and row, null and distinct counts, plus numeric range and sum."""

    def build_entry(name: str, dtype: str) -> Column:
        # Large integers lose precision as doubles, so they are also compared as strings.
        text = lit(None) if dtype == "double" else col(name)
        number = lit(None) if dtype == "string" else col(name)
        values = [
            text.cast("string").alias("text"),
            number.cast("double").alias("number"),
        ]
        return struct(lit(name).alias("column_name"), *values)

    entries = df.select(inline(array(*(build_entry(*column) for column in df.dtypes))))
    is_null = col("text").isNull() & col("number").isNull()
    count = col("count")
    count_exprs = {
        "stored_rows": F.sum(count),
        "null_rows": F.sum(when(is_null, count)),
        "distinct_values": count_if(~is_null),
    }
    stats = (
        entries.groupBy(entries.columns)
        .count()
        .groupBy("column_name")
        .agg(
            *(expr.alias(name) for name, expr in count_exprs.items()),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
            F.sum(col("number") * count).alias("total"),
        )
    )
    schema_df = create_dataframe(
        df.sparkSession, df.dtypes, "column_name string, stored_type string"
    )
    return schema_df.join(stats, "column_name", "left").fillna(0, list(count_exprs))
