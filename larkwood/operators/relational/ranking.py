"""Global and per-group top-N queries, and grand totals for summary tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from larkwood.sources.scratch import materialize


def top_per_group(
    df: DataFrame,
    key: str,
    order: Sequence[Column | str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the top `count` rows of each group, numbered from 1 in `rank_col`.

    Spark applies limits of up to 1,000 on both sides of the shuffle, so each task shuffles at most
    `count` rows for a hot key.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= count)


def top_n_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    count: int,
    rank_col: str,
    ascending: bool = True,
) -> DataFrame:
    """Return the top `count` rows, numbered from 1 in `rank_col`, without a full sort."""
    top_df = df.orderBy(*order, ascending=ascending).limit(count)
    entry = struct(struct(*order).alias("by"), struct(*df.columns).alias("row"))
    sorted_df = top_df.agg(sort_array(collect_list(entry), ascending).alias("entries"))
    ranked_df = sorted_df.select(posexplode("entries").alias("index", "entry"))
    return ranked_df.select((col("index") + 1).alias(rank_col), "entry.row.*")


def with_totals(summary_df: DataFrame, **totals: Column) -> DataFrame:
    """Add global aggregates to every row of `summary_df`, evaluating the input only once."""
    materialized_df = materialize(summary_df)
    totals_struct = struct(*(total.alias(name) for name, total in totals.items()))
    result_df = materialized_df.withColumn(
        "_totals", materialized_df.select(totals_struct).scalar()
    )
    return result_df.select(*summary_df.columns, "_totals.*")
