"""Running sums and row positions for groups of any size.

A window function processes each group in a single task. `running_sums` instead range-partitions
the rows, sums within each partition and adds the total of the preceding partitions as an offset.
This costs an extra pass, so `apply_by_group_size` uses it only for hot keys.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    lit,
    sort_array,
    spark_partition_id,
)

from larkwood.functions.text import concat_ordered
from larkwood.limits import GROUP_ROWS
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.spreading import spread
from larkwood.sources.scratch import materialize

Order = Sequence[Column | str]
RunningSums = Callable[..., DataFrame]


def _cumulative_window(window: WindowSpec, order: Order) -> WindowSpec:
    return window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def _assign_range_partitions(rows: DataFrame, order: Order) -> DataFrame:
    """Range-partition by `order` and add the partition id as `_range`.

    The result is materialized because the sampled boundaries could change on recomputation.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("_range", spark_partition_id())
    )


def running_sums_in_task(
    rows: DataFrame, key: str, order: Order, /, **amounts: Column
) -> DataFrame:
    """Compute `running_sums` with a plain window, for groups known to fit in one task."""
    group_window = Window.partitionBy(key)
    running_cols = {
        name: F.sum(value).over(_cumulative_window(group_window, order))
        for name, value in amounts.items()
    }
    total_cols = {
        f"{name}_total": F.sum(value).over(group_window)
        for name, value in amounts.items()
    }
    return rows.withColumns(running_cols | total_cols)


def running_sums(
    rows: DataFrame, key: str | None, order: Order, /, **amounts: Column
) -> DataFrame:
    """Add a running sum `<name>` and a group total `<name>_total` for each amount.

    Sums follow `order` and include the current row. Rows are grouped by non-null `key`, or form a
    single group if `key` is None. `order` must be unique within each group, and amounts must not
    be null.
    """
    if key is None:
        single_group_df = rows.withColumn("_all", lit(0))
        return running_sums(single_group_df, "_all", order, **amounts).drop("_all")

    partitioned_df = _assign_range_partitions(rows, [key, *order])
    # One row per group and range, so the window below sees at most one row per range partition.
    subtotals_df = partitioned_df.groupBy(key, "_range").agg(
        *(F.sum(value).alias(name) for name, value in amounts.items())
    )
    group_window = Window.partitionBy(key)
    subtotal_window = _cumulative_window(group_window, ["_range"])
    offsets_df = subtotals_df.select(
        key,
        "_range",
        *(
            (F.sum(name).over(subtotal_window) - col(name)).alias(f"_{name}")
            for name in amounts
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in amounts),
    )
    partition_window = _cumulative_window(Window.partitionBy(key, "_range"), order)
    running_cols = {
        name: col(f"_{name}") + F.sum(value).over(partition_window)
        for name, value in amounts.items()
    }
    result_df = partitioned_df.join(offsets_df, [key, "_range"], "left").withColumns(
        running_cols
    )
    return result_df.drop("_range", *(f"_{name}" for name in amounts))


def with_position(rows: DataFrame, order: Order, key: str | None = None) -> DataFrame:
    """Add `position`, the zero-based row number within each group."""
    numbered_df = running_sums(rows, key, order, _rows=lit(1))
    return numbered_df.select(*rows.columns, (col("_rows") - 1).alias("position"))


def split_hot_groups(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups of at most `GROUP_ROWS` and larger groups (None if there are none).

    The input is read more than once, so it should be materialized or cheap to compute.
    """
    max_group_rows = GROUP_ROWS.of(rows.sparkSession)
    hot_keys = Lookup(
        rows.groupBy(key).count().filter(col("count") > max_group_rows).select(key)
    )
    if hot_keys.count == 0:
        return rows, None
    return hot_keys.join(rows, key, "anti"), hot_keys.join(rows, key, "semi")


def apply_by_group_size(
    rows: DataFrame, key: str, func: Callable[[DataFrame, RunningSums], DataFrame]
) -> DataFrame:
    """Apply `func(rows, running_sums)`, choosing the running sum implementation by group size."""
    regular_df, hot_df = split_hot_groups(rows, key)
    result_df = func(spread(regular_df, key), running_sums_in_task)
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(func(hot_df, running_sums))
    )


def concat_sorted_values(
    rows: DataFrame, key: str, value_col: str, separator: str
) -> DataFrame:
    """Return each key's row count (`values`) and values concatenated in ascending order (`text`).

    Hot groups are sorted and formatted per range partition, so the final task only concatenates
    the partial strings.
    """
    row_count = count("*").alias("values")
    text = array_join(
        sort_array(collect_list(value_col)).cast("array<string>"), separator
    )
    regular_df, hot_df = split_hot_groups(rows, key)
    result_df = regular_df.groupBy(key).agg(row_count, text.alias("text"))
    if hot_df is None:
        return result_df
    partials_df = (
        _assign_range_partitions(hot_df, [key, value_col])
        .groupBy(key, "_range")
        .agg(row_count, text.alias("text"))
    )
    hot_result_df = partials_df.groupBy(key).agg(
        F.sum("values").alias("values"),
        concat_ordered(col("text"), col("_range"), separator).alias("text"),
    )
    return result_df.unionByName(hot_result_df)
