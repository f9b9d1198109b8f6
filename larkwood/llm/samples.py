"""Bounded, deterministic samples of labelled documents for single-process model training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, log2, octet_length

from larkwood.functions.chance import random_uniform
from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.scratch import materialize

# Random values are bucketed into log-scale levels, each about 1% the size of all higher levels.
_LEVELS_PER_HALVING = 64

# Per-row overhead added to the text size, so that a byte budget also bounds the row count.
_ROW_BYTES = 256


def get_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return `doc_id` and `label` for documents labelled 0 or 1, dropping those with both."""
    labels_df = labels.select("doc_id", col(label_col).cast("int").alias("label"))
    valid_df = labels_df.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    min_max_aggs = [F.min("label").alias("label"), F.max("label").alias("highest")]
    return (
        valid_df.groupBy("doc_id")
        .agg(*min_max_aggs)
        .filter("label = highest")
        .drop("highest")
    )


def join_label_texts(labels: DataFrame, docs: DataFrame) -> DataFrame:
    """Join labels to documents on `doc_id` and return `label` and `text`."""
    return (
        Lookup(labels)
        .join(docs.select("doc_id", "text"), "doc_id")
        .select("label", "text")
    )


def sample_per_label(
    df: DataFrame, key: str, cost: Column, budget: int, seed: int
) -> DataFrame:
    """Return a stratified sample of distinct (`label`, `key`) rows with total cost within `budget`.

    The budget is split equally across labels. Each label's rows are taken in key hash order, up to
    the last level that fully fits its budget; only the per-level totals are sorted. Rows that cost
    more than a quarter of their label's budget are skipped.
    """
    random_value = random_uniform("training sample", [key], seed)
    level = floor(-log2(1 - random_value) * _LEVELS_PER_HALVING)
    bucketed_df = df.select(
        "label",
        key,
        random_value.alias("draw"),
        level.alias("level"),
        cost.alias("cost"),
    )
    costs = materialize(bucketed_df.drop(key).distinct())
    label_budget = budget / max(costs.select("label").distinct().count(), 1)
    within_row_limit = col("cost") <= label_budget / 4

    level_costs = (
        costs.filter(within_row_limit)
        .groupBy("label", "level")
        .agg(F.sum("cost").alias("cost"))
    )
    cumulative_cost = F.sum("cost").over(
        Window.partitionBy("label").orderBy(desc("level"))
    )
    selected_levels = level_costs.withColumn("spent", cumulative_cost).filter(
        col("spent") <= label_budget
    )
    min_levels = Lookup(
        selected_levels.groupBy("label").agg(F.min("level").alias("lowest"))
    )
    sampled_df = min_levels.join(bucketed_df, "label").filter(
        within_row_limit & (col("level") >= col("lowest"))
    )
    return sampled_df.select("label", key).distinct()


def sample_texts(examples: DataFrame, max_bytes: int, seed: int) -> DataFrame:
    """Sample distinct (`label`, `text`) rows up to `max_bytes` in total, never truncating texts."""
    cost = octet_length("text") + _ROW_BYTES
    return sample_per_label(examples.dropna(), "text", cost, max_bytes, seed)
