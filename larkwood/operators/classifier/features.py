"""MLlib input preparation: bounded sampling, vector assembly and label indexing."""

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, posexplode_outer

from larkwood.functions.chance import random_uniform
from larkwood.functions.indicators import all_not_null
from larkwood.limits import MIN_TASKS
from larkwood.operators.classifier.settings import Problem
from larkwood.sources.scratch import materialize

VECTOR_COL = "_vector"
TARGET_COL = "_target"

# Each tree training task sends a histogram per active node, so it needs enough rows to be worth it.
_MOST_ROWS_PER_TASK = 12_000


def sample_training_rows(
    df: DataFrame,
    problem: Problem,
    limit: int | None,
    seed: int,
    concurrent_fits: int = 1,
) -> DataFrame:
    """Materialize up to `limit` rows (all if None), sampled deterministically by key and seed.

    MLlib's sampling depends on partitioning and row order. Both are derived from the keys and row
    count, so a seeded fit is reproducible on any cluster. A higher `concurrent_fits` gives each
    fit fewer partitions.
    """
    row_count = df.count()
    if row_count == 0:
        raise ValueError(f"there are no rows from which to learn {problem.label}")
    limit = row_count if limit is None else limit
    sample = df.select(problem.key, *problem.features, problem.label)
    if row_count > limit:
        random_value = random_uniform("training rows", [problem.key], seed)
        # Pre-filter so that the final merge does not receive `limit` rows from every task.
        sample = (
            sample.filter(random_value * row_count < 2 * limit)
            .orderBy(random_value)
            .limit(limit)
        )
    log2_partitions = math.ceil(
        math.log2(min(row_count, limit) / _MOST_ROWS_PER_TASK / concurrent_fits)
    )
    repartitioned = sample.repartition(max(2**log2_partitions, MIN_TASKS), problem.key)
    return materialize(repartitioned.sortWithinPartitions(problem.key))


def build_assembler(problem: Problem) -> VectorAssembler:
    """Build the stage that assembles the features into `VECTOR_COL`. Nulls become NaN."""
    return VectorAssembler(
        inputCols=list(problem.features), outputCol=VECTOR_COL, handleInvalid="keep"
    )


def explode_vector_entries(df: DataFrame, problem: Problem) -> DataFrame:
    """Return the key, `position` and `value` of each non-zero feature vector entry.

    Rows with a null feature are skipped.
    """
    assembled = build_assembler(problem).transform(
        df.filter(all_not_null(problem.features))
    )
    dense = assembled.select(problem.key, vector_to_array(VECTOR_COL).alias("values"))
    entries = dense.select(
        problem.key, posexplode_outer("values").alias("position", "value")
    )
    return entries.filter("value <> 0")


def label_to_index(problem: Problem) -> Column:
    """Map the label to its zero-based class index."""
    return array_position(lit(list(problem.classes)), col(problem.label)) - 1


def index_to_label(problem: Problem, index: Column) -> Column:
    """Map a predicted class index back to its label."""
    return lit(list(problem.classes))[index.cast("int")]


def with_target(df: DataFrame, problem: Problem) -> DataFrame:
    """Add `TARGET_COL`, the label encoded for MLlib.

    Classes are indexed from 0 and the class count is set in the column metadata, so the model
    outputs one probability per class even if some classes are absent from the training data.
    """
    if not problem.classes:
        return df.withColumn(TARGET_COL, col(problem.label).cast("double"))
    metadata = {"ml_attr": {"type": "nominal", "num_vals": len(problem.classes)}}
    return df.select(
        "*", label_to_index(problem).cast("double").alias(TARGET_COL, metadata=metadata)
    )
