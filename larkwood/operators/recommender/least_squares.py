"""ALS half step: solve for the user or artist factors while holding the other side fixed.

MLlib's ALS does not support 64-bit ids, warm starts, loss reporting or splitting hot ids. This
implementation does, and is used for all fitting, new-user fold-in and resumable training.

An id's normal equations are a sum over its pairs. Pairs are partitioned into blocks once; each
solve then sends the fixed vectors to the blocks that need them, and a task builds and solves each
block's equations. Hot ids are salted across several blocks, and their partial sums are merged.
"""

import threading
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from larkwood.functions.chance import random_uniform
from larkwood.functions.numbers import sum_or_zero
from larkwood.limits import BLOCK_VECTORS, GROUP_ROWS, compute_task_count
from larkwood.operators.listening.plays import USER_ARTIST_KEY
from larkwood.operators.recommender.delivery import PartitionedPairs, PackedPairBlocks
from larkwood.operators.recommender.equations import Block, NormalEquationSolver
from larkwood.operators.recommender.factors import Factors
from larkwood.operators.recommender.settings import AlsSettings
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.vectors.sums import gram_matrix, sum_vectors
from larkwood.session import run_concurrently
from larkwood.sources.scratch import finished_step, materialize, release_unused

_LEAST_PAIRS_PER_BLOCK = 25_000

# Fewer blocks mean fewer copies of each vector in the shuffle.
_MOST_PAIRS_PER_BLOCK = {PartitionedPairs: 500_000, PackedPairBlocks: 2_500_000}

_SOLUTIONS_PER_BATCH = 10_000

# Models up to this size leave too little intermediate data to justify a garbage collection.
_FEW_VECTORS = 20_000

# `terms` is null for solved ids. Partial sums for salted ids populate only `id` and `terms`.
_SOLUTION = "id bigint, features array<{precision}>, misfit double, penalty double"
_SOLUTION_OR_SHARE = f"{_SOLUTION}, terms array<double>"


def materialize_pairs(plays: DataFrame) -> DataFrame:
    """Aggregate plays to one row per user-artist pair and materialize the result.

    `play_count` is summed. `copies` is the input row count, as duplicates all count in the loss.
    """
    aggregations = [F.sum("play_count").alias("play_count"), count("*").alias("copies")]
    return finished_step(plays.groupBy(*USER_ARTIST_KEY).agg(*aggregations))


def release_training_resources(spark: SparkSession, vectors: int) -> None:
    """Release unused training resources if the model's vector count justifies the cleanup."""
    if vectors > _FEW_VECTORS:
        release_unused(spark)


class HalfStep:
    """Solves for the factors of `target_col` while holding those of `fixed_col` constant."""

    def __init__(self, pairs: DataFrame, target_col: str, fixed_col: str):
        """`pairs` must be the output of `materialize_pairs`."""
        self._pairs = pairs
        self._solved = pairs.schema[target_col]
        self._given = fixed_col
        num_salts = ceil(count("*") / GROUP_ROWS.of(pairs.sparkSession))
        self._hot = Lookup(
            pairs.groupBy(target_col).agg(num_salts.alias("shares")).where("shares > 1")
        )
        self._arrangements = {}
        self._arranging = threading.Lock()

    def _arranged(
        self, kind: type[PartitionedPairs | PackedPairBlocks]
    ) -> PartitionedPairs | PackedPairBlocks:
        """Return the pairs in the block layout `kind`, building and caching it on first use."""
        with self._arranging:
            if kind not in self._arrangements:
                sizing_args = (
                    self._pairs.count(),
                    _LEAST_PAIRS_PER_BLOCK,
                    _MOST_PAIRS_PER_BLOCK[kind],
                )
                num_blocks = compute_task_count(self._pairs.sparkSession, *sizing_args)
                self._arrangements[kind] = kind(self._in_blocks(num_blocks), num_blocks)
            return self._arrangements[kind]

    def _in_blocks(self, blocks: int) -> DataFrame:
        target_col = self._solved.name
        fixed_id = col(self._given)
        salt = coalesce(pmod(xxhash64(fixed_id), "shares"), lit(0))
        return self._hot.join(
            self._pairs.where(fixed_id.isNotNull()), target_col, "left"
        ).select(
            pmod(F.hash(target_col) + salt, lit(blocks)).cast("int").alias("block"),
            fixed_id.cast("long").alias("given"),
            col(target_col).cast("long").alias("id"),
            col("shares").isNotNull().alias("is_split"),
            "play_count",
            "copies",
        )

    def solve(
        self, vectors: Lookup, settings: AlsSettings, precision: str = "double"
    ) -> DataFrame:
        """Return each id's `features` and its loss terms, `misfit` and `penalty`.

        `vectors` holds the fixed side's `features`. Pairs without a fixed vector are ignored. If
        there are too many vectors to broadcast, they are shuffled in at most `precision` (double
        or float), and the solutions are stored in that precision.
        """
        # Each half step rebuilds its broadcast in a single process, so cap it at one block.
        use_broadcast = vectors.is_small and vectors.count <= BLOCK_VECTORS.of(
            self._pairs.sparkSession
        )
        precision = "double" if use_broadcast else precision
        solution_schema, block_result_schema = (
            schema.format(precision=precision)
            for schema in (_SOLUTION, _SOLUTION_OR_SHARE)
        )
        gram = gram_matrix(vectors.table, "features", settings.rank)
        solver = NormalEquationSolver(
            gram, settings, np.float32 if precision == "float" else np.float64
        )
        empty_table = to_arrow_schema(
            StructType.fromDDL(block_result_schema)
        ).empty_table()

        def solve_block(block: Block) -> Iterator[pa.RecordBatch]:
            tables = [empty_table, solver.solve_block(block)]
            solutions = pa.concat_tables(tables, promote_options="default")
            yield from solutions.combine_chunks().to_batches(_SOLUTIONS_PER_BATCH)

        def solve_summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from solver.solve_summed(batch).to_batches()

        fixed_df = vectors.table.select(
            col(self._given).cast("long").alias("given"), "features"
        )
        if precision == "float":
            fixed_df = fixed_df.withColumn(
                "features", col("features").cast("array<float>")
            )
        pair_blocks = self._arranged(
            PartitionedPairs if use_broadcast else PackedPairBlocks
        )
        solutions_df = pair_blocks.solve(
            fixed_df, settings.rank, solve_block, block_result_schema
        )
        if self._hot.count:
            solutions_df = materialize(solutions_df) if use_broadcast else solutions_df
            hot_solutions_df = sum_vectors(solutions_df, "id", "terms").mapInArrow(
                solve_summed, solution_schema
            )
            solutions_df = (
                solutions_df.where("terms IS NULL")
                .drop("terms")
                .unionByName(hot_solutions_df)
            )
        target_id = col("id").cast(self._solved.dataType).alias(self._solved.name)
        return solutions_df.select(target_id, "features", "misfit", "penalty")


class AlsIteration:
    """Runs both ALS half steps. Each iteration solves for all artists, then for all users."""

    def __init__(self, plays: DataFrame):
        self.pairs = materialize_pairs(plays)
        self.for_artists, self.for_users = run_concurrently(
            plays.sparkSession,
            [
                lambda: HalfStep(self.pairs, "artist_id", "user_id"),
                lambda: HalfStep(self.pairs, "user_id", "artist_id"),
            ],
        )

    def random_users(self, settings: AlsSettings) -> Lookup:
        """Return randomly initialized user vectors with approximately unit norm."""
        rank, seed = settings.rank, settings.seed

        def init_feature(index: Column) -> Column:
            return (random_uniform("start", ["user_id", index], seed) - 0.5) * (
                12 / rank
            ) ** 0.5

        features = transform(sequence(lit(0), lit(rank - 1)), init_feature)
        return Lookup(
            self.pairs.select("user_id").distinct().withColumn("features", features)
        )

    def fit(self, settings: AlsSettings) -> Factors:
        """Run all iterations and return the user and artist factors in single precision."""
        solve_artists, solve_users = (
            partial(step.solve, settings=settings, precision="float")
            for step in (self.for_artists, self.for_users)
        )

        def update_factors(
            previous: Lookup, solve_fn: Callable[[Lookup], DataFrame], fixed: Lookup
        ) -> Lookup:
            # A half step reads only the fixed side, so older vectors can be released before it runs.
            previous.forget_rows()
            release_training_resources(
                self.pairs.sparkSession, previous.count + fixed.count
            )
            return previous.revised(solve_fn(fixed))

        artists = Lookup(solve_artists(self.random_users(settings)))
        users = Lookup(solve_users(artists))
        for _ in range(1, settings.iterations):
            artists = update_factors(artists, solve_artists, users)
            users = update_factors(users, solve_users, artists)
        features = col("features").cast("array<float>")
        return Factors(
            *(
                lookup.table.withColumn("features", features)
                for lookup in (users, artists)
            )
        )


def total_loss(users: DataFrame, artists: DataFrame) -> float:
    """Return the total loss after an iteration.

    The users' `misfit` covers every user-artist combination, so artists add only their `penalty`.
    """
    losses_df = users.selectExpr("misfit + penalty AS loss").union(
        artists.select("penalty")
    )
    return losses_df.agg(sum_or_zero("loss")).first()[0]
