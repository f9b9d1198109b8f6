"""Incremental updates to artist totals from a stream of alias corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from larkwood.operators.listening.aliases import get_latest_aliases
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize
from larkwood.sources.stored import VersionedTable
from larkwood.sources.tables import SCHEMAS
from larkwood.streaming.feed import Feed, batch_label

_TOTAL_COLUMNS = ("play_rows", "play_total")


class CorrectionStream:
    """Maintains the alias map and corrected artist totals in three tables under one directory.

    `spellings` holds the totals per raw artist id and is written once, so no micro-batch rescans
    the plays. `aliases` holds the latest mapping for each misspelt id, and `totals` the totals per
    corrected artist. A micro-batch reassigns only the totals of the ids it remaps.
    """

    def __init__(self, spark: SparkSession, output: str, plays: DataFrame):
        self._spark = spark
        self._checkpoint = f"{output}/checkpoint"
        self._plays = plays
        self._spellings = VersionedTable(spark, f"{output}/spellings")
        self._aliases = VersionedTable(spark, f"{output}/aliases", keys=["bad_id"])
        self._totals = VersionedTable(spark, f"{output}/totals", keys=["artist_id"])

    def start(self, source: Feed) -> StreamingQuery:
        """Start or resume applying corrections from `source`, which may arrive out of order."""
        self._create_missing_tables()
        writer = source.rows(self._spark, "artist_aliases").writeStream.foreachBatch(
            self._apply
        )
        return source.start(self._spark, writer, self._checkpoint)

    def read(self) -> DataFrame:
        """Return `play_rows` and `play_total` for each artist that currently has play rows."""
        return self._totals.read().filter("play_rows > 0")

    def aliases(self) -> DataFrame:
        """Return the current alias mapping for each misspelt id."""
        return self._aliases.read()

    def _create_missing_tables(self) -> None:
        if not self._spellings.exists():
            non_null_plays = self._plays.dropna(subset=["artist_id", "play_count"])
            raw_totals = non_null_plays.groupBy("artist_id").agg(
                count("*").alias("play_rows"), F.sum("play_count").alias("play_total")
            )
            self._spellings.replace(raw_totals)
        if not self._totals.exists():
            self._totals.replace(self._spellings.read())
        if not self._aliases.exists():
            self._aliases.replace(
                create_dataframe(self._spark, [], SCHEMAS["artist_aliases"])
            )

    def _apply(self, corrections: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch, writing totals first so a replay still sees the previous aliases."""
        label = batch_label(batch_id)
        if self._aliases.last_label() == label:
            return
        existing_aliases = self.aliases().selectExpr(
            "bad_id", "good_id AS old_id", "line_no AS old_line_no"
        )
        joined = get_latest_aliases(corrections).join(
            existing_aliases, "bad_id", "left"
        )
        alias_updates = materialize(
            joined.filter("old_line_no IS NULL OR line_no > old_line_no")
        )
        if self._totals.last_label() != label:
            self._totals.merge(self._moved_totals(alias_updates), label)
        self._aliases.merge(alias_updates.select("line_no", "bad_id", "good_id"), label)

    def _moved_totals(self, alias_updates: DataFrame) -> DataFrame:
        """Compute the new totals of the artists affected by `alias_updates`."""
        raw_totals = self._spellings.read().withColumnRenamed("artist_id", "bad_id")
        unpivot_expr = (
            "stack(2, coalesce(old_id, bad_id), -1, good_id, 1) AS (artist_id, sign)"
        )
        adjustments = alias_updates.join(raw_totals, "bad_id").selectExpr(
            unpivot_expr, *_TOTAL_COLUMNS
        )
        deltas = adjustments.select(
            "artist_id",
            *((col("sign") * col(name)).alias(name) for name in _TOTAL_COLUMNS),
        )
        current_totals = self._totals.read().join(
            adjustments.select("artist_id").distinct(), "artist_id", "semi"
        )
        sum_exprs = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
        return current_totals.unionByName(deltas).groupBy("artist_id").agg(*sum_exprs)
