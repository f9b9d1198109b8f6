"""A persistent play count table that merges song submissions exactly once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, when

from larkwood.operators.listening.plays import USER_ARTIST_KEY, deduplicate_submissions
from larkwood.sources.scratch import materialize
from larkwood.sources.stored import VersionedTable


class PlayStore:
    """Manages the `counts` and `ledger` tables under one directory.

    The ledger records every accepted submission with its merge number. A merge first appends new
    submissions to the ledger, then upserts the counts from all ledger entries newer than the
    counts table's last merge number. Each write is atomic, and the next merge recovers from a
    failure between the two.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._counts = VersionedTable(spark, f"{base_dir}/counts", keys=USER_ARTIST_KEY)
        self._ledger = VersionedTable(spark, f"{base_dir}/ledger")

    def create(self, play_counts: DataFrame) -> None:
        """Initialize the store from aggregated play counts if it does not already exist."""
        if not self._counts.exists():
            added = lit(0).cast("long").alias("added")
            self._counts.replace(
                play_counts.select(
                    *USER_ARTIST_KEY, col("play_count").cast("long"), added
                ),
                "0",
            )

    def merge(self, submissions: DataFrame) -> None:
        """Add one play per submission, skipping duplicates and previously merged submissions."""
        self._accept(deduplicate_submissions(submissions))
        self._count_accepted()

    def read(self) -> DataFrame:
        """Return `play_count`, plays `added` by merges, and change `status` per user and artist."""
        added = col("added")
        status = when(added == 0, "unchanged").when(
            added == col("play_count"), "inserted"
        )
        return self._counts.read().withColumn("status", status.otherwise("updated"))

    def _accept(self, submissions: DataFrame) -> None:
        if self._ledger.exists():
            submissions = submissions.join(self._ledger.read(), "submission_id", "anti")
        new_submissions = materialize(submissions)
        merge_no = _get_last_merge_number(self._ledger) + 1
        if not new_submissions.isEmpty():
            self._ledger.merge(
                new_submissions.withColumn("merge_no", lit(merge_no)), str(merge_no)
            )

    def _count_accepted(self) -> None:
        counts_merge_no = _get_last_merge_number(self._counts)
        ledger_merge_no = _get_last_merge_number(self._ledger)
        if counts_merge_no == ledger_merge_no:
            return
        deltas = (
            self._ledger.read()
            .filter(col("merge_no") > counts_merge_no)
            .groupBy(*USER_ARTIST_KEY)
            .count()
        )
        existing = self._counts.read().join(deltas, USER_ARTIST_KEY, "semi")
        updated_cols = (
            (coalesce(name, lit(0)) + col("count")).alias(name)
            for name in ("play_count", "added")
        )
        self._counts.merge(
            deltas.join(existing, USER_ARTIST_KEY, "left").select(
                *USER_ARTIST_KEY, *updated_cols
            ),
            str(ledger_merge_no),
        )


def _get_last_merge_number(table: VersionedTable) -> int:
    return int(table.last_label() or 0)
