"""Streaming ingestion of play-count text files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct
from pyspark.sql.streaming import StreamingQuery

from larkwood.sources.formats import PLAY_LINES
from larkwood.streaming.feed import Feed

_PLAYS_SCHEMA = "user_id int, artist_id int, play_count int"
_QUARANTINE_SCHEMA = (
    "dataset string, file string, line string, reason string, is_fatal boolean"
)


class PlayFileStream:
    """Appends valid lines to the `plays` table and malformed lines to `quarantine`.

    Each table has its own query and file sink, whose metadata log ensures exactly-once writes.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._spark, self._output = spark, output

    def start(self, source: Feed) -> list[StreamingQuery]:
        """Start or resume both queries."""
        lines_df = source.lines(self._spark)
        tables = {
            "plays": PLAY_LINES.parse(lines_df.select("line")),
            "quarantine": PLAY_LINES.rejects(lines_df),
        }
        return [
            source.start(
                self._spark,
                df.writeStream.format("parquet").option(
                    "path", f"{self._output}/{name}"
                ),
                f"{self._output}/checkpoint/{name}",
            )
            for name, df in tables.items()
        ]

    def read(self) -> DataFrame:
        """Read the `plays` table."""
        return self._spark.read.schema(_PLAYS_SCHEMA).parquet(f"{self._output}/plays")

    def quarantine(self) -> DataFrame:
        """Read the quarantined lines with their source file and rejection reason."""
        return self._spark.read.schema(_QUARANTINE_SCHEMA).parquet(
            f"{self._output}/quarantine"
        )

    def user_summary(self) -> DataFrame:
        """Aggregate the stored plays per user for reconciliation with upstream totals."""
        return (
            self.read()
            .groupBy("user_id")
            .agg(
                count("*").alias("stored_rows"),
                count_distinct("artist_id").alias("artist_count"),
                F.sum("play_count").alias("play_total"),
            )
        )
