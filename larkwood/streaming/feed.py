"""Shared streaming utilities: a file source for a landing directory and idempotent sinks."""

import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery

from larkwood.session import session_settings
from larkwood.sources.lines import file_and_line_columns
from larkwood.sources.stored import VersionedTable
from larkwood.sources.tables import SCHEMAS

# State is never evicted, so keep it on disk in RocksDB and use changelog checkpointing.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# By default, Spark silently skips files more than a week older than the newest file.
_MAX_FILE_AGE = "36500d"

_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source for a landing directory, with its batch size and trigger settings.

    With an `interval`, such as "1 minute", the job runs until stopped; without one it processes
    the available files and exits. `state_partitions` is fixed on the job's first run and defaults
    to the session's shuffle partition count.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    state_partitions: int | None = None

    def rows(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Stream the directory's Parquet files using the schema declared for `table_name`."""
        return self._reader(spark).schema(SCHEMAS[table_name]).parquet(self.folder)

    def lines(self, spark: SparkSession) -> DataFrame:
        """Stream the directory's text files as `file` and `line` columns."""
        return self._reader(spark).text(self.folder).select(*file_and_line_columns())

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, checkpoint_path: str
    ) -> StreamingQuery:
        """Start a query on this source, or resume it from its checkpoint."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        settings = dict(_STATE_SETTINGS)
        if self.state_partitions:
            settings["spark.sql.shuffle.partitions"] = self.state_partitions
        # A query copies the session config on start, so the config can be restored immediately.
        with _query_start_lock, session_settings(spark, settings):
            return (
                writer.option("checkpointLocation", checkpoint_path)
                .trigger(**trigger)
                .start()
            )

    def _reader(self, spark: SparkSession) -> DataStreamReader:
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
            recursiveFileLookup=True,
        )


def await_queries(queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Block until all queries terminate. If one fails, stop the others and raise its error."""
    running = [queries] if isinstance(queries, StreamingQuery) else list(queries)
    try:
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in running:
            query.stop()


def batch_label(batch_id: int) -> str:
    """Return the label that records a micro-batch as committed to a table."""
    return f"batch-{batch_id}"


def make_merge_sink(table: VersionedTable) -> Callable[[DataFrame, int], None]:
    """Return an idempotent `foreachBatch` sink that upserts each micro-batch into `table`."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.last_label() == batch_label(batch_id):
            # Replay after a restart: the batch must still execute for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.merge(batch_df, batch_label(batch_id))

    return merge_batch
