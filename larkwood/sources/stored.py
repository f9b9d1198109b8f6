"""Versioned output tables that are safe to write again after a restart.

A table is a directory of numbered versions, each an ordinary Spark output directory::

    play_counts/000001-full-initial/
    play_counts/000002-changes-batch-7/

Each version is committed atomically, so readers never see a partial write. Its label identifies
the work it contains, which lets a restarted job skip what is already done. A table supports one
writer at a time. Versions before the latest full snapshot are no longer read, and removing them
is left to the owner's retention policy.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from larkwood.sources import files

_FULL = "full"
_CHANGES = "changes"
_SCHEMA_FILE = "_schema.json"
_VERSION_NAME_PATTERN = re.compile(
    rf"(?P<number>\d+)-(?P<kind>{_FULL}|{_CHANGES})-(?P<label>.*)"
)

# For CSV, use a header, preserve whitespace and newlines, and distinguish nulls from empty strings.
_FORMAT_OPTIONS = {
    "csv": {
        "header": True,
        "multiLine": True,
        "nullValue": r"\N",
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
}


class _Version(NamedTuple):
    number: int
    kind: str
    label: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A versioned table at `path`.

    `merge` upserts on the `keys` columns, or appends if there are none. After `compact_after`
    merges a keyed table is compacted into a full snapshot, which bounds the cost of reading it.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    file_format: str = "parquet"
    compact_after: int = 32

    def last_label(self) -> str | None:
        """Return the label of the latest version, or None if the table has never been written."""
        versions = self._live_versions()
        return versions[-1].label if versions else None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.last_label() is not None

    def replace(self, df: DataFrame, label: str = "run") -> DataFrame:
        """Replace the table's contents with `df` and read the table back."""
        self._write(df, _FULL, label)
        return self.read()

    def merge(self, df: DataFrame, label: str = "run") -> None:
        """Upsert `df` by key, writing only the changes unless compaction is due."""
        versions = self._live_versions()
        if not versions:
            self._write(df, _FULL, label)
        elif self.keys and len(versions) > self.compact_after:
            self._write(self._overlay(self.read(), df), _FULL, label)
        else:
            self._write(df, _CHANGES, label)

    def read(self) -> DataFrame:
        """Read the table's current state; later writes do not affect the returned DataFrame."""
        versions = self._live_versions()
        if not versions:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        snapshot, *changes = versions
        if not self.keys or not changes:
            return self._load(*versions)
        change_dfs = [
            self._load(version).withColumn("_version", lit(version.number))
            for version in changes
        ]
        version_window = Window.partitionBy(*self.keys).orderBy(desc("_version"))
        latest_changes = (
            reduce(DataFrame.unionByName, change_dfs)
            .withColumn("_age", rank().over(version_window))
            .filter("_age = 1")
            .drop("_version", "_age")
        )
        return self._overlay(self._load(snapshot), latest_changes)

    def _overlay(self, base: DataFrame, updates: DataFrame) -> DataFrame:
        join_condition = [
            col(f"older.{key}").eqNullSafe(col(f"newer.{key}")) for key in self.keys
        ]
        return (
            base.alias("older")
            .join(updates.alias("newer"), join_condition, "anti")
            .unionByName(updates)
        )

    def _options(self) -> dict[str, object]:
        return _FORMAT_OPTIONS.get(self.file_format, {})

    def _load(self, *versions: _Version) -> DataFrame:
        schema = StructType.fromJson(
            files.read_json_record(self.spark, f"{versions[0].path}/{_SCHEMA_FILE}")
        )
        reader = (
            self.spark.read.format(self.file_format)
            .options(**self._options())
            .schema(schema)
        )
        if not self.partition_by:
            return reader.load([version.path for version in versions])
        # Spark's partition discovery handles only one root directory at a time.
        version_dfs = (reader.load(version.path) for version in versions)
        return reduce(DataFrame.unionByName, version_dfs).select(schema.names)

    def _write(self, df: DataFrame, kind: str, label: str) -> None:
        def write(staging_path: str) -> None:
            writer = df.write.format(self.file_format).options(**self._options())
            writer.partitionBy(*self.partition_by).save(staging_path)
            files.write_json_record(
                self.spark, f"{staging_path}/{_SCHEMA_FILE}", df.schema.jsonValue()
            )

        next_version = (
            max((version.number for version in self._live_versions()), default=0) + 1
        )
        files.write_atomically(
            self.spark, f"{self.path}/{next_version:06d}-{kind}-{label}", write
        )

    def _live_versions(self) -> list[_Version]:
        """Return the latest full snapshot and the incremental versions after it, in order."""
        versions = [
            _Version(
                int(parts["number"]),
                parts["kind"],
                parts["label"],
                f"{self.path}/{name}",
            )
            for name in files.list_names(self.spark, self.path)
            if (parts := _VERSION_NAME_PATTERN.fullmatch(name))
        ]
        snapshot_number = max(
            (version.number for version in versions if version.kind == _FULL), default=0
        )
        return sorted(
            version for version in versions if version.number >= snapshot_number
        )


def save_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Write `df` as a full snapshot of the table at `path` and read it back."""
    return VersionedTable(df.sparkSession, path, file_format=file_format).replace(df)
