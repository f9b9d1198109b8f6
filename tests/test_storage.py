"""Tests for table storage, progress records and the shared scratch directory."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from larkwood.sources import files
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import new_scratch_path, get_scratch_dir
from larkwood.sources.stored import VersionedTable, save_table
from tests.comparing import assert_rows_equal


def make_key_value_df(spark, *rows):
    return create_dataframe(spark, rows, "key int, value string")


def test_merge_replaces_all_rows_for_key_across_compaction(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), keys=["key"], compact_after=2)
    table.merge(make_key_value_df(spark, (1, "a"), (1, "b"), (2, "c"), (None, "d")))
    snapshot_df = table.read()
    table.merge(make_key_value_df(spark, (1, "e"), (3, "f")))
    table.merge(make_key_value_df(spark, (3, "g"), (3, "h"), (None, "i")))
    assert_rows_equal(
        table.read(), [(1, "e"), (2, "c"), (3, "g"), (3, "h"), (None, "i")]
    )

    table.merge(make_key_value_df(spark, (2, "j")), label="batch-9")
    assert files.list_names(spark, str(tmp_path))[-1] == "000004-full-batch-9"
    assert table.last_label() == "batch-9"
    assert_rows_equal(
        table.read(), [(1, "e"), (2, "j"), (3, "g"), (3, "h"), (None, "i")]
    )
    assert_rows_equal(snapshot_df, [(1, "a"), (1, "b"), (2, "c"), (None, "d")])


def test_table_without_keys_supports_append_and_replace(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), partition_by=["key"])
    for rows in ([], [(1, "a")], [(1, "a"), (2, "b")]):
        table.merge(make_key_value_df(spark, *rows))
    assert_rows_equal(table.read(), [(1, "a"), (1, "a"), (2, "b")])
    table.replace(make_key_value_df(spark, (5, "c")))
    assert_rows_equal(table.read(), [(5, "c")])


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path))
    table.replace(spark.range(3))
    failing_df = spark.range(100).filter("if(id = 99, raise_error('stop'), true)")
    with pytest.raises(Exception, match="stop"):
        table.replace(failing_df)
    assert_rows_equal(table.read(), [(0,), (1,), (2,)])


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_save_table_round_trips_schema_and_rows(spark, tmp_path, file_format):
    rows = [(1, 'a, "b"'), (None, " padded "), (2, ""), (3, None), (None, None)]
    saved_df = save_table(
        make_key_value_df(spark, *rows), str(tmp_path / "with space"), file_format
    )
    assert saved_df.dtypes == [("key", "int"), ("value", "string")]
    assert_rows_equal(saved_df, rows)


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, str(tmp_path / "absent")).read()


def test_write_json_record_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "record.json")
    files.write_json_record(spark, path, {"value": 1})
    with pytest.raises(FileExistsError):
        files.write_json_record(spark, path, {"value": 2})
    assert files.read_json_record(spark, path) == {"value": 1}


def test_scratch_path_is_under_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert Path(new_scratch_path(spark, "table").removeprefix("file:")).is_relative_to(
        checkpoint_dir
    )


def test_cluster_session_requires_checkpoint_dir():
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = "yarn"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_scratch_dir(session)
