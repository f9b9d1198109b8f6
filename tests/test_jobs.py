"""End-to-end job tests on synthetic input files that include malformed lines."""

import re
from pathlib import Path

import pytest

from larkwood import cli
from larkwood.jobs import music_dump
from larkwood.jobs.play_store import PlayStore
from larkwood.operators.recommender.settings import AlsSettings
from larkwood.plans.listening import UPSERT_PLAY_COUNTS_SQL, USER_ACTIVITY_SQL
from larkwood.plans.shared import read_pairs
from larkwood.sources.stored import VersionedTable
from larkwood.sources.tables import SCHEMAS, read_table
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows_equal, to_sorted_rows
from tests.stopping import SimulatedCrash, calls_to

SMALL_ALS_SETTINGS = AlsSettings(rank=3, regularisation=0.05, alpha=3.0)
CELLS = made_up.make_cell_values(700)
COVER_CELLS_SCHEMA = SCHEMAS["cover_cells"]


def stored(spark, path: Path):
    return VersionedTable(spark, str(path)).read()


def write_dump(data_dir: Path, play_lines):
    files = {
        "plays": play_lines,
        "artists": made_up.ARTIST_LINES,
        "aliases": made_up.ALIAS_LINES,
    }
    return [
        made_up.write_lines(data_dir / f"{name}.txt", lines)
        for name, lines in files.items()
    ]


@pytest.fixture
def taste_dump(tmp_path):
    lines = [
        " ".join(map(str, pair)) for pair in made_up.make_clustered_pairs(users=150)
    ]
    return write_dump(tmp_path, [*lines, *made_up.PLAY_LINES])


@pytest.fixture
def cell_file(tmp_path):
    """Write a CSV with an empty line, valid cells on lines 2 to 701, and two invalid lines."""
    unlabelled = made_up.csv_line([*CELLS[0][:-1], 0])
    lines = ["", *map(made_up.csv_line, CELLS), unlabelled, "1,2,3"]
    return made_up.write_lines(tmp_path / "cells.csv", lines)


def test_load_dump_is_idempotent_after_crash(spark, tmp_path):
    paths = write_dump(tmp_path, made_up.PLAY_LINES)
    output_dir = tmp_path / "out"
    with calls_to(VersionedTable, "replace", stop_at=4), pytest.raises(SimulatedCrash):
        music_dump.load_dump(spark, *paths, str(output_dir))
    report_df = music_dump.load_dump(spark, *paths, str(output_dir))

    expected_counts = [
        ("plays", 22, 16, 6, 4),
        ("artists", 14, 7, 7, 6),
        ("aliases", 14, 10, 3, 3),
    ]
    assert_rows_equal(report_df, expected_counts)
    assert_rows_equal(
        stored(spark, output_dir / "aliases"), [(20, 10), (30, 20), (40, 40)]
    )
    expected_plays = [
        (1, 10, 5),
        (1, 10, 5),
        (1, 10, 3),
        (2, 7, 0),
        (2, 20, -4),
        (-(2**31), 2**31 - 1, 1),
    ]
    assert_rows_equal(stored(spark, output_dir / "plays"), expected_plays)
    rejected = to_sorted_rows(
        stored(spark, output_dir / "quarantine/plays").select("line", "file")
    )
    assert [line for line, _ in rejected] == sorted(made_up.PLAY_LINES[6:])
    assert all(file.endswith("plays.txt") for _, file in rejected)


def test_overlapping_and_interrupted_merges_count_each_play_exactly_once(
    spark, awkward_tables, tmp_path
):
    submissions_df = read_table(spark, awkward_tables, "submissions")
    store = PlayStore(spark, str(tmp_path))
    store.create(read_pairs(spark, awkward_tables))
    store.merge(submissions_df.filter("submission_id < 500"))
    before = to_sorted_rows(store.read())
    with calls_to(VersionedTable, "merge", stop_at=2), pytest.raises(SimulatedCrash):
        store.merge(submissions_df.filter("submission_id BETWEEN 300 AND 900"))
    assert to_sorted_rows(store.read()) == before

    store.create(read_pairs(spark, awkward_tables))
    store.merge(submissions_df)
    with calls_to(VersionedTable, "merge") as merge_calls:
        store.merge(submissions_df)
    assert not merge_calls
    assert_matches_sql(store.read(), UPSERT_PLAY_COUNTS_SQL, awkward_tables)


def test_cli_loads_cells_and_quarantines_malformed_lines(
    spark, cell_file, tmp_path, capsys
):
    cli.main(["load-cells", cell_file, str(tmp_path)])
    assert "soil_type_39" in capsys.readouterr().out
    cells_df = stored(spark, tmp_path / "cells")
    assert cells_df.dtypes[-2:] == [("soil_type_39", "int"), ("cover_type", "double")]
    assert_rows_equal(cells_df, [*CELLS, [*CELLS[0][:-1], 0]])
    assert_rows_equal(
        stored(spark, tmp_path / "quarantine").select("line"), [("",), ("1,2,3",)]
    )


def test_cli_recommends_for_requested_users(spark, taste_dump, tmp_path, capsys):
    cli.main(
        ["recommend", *taste_dump, str(tmp_path), "--users", "70", "71", "70", "99999"]
    )
    lines_df = VersionedTable(
        spark, str(tmp_path / "recommendations"), file_format="text"
    ).read()
    assert [line.split()[1] for (line,) in to_sorted_rows(lines_df)] == ["70", "71"]
    recommendations_df = stored(spark, tmp_path / "lists")
    assert recommendations_df.columns == [
        "user_id",
        "rank",
        "artist_id",
        "name",
        "score",
    ]
    assert_rows_equal(recommendations_df.groupBy("user_id").count(), [(70, 5), (71, 5)])
    assert re.search(r"\| +16\| +7\| +10\|", capsys.readouterr().out)


def test_strict_mode_writes_nothing_on_malformed_input(
    spark, taste_dump, cell_file, tmp_path
):
    output_dir = tmp_path / "out"
    commands = [
        ["recommend", *taste_dump],
        ["classify", cell_file],
        ["release", cell_file, "x"],
    ]
    for command in commands:
        with pytest.raises(ValueError, match="malformed line"):
            cli.main([*command, str(output_dir), "--strict"])
    assert not output_dir.exists()


def test_cli_writes_named_query_result(spark, awkward_tables, tmp_path):
    cli.main(["query", "user_activity", awkward_tables, "--output", str(tmp_path)])
    assert_matches_sql(stored(spark, tmp_path), USER_ACTIVITY_SQL, awkward_tables)
