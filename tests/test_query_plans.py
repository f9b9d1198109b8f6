"""Tests for the physical plan properties that the queries rely on to scale."""

import re

import pytest
from pyspark.sql.functions import array, col

from larkwood.operators.relational.ranking import top_per_group
from larkwood.operators.vectors.search import search_top_k
from larkwood.plans import baselines, cells, listening
from larkwood.plans.shared import read_pairs
from larkwood.session import session_settings

# The JVM interprets methods that are longer than this instead of JIT-compiling them.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def get_plan(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_tables, explain
):
    plan = explain(listening.play_count_quantiles_approx(spark, awkward_tables))
    assert "GreaterThan(play_count,0)" in plan
    assert "ReadSchema: struct<artist_id:bigint,play_count:int>" in plan


def test_window_group_limit_is_applied_before_shuffle(spark, awkward_tables, explain):
    top_df = top_per_group(
        read_pairs(spark, awkward_tables), "user_id", ["play_count"], 5
    )
    for df in (top_df, cells.index_categoricals(spark, awkward_tables)):
        assert re.search("WindowGroupLimit.*Partial", explain(df, "simple"))


def test_wide_cell_query_codegen_stays_under_jit_limit(spark, awkward_tables, explain):
    with session_settings(spark, {"spark.sql.adaptive.enabled": False}):
        for query in (
            cells.validate_cover_cells,
            cells.decode_one_hot,
            cells.assemble_features,
        ):
            code = explain(query(spark, awkward_tables), "codegen")
            method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", code)
            assert 0 < max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_user_artist_pairing_uses_only_equi_joins(spark, awkward_tables, explain):
    vectors_df = spark.range(10).withColumn("features", array(col("id") / 2))
    candidates_df = baselines.unplayed_candidates(spark, awkward_tables)
    for df in (search_top_k(vectors_df, vectors_df, 5), candidates_df):
        assert not re.search("Cartesian|NestedLoop|SinglePartition", explain(df))
