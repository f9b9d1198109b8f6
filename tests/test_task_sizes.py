"""Tests that plays are repartitioned based on row count before pairs are hash-aggregated."""

import re
from unittest.mock import patch

import pytest
from larkwood.operators.listening.plays import aggregate_play_pairs
from larkwood.operators.relational import spreading
from larkwood.operators.relational.running import apply_by_group_size
from larkwood.plans.listening import heavy_rotation


@pytest.fixture
def plays(spark):
    df = spark.range(0, 5000, numPartitions=1)
    with patch.object(spreading, "_MOST_ROWS_PER_TASK", 100):
        yield df.selectExpr(
            "id % 1000 AS user_id", "id % 7 AS artist_id", "1 AS play_count"
        )


def test_pair_and_running_sum_partitions_scale_with_row_count(plays):
    def add_running_total(df, running_sums):
        return running_sums(df, "user_id", ["artist_id"], so_far=df["play_count"])

    assert aggregate_play_pairs(plays).rdd.getNumPartitions() == 50
    assert (
        apply_by_group_size(plays, "user_id", add_running_total).rdd.getNumPartitions()
        == 50
    )


def test_heavy_rotation_shuffles_once_by_user_into_bounded_partitions(
    spark, plays, tmp_path
):
    plays.write.parquet(f"{tmp_path}/plays.parquet")
    plan = (
        heavy_rotation(spark, str(tmp_path))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert plan.count("Exchange") == 1
    assert re.search(r"hashpartitioning\(user_id\S+, 50\)", plan)
