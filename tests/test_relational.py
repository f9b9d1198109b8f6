"""Tests for skew-safe relational operators: parity with plain Python and partition balance."""

import random
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, lit, repeat, spark_partition_id, when

from larkwood.functions.chance import is_holdout
from larkwood.limits import GROUP_ROWS
from larkwood.operators.relational.custom import flat_map_groups, map_vectors
from larkwood.operators.relational.lookup import Lookup, join_each
from larkwood.operators.relational.running import (
    apply_by_group_size,
    running_sums,
    with_position,
)
from larkwood.plans.listening import heavy_rotation
from larkwood.plans.shared import read_pairs
from larkwood.session import session_settings
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.stopping import calls_to


def largest_partition_share(df):
    sizes = np.bincount(
        df.withColumn("at", spark_partition_id()).toArrow()["at"].to_numpy()
    )
    return sizes.max() / sizes.sum()


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_matches_plain_join(spark, any_limits, how):
    facts = [(1, "hot")] * 50 + [(2, "a"), (3, "b"), (None, "c")]
    facts_df = create_dataframe(spark, facts, "key int, fact string")
    lookup_df = create_dataframe(
        spark, [(1, "x"), (2, None), (4, "z"), (None, "n")], "key bigint, v string"
    )
    assert_rows_equal(
        Lookup(lookup_df).join(facts_df, "key", how),
        to_sorted_rows(facts_df.join(lookup_df, "key", how)),
    )


def test_lookup_counts_string_size_towards_broadcast_limit(spark, capsys):
    def is_broadcast(length):
        lookup_df = spark.range(3).withColumn("text", repeat(lit("x"), length))
        Lookup(lookup_df).join(spark.range(5), "id").explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    with session_settings(spark, {"spark.larkwood.broadcastBytes": 1000}):
        assert is_broadcast(10)
        assert not is_broadcast(1000)


def test_large_lookup_spreads_duplicate_hot_key_rows_across_partitions(spark, cramped):
    skewed_key = when(col("id") % 2 == 0, 0).otherwise(col("id")).alias("id")
    with session_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        joined_df = Lookup(spark.range(8000)).join(
            spark.range(0, 8000, 1, 16).select(skewed_key), "id"
        )
        assert largest_partition_share(joined_df) < 0.2


def test_join_each_reuses_materialized_tables_and_detects_hot_keys_once(
    spark, cramped, tmp_path
):
    lookup_df = materialize(spark.range(5).withColumn("half", col("id") / 2))
    spark.range(20).selectExpr("id % 5 AS a", "id % 3 AS b").write.parquet(
        str(tmp_path / "rows")
    )
    df = spark.read.parquet(str(tmp_path / "rows"))
    with calls_to(type(df), "checkpoint") as checkpoint_calls, calls_to(
        type(df), "freqItems"
    ) as freq_items_calls:
        lookups = {key: Lookup(lookup_df.toDF(key, f"half_{key}")) for key in "ab"}
        joined_df = join_each(df.filter("a > 0"), **lookups).select("half_a", "half_b")
    assert (len(checkpoint_calls), len(freq_items_calls)) == (0, 1)
    assert_rows_equal(joined_df, [(n % 5 / 2, n % 3 / 2) for n in range(20) if n % 5])


def test_custom_function_runs_for_users_above_group_row_limit(
    spark, awkward_tables, cramped
):
    def count_artists(_user_id, chunks):
        yield {"artists": [sum(len(chunk["artist_id"]) for chunk in chunks)]}

    expected = to_sorted_rows(
        read_pairs(spark, awkward_tables).groupBy("user_id").count()
    )
    assert max(artist_count for _, artist_count in expected) > GROUP_ROWS.of(spark)
    assert_rows_equal(
        heavy_rotation(spark, awkward_tables, count_artists, "artists bigint"), expected
    )


def test_running_sums_match_itertools_accumulate(spark, any_limits):
    rng = random.Random(0)
    groups = {
        key: rng.choices(range(-5, 10), k=size)
        for key, size in enumerate([90, 1, 13, 5])
    }
    data = [
        (key, -i, value)
        for key, values in groups.items()
        for i, value in enumerate(values)
    ]
    sums_df = apply_by_group_size(
        create_dataframe(spark, data, "key int, at int, value int"),
        "key",
        lambda df, running_sums_fn: running_sums_fn(
            df, "key", [desc("at")], so_far=col("value")
        ),
    )
    expected = [
        (key, -i, running_total, sum(values))
        for key, values in groups.items()
        for i, running_total in enumerate(accumulate(values))
    ]
    assert_rows_equal(sums_df.select("key", "at", "so_far", "so_far_total"), expected)


def test_running_sums_spread_single_group_across_partitions(spark, cramped):
    with session_settings(spark, {"spark.sql.shuffle.partitions": 16}):
        sums_df = running_sums(spark.range(8000), None, ["id"], so_far=col("id"))
        assert largest_partition_share(sums_df) < 0.3


def test_positions_are_consecutive_in_sort_order(spark, cramped):
    ids = [-(2**63), -4, 0, 2**53, 2**53 + 1, 2**63 - 1, *range(100, 150)]
    numbered_df = with_position(create_dataframe(spark, zip(ids), "id bigint"), ["id"])
    assert_rows_equal(numbered_df.select("position", "id"), enumerate(sorted(ids)))


def test_flat_map_groups_passes_full_sorted_groups_in_bounded_chunks(spark):
    def describe_group(key, chunks):
        value_chunks = [chunk["value"] for chunk in chunks]
        if key != "silent":
            text = ",".join(map(str, np.concatenate(value_chunks)))
            yield {"text": [text], "most": [max(map(len, value_chunks))]}
        yield {"text": [], "most": []}

    data = [("hot", value) for value in range(25)] + [(None, 1), ("silent", 2)]
    df = create_dataframe(spark, data, "key string, value int")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 4}):
        result_df = flat_map_groups(
            df, "key", [desc("value")], describe_group, "text string, most int"
        )
        assert_rows_equal(
            result_df,
            [("hot", ",".join(map(str, range(24, -1, -1))), 4), (None, "1", 1)],
        )


def test_map_vectors_drops_rows_when_function_returns_none(spark):
    df = create_dataframe(spark, [(1, 2), (3, -4), (5, None)], "a int, b int")
    sums_df = map_vectors(
        df, ["a", "b"], lambda vector: vector.sum() if vector[1] > 0 else None
    )
    assert_rows_equal(sums_df, [(1, 2, 3.0)])


def test_holdout_splits_are_independent_of_partitioning_and_each_other(spark):
    split_cols = [
        is_holdout(["id"]).alias("test"),
        is_holdout(["id"], purpose="validation").alias("other"),
    ]
    single_partition, multi_partition = (
        to_sorted_rows(spark.range(0, 20_000, 1, n).select("id", *split_cols))
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert sum(is_test for _, is_test, _ in single_partition) == pytest.approx(
        2000, abs=150
    )
    assert sum(
        is_test and is_validation for _, is_test, is_validation in single_partition
    ) == pytest.approx(200, abs=50)
