"""Test shard balance, slot assignment and edge cuts."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from larkwood.llm.sharding import ShardSettings, assign_shards, shard_rows
from larkwood.sources.literals import create_dataframe
from tests.comparing import assert_rows_equal, to_sorted_rows
from tests.llm.made_up import documents, edge_case_rows

SIX_SHARD_SETTINGS = ShardSettings(shards=6)

# A third of the rows share one hot key, and another third form groups of three duplicates.
TEXTS = [*["hot"] * 150, *(f"t{i // 3}" for i in range(150)), *map(str, range(145))]
ROWS = list(enumerate(TEXTS))


def test_shards_are_balanced_with_contiguous_slots_and_colocated_small_groups(
    spark, any_limits
):
    rows = ROWS + edge_case_rows()
    sharded_df = shard_rows(
        documents(spark, rows), col("text"), settings=SIX_SHARD_SETTINGS
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "text", "node"), [(*row, "extra") for row in rows]
    )
    slots_by_shard = defaultdict(list)
    shard_counts_by_text = defaultdict(Counter)
    for shard, slot, text in to_sorted_rows(sharded_df.select("shard", "slot", "text")):
        slots_by_shard[shard].append(slot)
        shard_counts_by_text[text][shard] += 1
    assert sorted(slots_by_shard) == list(range(6))
    assert all(
        slots in (list(range(76)), list(range(77))) for slots in slots_by_shard.values()
    )
    assert [
        text for text, shards in shard_counts_by_text.items() if len(shards) > 1
    ] == ["hot"]
    assert max(shard_counts_by_text["hot"].values()) > 60


def test_shard_assignment_is_independent_of_row_order(spark):
    forward_result, reversed_result = (
        to_sorted_rows(
            shard_rows(
                documents(spark, rows).repartition(n),
                col("text"),
                settings=SIX_SHARD_SETTINGS,
            )
        )
        for rows, n in ((ROWS[130:], 1), (ROWS[130:][::-1], 5))
    )
    assert forward_result == reversed_result


def test_shard_weights_are_balanced_within_max_row_weight(spark):
    weight = col("doc_id") % 40 + 1
    sharded_df = shard_rows(
        documents(spark, ROWS), col("text"), weight, SIX_SHARD_SETTINGS
    )
    loads = [
        load
        for _, load in to_sorted_rows(sharded_df.groupBy("shard").agg(F.sum(weight)))
    ]
    assert loads == pytest.approx([sum(loads) / 6] * 6, abs=40)


def test_label_propagation_colocates_communities_when_all_nodes_have_edges(spark):
    rng = random.Random(0)
    edges = [
        (node, rng.randrange(node % 30, 360, 30))
        for node in range(360)
        for _ in range(4)
    ]
    degenerate_edges = [(0, 999), (None, 3), (5, 5)]
    edges_df = create_dataframe(
        spark, edges + degenerate_edges, "node bigint, other bigint"
    )
    nodes_df = spark.range(360).selectExpr("id AS node", "1L AS weight")
    shard_by_node = dict(
        to_sorted_rows(
            assign_shards(nodes_df, edges_df, ShardSettings(6, sweeps=8, slack=0.2))
        )
    )
    assert Counter(shard_by_node.values()) == dict.fromkeys(range(6), 60)
    # Random assignment would cut about 75% of the edges.
    assert sum(
        shard_by_node[src] != shard_by_node[dst] for src, dst in edges
    ) < 0.4 * len(edges)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    sharded_df = shard_rows(documents(spark, [(None, None)] * count), col("text"))
    assert_rows_equal(
        sharded_df.select("shard", "slot"), [(shard, 0) for shard in range(count)]
    )
