"""Balanced sharding that co-locates related rows, using balanced label propagation.

As in Ugander and Backstrom (2013), connected nodes start on random shards, and each sweep proposes
moving them to the shard that holds most of their neighbours. A shard accepts moves in descending
order of gain, up to its quota. Isolated nodes do not affect the edge cut, so they are assigned last
to balance the shards.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    get,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    to_json,
    when,
    xxhash64,
)

from larkwood.functions.chance import DEFAULT_SEED, random_int_below, random_bits
from larkwood.functions.numbers import sum_or_zero
from larkwood.llm.corpus import nest_documents, unnest_documents
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.running import Order, running_sums, with_position
from larkwood.sources.scratch import materialize


@dataclass(frozen=True)
class ShardSettings:
    """The number of `shards` and the maximum number of label propagation `sweeps`.

    During propagation a shard may exceed its share of the connected nodes by the fraction `slack`,
    because no node could move if every shard were full.
    """

    shards: int = 24
    sweeps: int = 12
    slack: float = 0.05
    seed: int = DEFAULT_SEED


def shard_rows(
    df: DataFrame,
    group_key: Column,
    weight: Column | None = None,
    settings: ShardSettings = ShardSettings(),
) -> DataFrame:
    """Add a `shard` and a consecutive `slot` within it, co-locating rows by `group_key`.

    Shard row counts differ by at most one. Given a positive integer `weight`, shard weights are
    instead balanced to within one row. A group that fits in no shard is split. Null keys form one
    group, a null weight counts as 1, and duplicate rows are assigned like any others. The input is
    materialized and shuffled, so drop unneeded columns first.
    """
    row_weight = lit(1) if weight is None else greatest(weight, lit(1))
    sort_keys = {"hash": xxhash64(to_json("doc")), "row": monotonically_increasing_id()}
    keyed_df = nest_documents(
        df, group=struct(group_key), weight=row_weight.cast("long")
    ).withColumns(sort_keys)
    indexed_df = with_position(materialize(keyed_df), list(sort_keys))
    nodes = materialize(
        indexed_df.withColumnRenamed("position", "node").drop(*sort_keys)
    )

    # Model each group as a star graph centred on its first row, so it has no more edges than rows.
    hubs = nodes.groupBy("group").agg(
        F.min("node").alias("other"), count("*").alias("size")
    )
    edges = Lookup(hubs.filter("size > 1")).join(nodes.select("group", "node"), "group")
    assignments = assign_shards(nodes.select("node", "weight"), edges, settings)
    slots = with_position(materialize(assignments), ["node"], "shard")
    return unnest_documents(
        nodes.join(slots, "node"), shard=col("shard"), slot=col("position")
    )


def assign_shards(
    nodes: DataFrame, edges: DataFrame, settings: ShardSettings = ShardSettings()
) -> DataFrame:
    """Assign a `shard` to each of the distinct `nodes` (`node`, `weight`), with a small edge cut.

    `edges` (`node`, `other`) are undirected. Self-loops and edges with an unknown endpoint are
    ignored, and duplicate edges count once per occurrence.
    """
    nodes = materialize(nodes)
    num_shards = settings.shards
    total_weight = nodes.agg(sum_or_zero("weight")).first()[0]
    capacities = [
        total_weight // num_shards + (shard < total_weight % num_shards)
        for shard in range(num_shards)
    ]

    symmetric_edges_expr = "stack(2, node, other, other, node) AS (node, other)"
    directed_edges = materialize(
        edges.filter("node <> other").selectExpr(symmetric_edges_expr)
    )
    degrees = directed_edges.groupBy("node").agg(count("*").alias("degree"))
    initial_shard = random_int_below(num_shards, "shard", ["node"], settings.seed).cast(
        "int"
    )
    assignments = Lookup(nodes.join(degrees, "node").withColumn("shard", initial_shard))
    loads = _compute_shard_loads(assignments.table, num_shards)
    load_limit = (1 + settings.slack) * sum(loads) / num_shards

    idle_sweeps = 0
    for sweep in range(settings.sweeps):
        quotas = [
            int(max(capacity, load_limit)) - load
            for capacity, load in zip(capacities, loads)
        ]
        moves = _accept_moves(
            _propose_moves(assignments, directed_edges, sweep), quotas
        )
        if moves.isEmpty():
            if idle_sweeps:
                break
            idle_sweeps = 1
            continue
        joined_df = assignments.table.join(moves, "node", "left")
        assignments = Lookup(
            joined_df.withColumn("shard", coalesce("goal", "shard")).drop("goal")
        )
        loads, idle_sweeps = _compute_shard_loads(assignments.table, num_shards), 0

    retained_df = assignments.table
    if any(load > capacity for load, capacity in zip(loads, capacities)):
        locality_df = (
            _count_neighbours_by_shard(assignments, directed_edges)
            .groupBy("node", "weight", "shard")
            .agg(_same_shard_neighbour_count())
        )
        capped_df = _take_within_capacity(
            materialize(locality_df), "shard", [desc("at_home")], capacities
        )
        retained_df = materialize(capped_df)
        loads = _compute_shard_loads(retained_df, num_shards)
    remaining_capacities = [
        capacity - load for capacity, load in zip(capacities, loads)
    ]
    remainder_df = _fill_remaining_capacity(
        nodes.join(retained_df, "node", "anti"), remaining_capacities, settings.seed
    )
    return retained_df.select("node", "shard").union(remainder_df)


def _compute_shard_loads(assignments: DataFrame, num_shards: int) -> list[int]:
    loads = dict(assignments.groupBy("shard").agg(F.sum("weight")).collect())
    return [loads.get(shard, 0) for shard in range(num_shards)]


def _count_neighbours_by_shard(
    assignments: Lookup, directed_edges: DataFrame
) -> DataFrame:
    """Count each assigned node's `neighbours` in each candidate shard (`goal`).

    `need` sums, over those neighbours, the fraction of their edges that lead to the node.
    """
    neighbour_shards = assignments.renamed(node="other", shard="goal").join(
        directed_edges, "other"
    )
    counts = neighbour_shards.groupBy("node", "goal").agg(
        count("*").alias("neighbours"),
        F.sum(1 / col("degree").cast("decimal(18)")).alias("need"),
        F.min("other").alias("lowest"),
        F.max("other").alias("highest"),
    )
    return counts.join(assignments.table, "node")


def _same_shard_neighbour_count() -> Column:
    """Aggregate `_count_neighbours_by_shard` rows to count neighbours on the node's own shard."""
    return expr("sum(if(goal = shard, neighbours, 0)) AS at_home")


def _propose_moves(
    assignments: Lookup, directed_edges: DataFrame, sweep: int
) -> DataFrame:
    """Return the nodes that would `gain` co-located neighbours by moving to the shard `goal`.

    A node may only move towards lower-id neighbours in even sweeps and higher-id neighbours in odd
    sweeps, so two neighbours never just swap shards.
    """
    is_eligible = expr("highest > node" if sweep % 2 else "lowest < node")
    candidate = struct("neighbours", "need", F.hash("node", "goal", lit(sweep)), "goal")
    counts_by_node = _count_neighbours_by_shard(assignments, directed_edges).groupBy(
        "node", "weight"
    )
    best_moves = counts_by_node.agg(
        _same_shard_neighbour_count(), F.max(when(is_eligible, candidate)).alias("best")
    )
    proposals = best_moves.withColumn(
        "gain", col("best.neighbours") - col("at_home")
    ).filter("gain > 0")
    return materialize(
        proposals.select("node", "weight", "gain", "best.goal", "best.need")
    )


def _accept_moves(proposals: DataFrame, quotas: Sequence[int]) -> DataFrame:
    """Accept moves in descending order of `gain`, up to each shard's quota.

    Ties are broken by `need`, so that one very large group does not starve many small ones.
    """
    priority = [desc("gain"), desc("need")]
    accepted_df = (
        proposals
        if proposals.isEmpty()
        else _take_within_capacity(proposals, "goal", priority, quotas)
    )
    return materialize(accepted_df.select("node", "goal"))


def _take_within_capacity(
    nodes: DataFrame, shard_col: str, priority: Order, limits: Sequence[int]
) -> DataFrame:
    """Take each shard's nodes in `priority` order while the cumulative weight fits its limit."""
    cumulative_df = running_sums(
        nodes, shard_col, [*priority, "node"], load=col("weight")
    )
    return cumulative_df.filter(col("load") <= get(lit(list(limits)), shard_col))


def _fill_remaining_capacity(
    nodes: DataFrame, remaining_capacities: Sequence[int], seed: int
) -> DataFrame:
    """Assign nodes in random order, filling each shard's remaining capacity in turn."""
    sort_keys = [random_bits("filling", ["node"], seed), "node"]
    cumulative_df = running_sums(
        materialize(nodes), None, sort_keys, through=col("weight")
    )
    midpoint = col("through") - col("weight") / 2
    shard = size(
        F.filter(
            lit(list(accumulate(remaining_capacities))), lambda end: end < midpoint
        )
    )
    return cumulative_df.select("node", shard.alias("shard"))
