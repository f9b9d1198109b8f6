"""Find connected components of similar items by blocking, without all-pairs bucket comparisons.

Two items match if they share a blocking key and have close sketches and similar contents. A bucket
of a million near duplicates would produce half a trillion mostly redundant pairs, so matching runs
in stages:

1. Compare each item with the leaders of its buckets, connecting most of a component in linear work.
2. Compare followers (non-leaders) within random sub-buckets of increasing size, connecting items
   that are more similar to each other than to their leader.
3. Compare the pairs that share a bucket but are still in different components. This guarantees that
   no edge that could change a component is missed.

Hot buckets are aggregated before every shuffle and compared in tiles. Joins on a bucket's key or
leader have materialized inputs on both sides so that adaptive query execution (AQE) can split
skewed partitions.
"""

import math
from abc import ABC, abstractmethod
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    nullif,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from larkwood.limits import GROUP_ROWS
from larkwood.operators.relational.components import connected_components
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_per_group
from larkwood.sources.scratch import (
    Materializer,
    finished_step,
    materialize,
    temporary_tables,
)

# A bucket's remaining pairs are compared in tiles of about this many members per side. A tile takes
# a few seconds, and smaller tiles would only replicate each sketch more often.
_TILE_MEMBERS = 2048

# An item with many matches in a sub-bucket (cell) was probably connected in the previous, smaller
# one, so each round finds few edges per item regardless of bucket size.
_FIRST_CELL_MEMBERS = 64
_CELL_GROWTH = 32

# Near duplicates share dozens of buckets, so using a sub-bucket in each would compare all pairs. A
# few sub-buckets per item overlap enough to connect them.
_CELLS_PER_ITEM = 3

# One edge is enough to connect an item to a component. When items have many candidates, verify this
# many per item first, then only the candidates that are still in other components.
_FIRST_TRIES = 4
_TRIES_GROWTH = 8

# A large component dominates dozens of buckets, and outside items would be compared with it in
# each. If a bucket holds at least this count and fraction of its members, the comparisons run once
# in a pooled bucket for that component.
_LEAST_POOLED_MEMBERS = 64
_LEAST_POOLED_SHARE = 1 / 8

# Each pass costs dozens of jobs, so only add one per this multiple of `GROUP_ROWS` members.
_GROUPS_PER_PASS = 50


class Similarity(ABC):
    """Strategy for generating candidate pairs and verifying matches."""

    # Number of passes over the keys. Extra passes reduce peak disk usage when items have many keys.
    key_passes = 1

    # Buckets up to this size are expanded directly into candidate pairs. This shuffles a sketch
    # with every member, so it is best suited to small sketches.
    paired_members = 0

    @abstractmethod
    def keys(self, sketch: Column) -> Column:
        """Return an item's blocking keys as an array of longs."""

    @abstractmethod
    def is_close(self, sketch: Column, other: Column) -> Column:
        """Return whether two items that share a key are candidates for a full comparison."""

    @abstractmethod
    def contents(self, items: DataFrame) -> DataFrame:
        """Return the `node` and full `content` of the given items."""

    @abstractmethod
    def is_similar(self, content: Column, other: Column) -> Column:
        """Return whether two items match on their full contents."""

    def counts_under(self, key: Column, sketch: Column, other: Column) -> Column:
        """Return whether to emit a candidate pair for `key`. At least one shared key must pass."""
        return lit(True)


def find_similar_components(items: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each matched `node` and its `component`.

    `items` must be materialized and have `node` and `sketch` columns. Blocking keys that are not
    derived from the sketch may be supplied in a `keys` column.
    """
    with temporary_tables(items.sparkSession) as materializer:
        return Buckets(items, similarity, materializer).groups()


class Buckets:
    """Index of items that share a blocking key. The input is not read after construction."""

    def __init__(
        self, items: DataFrame, similarity: Similarity, materializer: Materializer
    ):
        self._similarity = similarity
        self._keep = materializer
        self._pairs: list[DataFrame] = []
        key = explode(similarity.keys(col("sketch"))).alias("key")
        keyed_items = items.select("node", "sketch", key)
        self._members = _run_in_passes(
            keyed_items, similarity.key_passes, self._sort_out
        )
        endpoints = (
            pairs.select(explode(array("node", "other"))) for pairs in self._pairs
        )
        candidate_nodes = Lookup(
            reduce(DataFrame.union, endpoints, self._members.select("node")).distinct()
        )
        self._items = finished_step(
            candidate_nodes.join_unsorted(items.drop("keys"), "node")
        )
        self._sketches = self._items.select("node", "sketch")

    def groups(self) -> DataFrame:
        """Return each matched `node` and its `component`, materialized to outlive temp tables."""
        num_members, max_bucket_size = self._members.agg(
            F.count("*"), F.max("members")
        ).first()
        rows_per_pass = _GROUPS_PER_PASS * GROUP_ROWS.of(self._members.sparkSession)
        num_passes = min(
            math.ceil(num_members / rows_per_pass) or 1, self._similarity.key_passes
        )
        sketch_columns = col("sketch"), col("other_sketch")
        is_close = self._similarity.is_close(*sketch_columns)

        def find_leader_candidates(batch: DataFrame) -> DataFrame:
            leader_pairs = _join_pair_attributes(
                batch.select("node", "other").distinct(), self._sketches
            )
            return finished_step(leader_pairs.filter(is_close).select("node", "other"))

        def verify_and_merge(groups: DataFrame, pairs: DataFrame) -> DataFrame:
            new_edges = self._links(pairs)
            return (
                groups
                if new_edges.isEmpty()
                else finished_step(_merge_components(groups, new_edges))
            )

        with_leaders = self._members.join(_select_bucket_leaders(self._members), "key")
        followers = self._keep(with_leaders.filter("node <> other"))
        candidates = _run_in_passes(followers, num_passes, find_leader_candidates)
        if self._pairs:
            small_bucket_pairs = materialize(
                reduce(DataFrame.union, self._pairs).distinct()
            )
            star_pairs = small_bucket_pairs.groupBy("node").agg(
                F.max("other").alias("other")
            )
            candidates = candidates.union(star_pairs)
        groups = finished_step(connected_components(self._links(candidates)))
        sub_bucket_size = _FIRST_CELL_MEMBERS
        while 2 * sub_bucket_size < (max_bucket_size or 0):
            pairs = self._across(
                _assign_sub_buckets(followers, sub_bucket_size), groups, is_close
            )
            groups = verify_and_merge(
                groups, _sample_pairs_per_node(pairs, _FIRST_TRIES)
            )
            sub_bucket_size *= _CELL_GROWTH
        should_emit = col("is_pool") | self._similarity.counts_under(
            col("key"), *sketch_columns
        )
        find_cross_pairs = partial(
            self._across, groups=groups, is_wanted=is_close & should_emit
        )
        pairs, sample_size = (
            _run_in_passes(
                followers.filter("members > 2"), num_passes, find_cross_pairs
            ),
            _FIRST_TRIES,
        )
        if self._pairs:
            pairs = materialize(
                pairs.union(
                    _filter_pending_pairs(small_bucket_pairs, star_pairs, groups)
                ).distinct()
            )
        while _mean_pairs_per_node(pairs) > 2 * sample_size:
            sampled_pairs = materialize(_sample_pairs_per_node(pairs, sample_size))
            groups = verify_and_merge(groups, sampled_pairs)
            pairs = materialize(_filter_pending_pairs(pairs, sampled_pairs, groups))
            sample_size *= _TRIES_GROWTH
        return verify_and_merge(groups, pairs)

    def _sort_out(self, keyed_items: DataFrame) -> DataFrame:
        """Materialize candidate pairs for small buckets and return the members of larger ones."""
        members = _drop_singleton_buckets(keyed_items)
        max_paired_size = self._similarity.paired_members
        if not max_paired_size:
            return self._keep(members.drop("sketch"))
        with temporary_tables(keyed_items.sparkSession) as local_materializer:
            members, is_small = (
                local_materializer(members),
                col("members") <= max_paired_size,
            )
            self._pairs.append(
                materialize(
                    _find_candidate_pairs(members.filter(is_small), self._similarity)
                )
            )
            return self._keep(members.filter(~is_small).drop("sketch"))

    def _links(self, pairs: DataFrame) -> DataFrame:
        return finished_step(_confirm(pairs.distinct(), self._items, self._similarity))

    def _across(
        self, followers: DataFrame, groups: DataFrame, is_wanted: Column
    ) -> DataFrame:
        """Return cross-component follower pairs that share a bucket and satisfy `is_wanted`."""
        with temporary_tables(followers.sparkSession) as materializer:
            unresolved = _find_unresolved_followers(
                followers.select("key", "node"), groups, materializer
            )
            pairs = _pairs_across_groups(
                materializer(unresolved.join(self._sketches, "node"))
            )
            return finished_step(
                pairs.filter(is_wanted).select("node", "other").distinct()
            )


def _run_in_passes(
    df: DataFrame, num_passes: int, step: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Split `df` by key, run a materializing `step` on each part in turn, and union the results."""
    pass_id = pmod("key", lit(num_passes))
    return reduce(
        DataFrame.union,
        (step(df.filter(pass_id == index)) for index in range(num_passes)),
    )


def _drop_singleton_buckets(keyed_items: DataFrame) -> DataFrame:
    """Drop single-item buckets and add the bucket size as `members`."""
    sizes = keyed_items.groupBy("key").agg(F.count("*").alias("members"))
    return Lookup(finished_step(sizes.filter("members > 1"))).join_unsorted(
        keyed_items, "key"
    )


def _find_candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Self-join on the blocking key to find distinct pairs (`node < other`) with close sketches."""
    members = members.select("key", "node", "sketch")
    joined = members.join(
        members.toDF("key", "other", "other_sketch").hint("merge"), "key"
    )
    is_close = similarity.is_close(col("sketch"), col("other_sketch"))
    return (
        joined.filter(expr("node < other") & is_close)
        .select("node", "other")
        .distinct()
    )


def _filter_pending_pairs(
    pairs: DataFrame, compared_pairs: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return the pairs that have not been compared and still span two components."""
    pending = _with_components(
        pairs.join(compared_pairs, pairs.columns, "anti"), groups
    )
    return pending.filter("component <> other_component").select(pairs.columns)


def _assign_sub_buckets(followers: DataFrame, size: int) -> DataFrame:
    """Salt large buckets' keys so each follower is in a few sub-buckets of about `size` members."""
    oversized = followers.filter(col("members") > 2 * size)
    sampled = top_per_group(oversized, "node", [xxhash64("key")], _CELLS_PER_ITEM)
    salt = pmod(xxhash64("key", "node"), ceil(col("members") / size))
    return sampled.withColumn("key", xxhash64("key", salt))


def _mean_pairs_per_node(pairs: DataFrame) -> float:
    """Return the mean number of pairs per distinct `node`."""
    return pairs.groupBy("node").count().agg(avg("count")).first()[0] or 0.0


def _sample_pairs_per_node(pairs: DataFrame, count: int) -> DataFrame:
    """Sample up to `count` pairs per node by hash."""
    return top_per_group(pairs, "node", [xxhash64("node", "other")], count).drop("rank")


def _with_components(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Add `component` and `other_component`. An unmatched node is its own component."""
    for node_col, component_col in (
        ("node", "component"),
        ("other", "other_component"),
    ):
        joined = pairs.join(groups.toDF(node_col, component_col), node_col, "left")
        pairs = joined.withColumn(component_col, coalesce(component_col, node_col))
    return pairs


def _merge_components(groups: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge components incrementally, running connected components on only the new `edges`."""
    component_edges = (
        _with_components(edges, groups)
        .select("component", "other_component")
        .distinct()
    )
    id_mapping = connected_components(component_edges.toDF("node", "other"))
    remapped = groups.join(id_mapping.toDF("component", "new"), "component", "left")
    return id_mapping.union(
        remapped.select("node", coalesce("new", "component"))
    ).distinct()


def _select_bucket_leaders(members: DataFrame) -> DataFrame:
    """Return the leader of each `key` as `other`.

    The leader is the member with the most key collisions, which is likely a component's original.
    """
    collisions = F.sum("members").over(Window.partitionBy("node"))
    leader = max_by("node", struct("meetings", "node")).alias("other")
    return finished_step(
        members.withColumn("meetings", collisions).groupBy("key").agg(leader)
    )


def _join_pair_attributes(pairs: DataFrame, attributes: DataFrame) -> DataFrame:
    """Join the second column of `attributes` for `node` and, prefixed with `other_`, for `other`.

    `other` may be a leader and therefore a hot key. Joining it last, when the rows are already
    wide, lets Spark's skew detection see their full size.
    """
    return pairs.join(attributes, "node").join(
        attributes.toDF("other", f"other_{attributes.columns[1]}"), "other"
    )


def _confirm(pairs: DataFrame, items: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter distinct candidate pairs to verified matches, fetching only the contents they need."""
    pairs = materialize(pairs.select("node", "other"))
    if pairs.isEmpty():
        return pairs
    candidate_nodes = pairs.select(
        explode(array("node", "other")).alias("node")
    ).distinct()
    contents = materialize(similarity.contents(items.join(candidate_nodes, "node")))
    is_similar = similarity.is_similar(col("content"), col("other_content"))
    return (
        _join_pair_attributes(pairs, contents)
        .filter(is_similar)
        .select("node", "other")
    )


def _find_unresolved_followers(
    followers: DataFrame, groups: DataFrame, materializer: Materializer
) -> DataFrame:
    """Return one row per follower with its `component` and its multi-component `buckets`.

    The `strays` column counts a bucket's minority followers: those outside its `largest` component.
    """
    with_components = followers.join(groups, "node", "left")
    with_components = materializer(
        with_components.withColumn("component", coalesce("component", "node"))
    )
    bucket_stats = (
        with_components.groupBy("key", "component")
        .count()
        .groupBy("key")
        .agg(
            max_by("component", "count").alias("largest"),
            F.sum("count").alias("followers"),
            (F.sum("count") - F.max("count")).alias("strays"),
        )
    )
    unresolved = with_components.join(
        materialize(bucket_stats.filter("strays > 0")), "key"
    )
    by_node = (
        _pool_large_components(unresolved, groups).repartition("node").groupBy("node")
    )
    bucket_list = collect_list(struct(*bucket_stats.columns, "is_pool")).alias(
        "buckets"
    )
    return by_node.agg(F.min("component").alias("component"), bucket_list)


def _pool_large_components(unresolved: DataFrame, groups: DataFrame) -> DataFrame:
    """Move each large component from the buckets it dominates into a single pooled bucket.

    Minority followers are copied to the pool. They also remain in their original buckets because
    they are not compared with each other in a pool.
    """
    sizes = groups.groupBy(col("component").alias("largest")).count()
    large_components = Lookup(sizes.filter(col("count") >= _LEAST_POOLED_MEMBERS))
    unresolved = unresolved.withColumn("is_pool", lit(False))
    if not large_components.count:
        return unresolved
    with_sizes = large_components.join_unsorted(unresolved, "largest", "left")
    min_members = greatest(
        col("count") * _LEAST_POOLED_SHARE, lit(_LEAST_POOLED_MEMBERS)
    )
    should_pool = col("followers") - col("strays") >= min_members
    is_minority = col("component") != col("largest")

    pooled = materialize(
        with_sizes.filter(should_pool).select("largest", "node", "component").distinct()
    )
    totals = pooled.groupBy("largest").agg(
        count_if(~is_minority).alias("followers"), count_if(is_minority).alias("strays")
    )
    pools = pooled.join(materialize(totals), "largest").withColumns(
        {"key": xxhash64(lit("pool"), "largest"), "is_pool": lit(True)}
    )
    remaining_count = when(should_pool, col("strays")).otherwise(col("followers"))
    remaining = with_sizes.filter(is_minority | ~should_pool).withColumn(
        "followers", remaining_count
    )
    return remaining.select(unresolved.columns).unionByName(pools)


def _pairs_across_groups(unsettled: DataFrame) -> DataFrame:
    """Pair minority followers with same-bucket followers in other components via a tiled join."""

    def count_tiles(count_col: str) -> Column:
        return ceil(col(count_col) / _TILE_MEMBERS)

    def assign_tile(count_col: str) -> Column:
        return pmod(xxhash64("node"), count_tiles(count_col))

    def explode_tiles(count_col: str) -> Column:
        return explode(sequence(lit(0), count_tiles(count_col) - 1))

    def is_minority(bucket: Column) -> Column:
        return bucket["largest"] != col("component")

    def explode_buckets(predicate: Callable[[Column], Column]) -> DataFrame:
        exploded = unsettled.withColumn(
            "bucket", explode(F.filter("buckets", predicate))
        )
        return exploded.select("node", "component", "sketch", "bucket.*")

    minority_followers = explode_buckets(is_minority).select(
        "key",
        "is_pool",
        assign_tile("strays").alias("row"),
        explode_tiles("followers").alias("column"),
        "node",
        "component",
        "sketch",
    )
    followers = explode_buckets(
        lambda bucket: ~(bucket["is_pool"] & is_minority(bucket))
    ).select(
        "key",
        explode_tiles("strays").alias("row"),
        assign_tile("followers").alias("column"),
        col("node").alias("other"),
        # Treat the largest component as last so that ordering by component emits each pair once.
        nullif("component", "largest").alias("other_component"),
        col("sketch").alias("other_sketch"),
    )
    # Avoid a broadcast join: Spark estimates from the stored size, before sketches are replicated.
    joined = minority_followers.join(followers.hint("merge"), ["key", "row", "column"])
    return joined.filter("other_component IS NULL OR component < other_component")
