"""Graph operations on artist aliases: chain resolution and connected components.

Both take O(log n) iterations, where n is the longest path length, and materialize each iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from larkwood.operators.listening.aliases import filter_complete_corrections
from larkwood.operators.relational.components import connected_components
from larkwood.operators.relational.lookup import Lookup

# Each jump reuses the previous iteration's materialized table, so path length grows 4x per iteration.
_JUMPS_PER_PASS = 3


def resolve_alias_chains(aliases: DataFrame) -> DataFrame:
    """Resolve each alias to its canonical artist: one that has no alias or maps to itself.

    Returns `bad_id`, `final_id`, `hops` and `cyclic`. Chains that enter a cycle have null
    `final_id` and `hops`. Uses pointer jumping: each path is extended by the whole path of its
    current endpoint. The unresolved path closest to a canonical artist always resolves, so an
    iteration that resolves none leaves only cyclic chains.
    """
    is_self_alias = col("bad_id") == col("good_id")
    paths = Lookup(
        aliases.select(
            "bad_id",
            col("good_id").alias("reached"),
            (~is_self_alias).cast("long").alias("hops"),
            is_self_alias.alias("ended"),
        )
    )
    previous_count = None
    while (unresolved_count := paths.table.filter("NOT ended").count()) not in (
        0,
        previous_count,
    ):
        successors = paths.renamed(
            bad_id="reached", reached="next", hops="more", ended="ends"
        )
        active_paths = paths.table.filter("NOT ended")
        for _ in range(_JUMPS_PER_PASS):
            active_paths = successors.join(active_paths, "reached", "left").select(
                "bad_id",
                coalesce("next", "reached").alias("reached"),
                (col("hops") + coalesce("more", lit(0))).alias("hops"),
                coalesce("ends", lit(True)).alias("ended"),
            )
        paths = Lookup(paths.table.filter("ended").unionByName(active_paths))
        previous_count = unresolved_count

    is_resolved = col("ended")
    return paths.table.select(
        "bad_id",
        when(is_resolved, col("reached")).alias("final_id"),
        when(is_resolved, col("hops")).cast("int").alias("hops"),
        (~is_resolved).alias("cyclic"),
    )


def find_alias_components(corrections: DataFrame) -> DataFrame:
    """Find connected components of artists, treating complete corrections as undirected edges.

    Returns `artist_id`, `group_id` (the smallest id in the component) and `group_size`.
    """
    edges = filter_complete_corrections(corrections).selectExpr(
        "bad_id AS node", "good_id AS other"
    )
    members = connected_components(edges).withColumnRenamed("node", "artist_id")
    components = members.groupBy("component").agg(
        F.min("artist_id").alias("group_id"), count("*").alias("group_size")
    )
    return Lookup(components).join(members, "component").drop("component")
