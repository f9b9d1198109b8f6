"""Test alias chains and connected components on deep, cyclic graphs against Python references."""

import random

from larkwood.operators.listening.alias_graph import (
    resolve_alias_chains,
    find_alias_components,
)
from larkwood.operators.listening.aliases import (
    apply_artist_aliases,
    aggregate_by_canonical_artist,
)
from larkwood.sources.literals import create_dataframe
from larkwood.sources.tables import SCHEMAS
from tests.comparing import assert_rows_equal

ALIAS_SCHEMA = "bad_id bigint, good_id bigint"


def test_aliases_resolve_one_hop_and_aggregation_is_separate(spark):
    aliases_df = create_dataframe(spark, [(20, 10), (30, 20)], ALIAS_SCHEMA)
    plays_df = create_dataframe(
        spark, [(1, 10, 2), (1, 20, 3), (1, 30, 4), (2, 40, 1)], SCHEMAS["plays"]
    )
    assert_rows_equal(
        apply_artist_aliases(plays_df, aliases_df),
        [(1, 10, 2), (1, 10, 3), (1, 20, 4), (2, 40, 1)],
    )
    aggregated_df = aggregate_by_canonical_artist(plays_df, aliases_df)
    assert_rows_equal(
        aggregated_df, [(1, 10, 5, 2, 2), (1, 20, 4, 1, 1), (2, 40, 1, 1, 1)]
    )


def test_resolved_chains_match_iterative_traversal(spark):
    rng = random.Random(5)
    aliases = {bad_id: rng.randrange(330) for bad_id in range(300)}
    aliases |= {bad_id: bad_id + 1 for bad_id in range(1000, 1700)}
    aliases |= {bad_id: 2000 + (bad_id + 1) % 64 for bad_id in range(1984, 2064)}

    def walk(start):
        node, hops = start, 0
        while aliases.get(node, node) != node:
            node, hops = aliases[node], hops + 1
            if hops > len(aliases):
                return start, None, None, True
        return start, node, hops, False

    assert_rows_equal(
        resolve_alias_chains(create_dataframe(spark, aliases.items(), ALIAS_SCHEMA)),
        map(walk, aliases),
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(-200, 200), rng.randrange(-200, 200)) for _ in range(220)]
    edges += [(node, node + 1) for node in range(1000, 1200)]
    edges += [(node, 5000) for node in range(2000, 2200)] + [(9000, 9000)]
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        components |= dict.fromkeys(merged, merged)
    actual_df = find_alias_components(
        create_dataframe(spark, [*edges, (None, 7000), (7001, None)], ALIAS_SCHEMA)
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component), len(component))
            for node, component in components.items()
        ],
    )
