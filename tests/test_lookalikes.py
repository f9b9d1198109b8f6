"""Test alias suggestions against brute-force pairwise matching of synthetic artist names."""

import random

from larkwood.operators.listening.lookalikes import find_alias_candidates, name_key
from larkwood.plans.artists import suggest_aliases
from larkwood.sources.literals import create_dataframe
from tests import made_up
from tests.comparing import assert_rows_equal


def bounded_edit_distance(left, right):
    """Return the edit distance (0 or 1) if the keys match, otherwise None."""
    if left == right or min(len(left), len(right)) < 8:
        return 0 if left == right != "" else None
    if len(left) == len(right):
        return 1 if sum(a != b for a, b in zip(left, right)) == 1 else None
    shorter, longer = sorted((left, right), key=len)
    return (
        1
        if any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))
        else None
    )


def test_name_key_ignores_case_accents_and_punctuation():
    assert name_key(" Straße-É ① \U0001f3b5") == "strassee1"
    assert name_key("?!") == ""


def test_selects_most_popular_match_per_artist(spark, any_limits):
    rng = random.Random(0)
    names = [
        "".join(rng.choices("aaáb\U00020000", k=rng.randint(7, 9))) for _ in range(150)
    ]
    names += ["The Anvil", "the anvil!", "THE ANVILS", "!!", "??", "", None] + [
        "Same"
    ] * 40
    artists = [
        (artist_id, name, rng.randrange(4)) for artist_id, name in enumerate(names)
    ]
    ranked_artists = sorted(
        (row for row in artists if row[1]), key=lambda row: (-row[2], row[0])
    )
    expected = []
    for rank, (bad_id, bad_name, bad_listeners) in enumerate(ranked_artists):
        for good_id, name, listeners in ranked_artists[:rank]:
            if (
                edits := bounded_edit_distance(name_key(bad_name), name_key(name))
            ) is not None:
                expected.append(
                    (bad_id, good_id, bad_name, name, edits, bad_listeners, listeners)
                )
                break
    assert {row[4] for row in expected} == {0, 1}
    artists_df = create_dataframe(
        spark, artists, "artist_id bigint, name string, listeners bigint"
    )
    assert_rows_equal(find_alias_candidates(artists_df), expected)


def test_suggestions_exclude_existing_aliases_and_rank_by_listener_count(
    spark, tmp_path, empty_tables
):
    rows_by_table = {
        "artists": [
            (1, "Anvil"),
            (2, "anvil"),
            (2, None),
            (3, "ANVIL"),
            (None, "Anvil"),
        ],
        "artist_aliases": [(1, 3, 1), (2, 1, None)],
        "plays": [(7, 2, 1), (7, 2, 4), (8, 1, 0), (None, 1, 5), (7, 3, 1), (8, 3, 1)],
    }
    suggestions_df = suggest_aliases(
        spark, made_up.write_tables(tmp_path, rows_by_table)
    )
    assert_rows_equal(suggestions_df, [(1, 2, "Anvil", "anvil", 0, 0, 1)])
    assert suggest_aliases(spark, empty_tables).isEmpty()
