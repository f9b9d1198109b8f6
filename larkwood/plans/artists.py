"""Queries that apply and audit artist aliases and check catalogue coverage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from larkwood.operators.listening import alias_graph, catalogue
from larkwood.operators.listening.aliases import (
    count_alias_conflicts,
    filter_complete_corrections,
    apply_artist_aliases,
    aggregate_by_canonical_artist,
)
from larkwood.operators.listening.lookalikes import find_alias_candidates
from larkwood.operators.listening.plays import compute_artist_totals
from larkwood.plans.shared import (
    ALIASES_SQL,
    ARTIST_NAMES_SQL,
    CORRECTED_PLAYS_SQL,
    read_aliases,
    read_corrected_plays,
    read_pairs,
)
from larkwood.sources.scratch import new_scratch_path
from larkwood.sources.stored import save_table
from larkwood.sources.tables import read_table


def dedupe_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Return the latest alias per misspelt artist; multiple targets indicate a conflict."""
    return count_alias_conflicts(read_table(spark, tables, "artist_aliases"))


DEDUPE_ALIASES_SQL = """
    SELECT bad_id, arg_max(a.good_id, line_no) AS good_id, count(*) AS alias_rows,
           count(DISTINCT a.good_id) AS targets
    FROM artist_aliases a WHERE bad_id IS NOT NULL AND a.good_id IS NOT NULL GROUP BY bad_id
"""


def resolve_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Return every play row with its source and canonical artist ids."""
    plays = read_table(spark, tables, "plays").select(
        "user_id", col("artist_id").alias("source_artist_id"), "artist_id", "play_count"
    )
    return apply_artist_aliases(plays, read_aliases(spark, tables))


RESOLVE_ALIASES_SQL = f"""
    SELECT user_id, p.artist_id AS source_artist_id, coalesce(good_id, p.artist_id) AS artist_id,
           play_count
    FROM plays p LEFT JOIN ({ALIASES_SQL}) ON p.artist_id = bad_id
"""


def merge_play_counts(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Aggregate play counts by user and canonical artist, write the result and read it back."""
    merged = aggregate_by_canonical_artist(
        read_table(spark, tables, "plays"), read_aliases(spark, tables)
    )
    return save_table(merged, output or new_scratch_path(spark, "merged-play-counts"))


MERGE_PLAY_COUNTS_SQL = f"""
    SELECT user_id, artist_id, sum(play_count)::BIGINT AS play_count, count(*) AS source_rows,
           count(DISTINCT source_artist_id) AS spellings
    FROM ({RESOLVE_ALIASES_SQL})
    WHERE user_id IS NOT NULL AND artist_id IS NOT NULL AND play_count IS NOT NULL GROUP BY ALL
"""


def alias_name_audit(spark: SparkSession, tables: str) -> DataFrame:
    """Return each alias with both artist names and the affected play counts, for manual review."""
    artists, plays = (read_table(spark, tables, name) for name in ("artists", "plays"))
    return catalogue.audit_aliases(read_aliases(spark, tables), artists, plays)


ALIAS_NAME_AUDIT_SQL = f"""
    WITH artist_names AS ({ARTIST_NAMES_SQL})
    SELECT bad_id, good_id,
           (SELECT name FROM artist_names WHERE artist_id = bad_id) AS bad_name,
           (SELECT name FROM artist_names WHERE artist_id = good_id) AS good_name,
           count(artist_id) AS play_rows, coalesce(sum(play_count), 0)::BIGINT AS play_total
    FROM ({ALIASES_SQL}) LEFT JOIN plays ON artist_id = bad_id GROUP BY bad_id, good_id
"""


def alias_chain_ends(spark: SparkSession, tables: str) -> DataFrame:
    """Resolve each alias chain to its final id, showing what a single hop leaves unresolved."""
    return alias_graph.resolve_alias_chains(read_aliases(spark, tables))


ALIAS_CHAIN_ENDS_SQL = f"""
    WITH RECURSIVE aliases AS ({ALIASES_SQL}),
    moves AS (SELECT * FROM aliases WHERE bad_id <> good_id),
    walks(bad_id, trail) AS (
        SELECT bad_id, [bad_id] FROM aliases
        UNION ALL
        SELECT w.bad_id, list_append(trail, good_id)
        FROM walks w JOIN moves m ON trail[-1] = m.bad_id WHERE NOT list_contains(trail, good_id)),
    ends AS (SELECT * FROM walks WHERE trail[-1] NOT IN (SELECT bad_id FROM moves))
    SELECT bad_id, trail[-1] AS final_id, (len(trail) - 1)::INTEGER AS hops, trail IS NULL AS cyclic
    FROM aliases LEFT JOIN ends USING (bad_id)
"""


def alias_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Find connected components of artist ids in the full alias history to spot suspect merges."""
    return alias_graph.find_alias_components(
        read_table(spark, tables, "artist_aliases")
    )


ALIAS_GROUPS_SQL = """
    WITH RECURSIVE links AS (
        SELECT unnest([bad_id, good_id]) AS here, unnest([good_id, bad_id]) AS there
        FROM artist_aliases WHERE bad_id IS NOT NULL AND good_id IS NOT NULL),
    reach(artist_id, here) AS (
        SELECT here, here FROM links
        UNION
        SELECT artist_id, there FROM reach JOIN links USING (here))
    SELECT artist_id, min(here) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL
"""


def suggest_aliases(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest missing aliases by exact or fuzzy name matching against more popular artists."""
    aliases = filter_complete_corrections(read_table(spark, tables, "artist_aliases"))
    aliased_ids = aliases.selectExpr("bad_id AS artist_id").distinct()
    names = catalogue.artist_names(read_table(spark, tables, "artists")).dropna()
    listeners = compute_artist_totals(read_pairs(spark, tables)).select(
        "artist_id", "listeners"
    )
    unaliased = names.join(aliased_ids, "artist_id", "anti")
    return find_alias_candidates(
        unaliased.join(listeners, "artist_id", "left").fillna(0, "listeners")
    )


def played_catalogue(spark: SparkSession, tables: str) -> DataFrame:
    """Return the catalogue entries of artists that have plays after alias resolution."""
    artists = read_table(spark, tables, "artists")
    return catalogue.entries_for(artists, read_corrected_plays(spark, tables))


PLAYED_CATALOGUE_SQL = (
    f"SELECT * FROM artists SEMI JOIN ({CORRECTED_PLAYS_SQL}) USING (artist_id)"
)


def uncatalogued_artists(spark: SparkSession, tables: str) -> DataFrame:
    """Return played artists with a missing or blank name, which would be recommended unnamed."""
    plays, artists = (read_table(spark, tables, name) for name in ("plays", "artists"))
    return catalogue.unnamed_artists(plays, artists)


UNCATALOGUED_ARTISTS_SQL = r"""
    SELECT artist_id,
           if(EXISTS (FROM artists a WHERE a.artist_id = p.artist_id), 'blank', 'absent') AS reason,
           count(*) AS play_rows, count(DISTINCT user_id) AS users
    FROM plays p
    ANTI JOIN (FROM artists WHERE regexp_matches(name, '[^\x00-\x20]')) USING (artist_id)
    WHERE artist_id IS NOT NULL GROUP BY artist_id
"""
