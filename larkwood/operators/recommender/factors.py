"""A fitted recommender: one factor vector per user and per artist, scored by dot product."""

import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.types import IntegralType

from larkwood.functions.chance import random_int_below
from larkwood.functions.vectors import l2_normalize, dot
from larkwood.limits import WAVE_BYTES
from larkwood.operators.listening.plays import USER_ARTIST_KEY
from larkwood.operators.relational.lookup import Lookup, join_each
from larkwood.operators.relational.ranking import top_per_group
from larkwood.operators.vectors.products import DotProductGrid
from larkwood.operators.vectors.search import search_top_k
from larkwood.sources.scratch import finished_step, ensure_materialized
from larkwood.sources.stored import VersionedTable

_USER = "user"
_ARTIST = "artist"

# Cap the number of scoring waves, since each one reshuffles both factor tables.
_MOST_WAVES = 8


class Factors:
    """User vectors (`user_id`, `features`) and artist vectors (`artist_id`, `features`).

    Both tables stay distributed. Scores rank artists for a user; they are not probabilities.
    """

    def __init__(self, users: DataFrame, artists: DataFrame):
        self.users = Lookup(users.select("user_id", "features"))
        self.artists = Lookup(artists.select("artist_id", "features"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Factors":
        """Load the latest factors saved at `path`."""
        saved_factors = VersionedTable(spark, path).read()
        users, artists = (
            saved_factors.filter(col("kind") == kind).withColumnRenamed(
                "id", f"{kind}_id"
            )
            for kind in (_USER, _ARTIST)
        )
        return cls(users, artists)

    def save(self, path: str) -> DataFrame:
        """Save the vectors and return them as read back: `kind`, `id` and `features`.

        Users and artists are two partitions of a single write, so an interrupted job can never
        leave a mix of vectors from different training runs.
        """
        users, artists = (
            _as_vectors(lookup.table).withColumn("kind", lit(kind))
            for lookup, kind in ((self.users, _USER), (self.artists, _ARTIST))
        )
        table = VersionedTable(users.sparkSession, path, partition_by=["kind"])
        return table.replace(
            users.unionByName(artists).select("kind", "id", "features")
        )

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add a `score` for each row's user and artist, or null if either has no vector.

        If neither side can be broadcast, joins would shuffle a vector with every row. Vector blocks
        are replicated instead whenever that requires fewer copies. Otherwise the rows are joined
        in sequential waves, and only the scores from each wave are retained.
        """
        if self.users.is_small or self.artists.is_small:
            return self._score_by_joins(pairs)
        pairs, grid = ensure_materialized(pairs), DotProductGrid(
            self.users, self.artists
        )
        has_integer_ids = all(
            isinstance(pairs.schema[key].dataType, IntegralType)
            for key in USER_ARTIST_KEY
        )
        row_count = pairs.count()
        if has_integer_ids and grid.copies < row_count:
            return grid.score(pairs)
        # Each row's user vector is shuffled for the artist join and may also spill during its sort.
        estimated_bytes = 2 * row_count * self.users.size / max(self.users.count, 1)
        num_waves = min(
            math.ceil(estimated_bytes / WAVE_BYTES.of(pairs.sparkSession)), _MOST_WAVES
        )
        if num_waves <= 1:
            return self._score_by_joins(pairs)
        wave_dfs = (
            pairs.filter(random_int_below(num_waves, "wave", USER_ARTIST_KEY) == i)
            for i in range(num_waves)
        )
        return reduce(
            DataFrame.union, map(finished_step, map(self._score_by_joins, wave_dfs))
        )

    def _score_by_joins(self, pairs: DataFrame) -> DataFrame:
        lookups = [
            ("user_id", self.users.renamed(features="_taste")),
            ("artist_id", self.artists.renamed(features="_style")),
        ]
        # Join the broadcast side last so that its vectors are not shuffled.
        lookups.sort(key=lambda item: item[1].is_small)
        joined = join_each(pairs, "left", **dict(lookups))
        return joined.select(*pairs.columns, dot("_taste", "_style").alias("score"))

    def recommend(
        self,
        count: int = 5,
        users: DataFrame | None = None,
        exclude: DataFrame | None = None,
        recall: float = 1.0,
    ) -> DataFrame:
        """Return each user's top `count` artists: `user_id`, `rank`, `artist_id` and `score`.

        `users` restricts the output to those users; any without a vector get no rows. Pairs in
        `exclude` are never recommended, and the next best artists take their place. Results are
        exact by default; a lower `recall` runs a cheaper approximate search with about that recall.
        """
        user_lookup = (
            None if users is None else Lookup(users.select("user_id").distinct())
        )

        def filter_users(df: DataFrame) -> DataFrame:
            return (
                df if user_lookup is None else user_lookup.join(df, "user_id", "semi")
            )

        if exclude is not None:
            exclude = filter_users(exclude).selectExpr(
                "user_id AS query_id", "artist_id AS item_id"
            )
        user_vectors = _as_vectors(filter_users(self.users.table))
        top_artists = search_top_k(
            user_vectors, _as_vectors(self.artists.table), count, exclude, recall
        )
        return top_artists.toDF("user_id", "rank", "artist_id", "score")

    def audience(self, count: int = 5) -> DataFrame:
        """Return each artist's top `count` users: `artist_id`, `rank`, `user_id` and `score`."""
        top_users = search_top_k(
            _as_vectors(self.artists.table), _as_vectors(self.users.table), count
        )
        return top_users.toDF("artist_id", "rank", "user_id", "score")

    def similar_artists(self, count: int = 5) -> DataFrame:
        """Return each artist's nearest neighbours by cosine similarity (0 for a zero vector)."""
        unit_vectors = _as_vectors(self.artists.table).withColumn(
            "features", l2_normalize("features")
        )
        # Drop self-matches afterwards; excluding them in the search would reshuffle every probe.
        nearest = search_top_k(unit_vectors, unit_vectors, count + 1)
        neighbours = nearest.filter("(query_id = item_id) IS NOT TRUE")
        return top_per_group(neighbours, "query_id", ["rank"], count).select(
            col("query_id").alias("artist_id"),
            "rank",
            col("item_id").alias("other_artist_id"),
            greatest(least("score", lit(1.0)), lit(-1.0)).alias("similarity"),
        )


def _as_vectors(factors: DataFrame) -> DataFrame:
    return factors.toDF("id", "features")
