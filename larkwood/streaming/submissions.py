"""Streaming aggregations over song submissions.

Players can send duplicate and late events, with no bound on either. These jobs therefore set no
watermark: every submission id stays in the state store, and any stored total can still be
updated. Each micro-batch writes only the totals it changed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, stack, when
from pyspark.sql.streaming import StreamingQuery

from larkwood.functions.numbers import utc_date
from larkwood.operators.listening.aliases import apply_artist_aliases
from larkwood.operators.listening.plays import USER_ARTIST_KEY
from larkwood.sources.stored import VersionedTable
from larkwood.streaming.feed import Feed, make_merge_sink

_DAY_AND_ARTIST = ["play_day", "artist_id"]


class _RunningTotals:
    """Base class for jobs that upsert a streaming aggregation into a table keyed by `keys`."""

    def __init__(self, spark: SparkSession, output: str, keys: list[str]):
        self._spark = spark
        self._checkpoint = f"{output}/checkpoint"
        self._table = VersionedTable(spark, f"{output}/totals", keys)

    def read(self) -> DataFrame:
        """Read the totals as of the last completed micro-batch."""
        return self._table.read()

    def _follow(self, totals_df: DataFrame, source: Feed) -> StreamingQuery:
        writer = totals_df.writeStream.outputMode("update").foreachBatch(
            make_merge_sink(self._table)
        )
        return source.start(self._spark, writer, self._checkpoint)


class PlayCountStream(_RunningTotals):
    """Maintains `play_count` and `last_played_at` per user and canonical artist."""

    def __init__(self, spark: SparkSession, output: str, aliases: DataFrame):
        super().__init__(spark, output, USER_ARTIST_KEY)
        self._aliases = aliases

    def start(self, source: Feed) -> StreamingQuery:
        """Start or resume aggregating submissions from `source`."""
        submissions_df = source.rows(self._spark, "submissions").dropna(
            subset=USER_ARTIST_KEY
        )
        deduped_df = submissions_df.drop("received_at").dropDuplicates(
            ["submission_id"]
        )
        canonical_df = apply_artist_aliases(
            deduped_df, self._aliases, spread_by="submission_id"
        )
        totals_df = canonical_df.groupBy(*USER_ARTIST_KEY).agg(
            count("*").alias("play_count"), F.max("played_at").alias("last_played_at")
        )
        return self._follow(totals_df, source)


class DailyPlayStream(_RunningTotals):
    """Maintains `songs`, distinct `listeners` and `late_songs` per artist and UTC play date."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output, _DAY_AND_ARTIST)

    def start(self, source: Feed) -> StreamingQuery:
        """Start or resume aggregating submissions from `source`.

        Each submission is unpivoted into two fact rows for its day and artist: one for the play
        and one for the listener. A single deduplication then turns both metrics into plain
        counts, so no state row grows with the artist's number of listeners.
        """
        submissions_df = source.rows(self._spark, "submissions").dropna(
            subset=["artist_id", "played_at"]
        )
        play_day = utc_date("played_at")
        fact_type = col("fact")
        song_type = when(utc_date("received_at") > play_day, "late_song").otherwise(
            "song"
        )
        stacked_facts = stack(
            lit(2), song_type, "submission_id", lit("listener"), "user_id"
        )
        facts_df = submissions_df.select(
            play_day.alias("play_day"), "artist_id", stacked_facts.alias("fact", "id")
        ).dropna()
        totals_df = (
            facts_df.dropDuplicates()
            .groupBy(*_DAY_AND_ARTIST)
            .agg(
                count_if(fact_type != "listener").alias("songs"),
                count_if(fact_type == "listener").alias("listeners"),
                count_if(fact_type == "late_song").alias("late_songs"),
            )
        )
        return self._follow(totals_df, source)
