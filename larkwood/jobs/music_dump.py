"""Ingest a listening data dump: three text files of play counts, artist names and aliases."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from larkwood.operators.listening.aliases import (
    apply_artist_aliases,
    get_latest_aliases,
)
from larkwood.session import run_concurrently
from larkwood.sources.formats import ALIAS_LINES, ARTIST_LINES, PLAY_LINES
from larkwood.sources.lines import LineFormat, scan_lines
from larkwood.sources.stored import save_table


def read_artists(spark: SparkSession, path: str) -> DataFrame:
    """Read `artist_id` and the trimmed `name` from each valid line."""
    return ARTIST_LINES.parse(scan_lines(spark, path).select("line"))


def read_aliases(spark: SparkSession, path: str, strict: bool = False) -> DataFrame:
    """Read one `good_id` per `bad_id`, keeping the last valid line in the file for each."""
    aliases = ALIAS_LINES.parse(scan_lines(spark, path), strict)
    return get_latest_aliases(aliases, order="place").drop("place")


def read_play_counts(
    spark: SparkSession, play_path: str, alias_path: str, strict: bool = False
) -> DataFrame:
    """Read all valid play records and resolve artist aliases, without aggregating or filtering."""
    plays = PLAY_LINES.parse(scan_lines(spark, play_path).select("line"), strict)
    return apply_artist_aliases(plays, read_aliases(spark, alias_path, strict))


def load_dump(
    spark: SparkSession, play_path: str, artist_path: str, alias_path: str, output: str
) -> DataFrame:
    """Store a dump as typed tables, quarantine its malformed lines and reconcile the counts.

    Writes the tables `plays`, `artists` and `aliases` under `output`, and each one's rejected
    lines, with their file and reason, under `output/quarantine`. Returns one row per table.
    """

    def load_dataset(
        line_format: LineFormat, path: str, valid_df: DataFrame, artist_col: str
    ) -> DataFrame:
        lines_df = scan_lines(spark, path).drop("place")
        rejected_df = save_table(
            line_format.rejects(lines_df), f"{output}/quarantine/{line_format.name}"
        )
        return save_table(valid_df, f"{output}/{line_format.name}").agg(
            lit(line_format.name).alias("dataset"),
            lit(lines_df.count()).cast("long").alias("lines_read"),
            lit(rejected_df.count()).cast("long").alias("lines_rejected"),
            count("*").alias("rows_stored"),
            count_distinct(artist_col).alias("distinct_artists"),
        )

    datasets = [
        (
            PLAY_LINES,
            play_path,
            read_play_counts(spark, play_path, alias_path),
            "artist_id",
        ),
        (ARTIST_LINES, artist_path, read_artists(spark, artist_path), "artist_id"),
        (ALIAS_LINES, alias_path, read_aliases(spark, alias_path), "good_id"),
    ]
    reports = run_concurrently(
        spark, (partial(load_dataset, *dataset) for dataset in datasets)
    )
    return reduce(DataFrame.unionByName, reports)
