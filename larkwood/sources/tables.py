"""Column names, schemas and a reader for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# The columns that describe a forest cell, in file order.
MEASURES = (
    "elevation",
    "aspect",
    "slope",
    "horizontal_distance_to_hydrology",
    "vertical_distance_to_hydrology",
    "horizontal_distance_to_roadways",
    "hillshade_9am",
    "hillshade_noon",
    "hillshade_3pm",
    "horizontal_distance_to_fire_points",
)
WILDERNESS_INDICATORS = tuple(f"wilderness_area_{suffix}" for suffix in range(4))
SOIL_INDICATORS = tuple(f"soil_type_{suffix}" for suffix in range(40))
FEATURES = MEASURES + WILDERNESS_INDICATORS + SOIL_INDICATORS
LABEL = "cover_type"
COVER_TYPES = (1, 2, 3, 4, 5, 6, 7)

CELL_COLUMNS = (*FEATURES, LABEL)
CELL_SCHEMA = ", ".join(f"{name} int" for name in CELL_COLUMNS)

_LINES_SCHEMA = "line_no bigint, line string"

SCHEMAS = {
    "plays": "user_id bigint, artist_id bigint, play_count int",
    "artists": "artist_id bigint, name string",
    "artist_aliases": "line_no bigint, bad_id bigint, good_id bigint",
    "submissions": (
        "submission_id bigint, user_id bigint, artist_id bigint, "
        "played_at timestamp, received_at timestamp"
    ),
    "target_users": "user_id bigint",
    "play_lines": _LINES_SCHEMA,
    "artist_lines": _LINES_SCHEMA,
    "alias_lines": _LINES_SCHEMA,
    "cover_lines": _LINES_SCHEMA,
    "cover_cells": f"cell_id bigint, {CELL_SCHEMA}",
    "code_book": "book string, code int, name string, unit_code string",
}


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<tables_dir>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")
