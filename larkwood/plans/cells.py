"""Validation, decoding and profiling of the forest cover cells."""

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, row_number

from larkwood.functions.indicators import all_not_null
from larkwood.operators.classifier import profiles
from larkwood.operators.classifier.cells import (
    COVER_PROBLEM,
    DECODED_COVER_PROBLEM,
    INDICATOR_GROUPS,
    CodeBook,
    find_rule_violations,
    decode_indicators,
    has_cover_type,
    indicator_code,
)
from larkwood.operators.classifier.features import explode_vector_entries
from larkwood.operators.relational.custom import map_vectors
from larkwood.sources.tables import (
    FEATURES,
    LABEL,
    MEASURES,
    SOIL_INDICATORS,
    WILDERNESS_INDICATORS,
    read_table,
)

_ACROSS_TO_WATER = FEATURES.index("horizontal_distance_to_hydrology")
_DOWN_TO_WATER = FEATURES.index("vertical_distance_to_hydrology")

# Cells with each column group collected into a list and the one-hot groups decoded.
LISTED_CELLS_SQL = f"""
    SELECT *, [{", ".join(FEATURES)}] AS features, list_count(features) = 54 AS is_complete,
           [{", ".join(WILDERNESS_INDICATORS)}] AS areas, [{", ".join(SOIL_INDICATORS)}] AS soils,
           coalesce(list_position(areas, 1), 0) - 1 AS wilderness,
           coalesce(list_position(soils, 1), 0) - 1 AS soil
    FROM cover_cells
"""


def validate_cover_cells(spark: SparkSession, tables: str) -> DataFrame:
    """Validate cells against the data dictionary and return one row per rule violation."""
    return find_rule_violations(read_table(spark, tables, "cover_cells"))


VALIDATE_COVER_CELLS_SQL = f"""
    WITH verdicts AS (
        SELECT cell_id, NOT is_complete AS missing,
               aspect NOT BETWEEN 0 AND 360 AS aspect, slope NOT BETWEEN 0 AND 90 AS slope,
               least(features[4], features[6], features[10]) < 0 AS distance,
               list_min(features[7:9]) < 0 OR list_max(features[7:9]) > 255 AS hillshade,
               len([x FOR x IN areas IF x = 0]) <> 3 OR wilderness < 0 AS wilderness,
               len([x FOR x IN soils IF x = 0]) <> 39 OR soil < 0 AS soil,
               cover_type NOT BETWEEN 1 AND 7 AS label
        FROM ({LISTED_CELLS_SQL}))
    SELECT cell_id, rule
    FROM (UNPIVOT verdicts ON COLUMNS(* EXCLUDE cell_id) INTO NAME rule VALUE is_broken)
    WHERE is_broken
"""


def assemble_features(spark: SparkSession, tables: str) -> DataFrame:
    """Assemble each cell's feature vector for the classifiers and return its non-zero entries."""
    return explode_vector_entries(
        read_table(spark, tables, "cover_cells"), COVER_PROBLEM
    )


ASSEMBLE_FEATURES_SQL = f"""
    FROM (SELECT cell_id, unnest(range(54))::INTEGER AS position, unnest(features)::DOUBLE AS value
          FROM ({LISTED_CELLS_SQL}) WHERE is_complete)
    WHERE value <> 0
"""


def decode_one_hot(spark: SparkSession, tables: str) -> DataFrame:
    """Decode one-hot columns to give twelve features: measures plus wilderness and soil indexes."""
    category_cols = (col(name).cast("double") for name in INDICATOR_GROUPS)
    decoded_cells = decode_indicators(read_table(spark, tables, "cover_cells"))
    return decoded_cells.select("cell_id", *MEASURES, *category_cols, LABEL)


DECODE_ONE_HOT_SQL = f"""
    SELECT cell_id, {", ".join(MEASURES)}, wilderness::DOUBLE AS wilderness, soil::DOUBLE AS soil,
           cover_type
    FROM ({LISTED_CELLS_SQL})
"""


def index_categoricals(spark: SparkSession, tables: str) -> DataFrame:
    """Identify which decoded features are categorical and assign an index to each value."""
    complete_cells = read_table(spark, tables, "cover_cells").filter(
        all_not_null(FEATURES)
    )
    decoded_cells = decode_indicators(complete_cells).filter("soil >= 0")
    features = DECODED_COVER_PROBLEM.features
    max_categories = DECODED_COVER_PROBLEM.max_categories
    return profiles.build_category_indexes(
        decoded_cells, features, max_categories
    ).withColumnRenamed("rows", "cells")


INDEX_CATEGORICALS_SQL = f"""
    WITH decoded AS (
        SELECT {", ".join(MEASURES)}, wilderness, soil
        FROM ({LISTED_CELLS_SQL}) WHERE is_complete AND soil >= 0)
    SELECT feature, value, (row_number() OVER ordered - 1)::INTEGER AS category_index,
           count(*) AS cells
    FROM (UNPIVOT decoded ON COLUMNS(*) INTO NAME feature VALUE value) GROUP BY feature, value
    WINDOW ordered AS (PARTITION BY feature ORDER BY value <> 0, value)
    QUALIFY count(*) OVER (PARTITION BY feature) <= 40
"""


def decode_code_book(spark: SparkSession, tables: str) -> DataFrame:
    """Look up the names of each cell's area, soil, climatic zone, geologic zone and cover type."""
    code_book = CodeBook(read_table(spark, tables, "code_book"))
    return code_book.describe(read_table(spark, tables, "cover_cells"))


DECODE_CODE_BOOK_SQL = f"""
    SELECT cell_id, w.name AS wilderness_name, s.name AS soil_name, s.unit_code,
           c.name AS climatic_zone, g.name AS geologic_zone, t.name AS cover_name
    FROM ({LISTED_CELLS_SQL})
    LEFT JOIN code_book w ON w.book = 'wilderness' AND w.code = nullif(wilderness, -1) + 1
    LEFT JOIN code_book s ON s.book = 'soil' AND s.code = nullif(soil, -1) + 1
    LEFT JOIN code_book c ON c.book = 'climatic_zone' AND c.code::VARCHAR = s.unit_code[1]
    LEFT JOIN code_book g ON g.book = 'geologic_zone' AND g.code::VARCHAR = s.unit_code[2]
    LEFT JOIN code_book t ON t.book = 'cover' AND t.code = cover_type
"""


def profile_cover_columns(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each feature's null count, range, mean and standard deviation."""
    return profiles.profile_columns(read_table(spark, tables, "cover_cells"), FEATURES)


PROFILE_COVER_COLUMNS_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS feature, count({name}) AS present, count(*) - present AS missing,
           min({name}) AS min_value, max({name}) AS max_value, avg({name}) AS mean,
           stddev_samp({name}) AS std_dev
    FROM cover_cells
    """ for name in FEATURES)


def class_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each cover type's count and share of the labelled cells, in label order."""
    distribution = profiles.compute_label_distribution(
        read_table(spark, tables, "cover_cells"), LABEL
    )
    return distribution.withColumnRenamed("rows", "cells")


CLASS_SHARES_SQL = """
    SELECT cover_type, row_number() OVER (ORDER BY cover_type)::INTEGER AS position,
           count(*) AS cells, cells / sum(cells) OVER () AS share
    FROM cover_cells WHERE cover_type IS NOT NULL GROUP BY cover_type
"""


def area_cover_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Rank cover types by frequency per wilderness area, with their share and mean elevation."""
    cells = read_table(spark, tables, "cover_cells").filter(has_cover_type())
    counts = cells.groupBy(indicator_code("wilderness").alias("area_code"), LABEL).agg(
        count("*").alias("cells"), avg("elevation").alias("mean_elevation")
    )
    code_book = CodeBook(read_table(spark, tables, "code_book"))
    profile = counts.filter("area_code IS NOT NULL")
    profile = code_book.look_up(
        profile, "wilderness", col("area_code"), area_name="name"
    )
    profile = code_book.look_up(profile, "cover", col(LABEL), cover_name="name")
    area_window = Window.partitionBy("area_code")
    return profile.select(
        "area_code",
        LABEL,
        "area_name",
        "cover_name",
        "cells",
        (col("cells") / F.sum("cells").over(area_window)).alias("share"),
        "mean_elevation",
        row_number().over(area_window.orderBy(desc("cells"), LABEL)).alias("place"),
    )


AREA_COVER_PROFILE_SQL = f"""
    SELECT wilderness + 1 AS area_code, cover_type,
           (SELECT name FROM code_book WHERE (book, code) = ('wilderness', wilderness + 1))
               AS area_name,
           (SELECT name FROM code_book WHERE (book, code) = ('cover', cover_type)) AS cover_name,
           count(*) AS cells, cells / sum(cells) OVER area AS share,
           avg(elevation) AS mean_elevation,
           row_number() OVER (area ORDER BY cells DESC, cover_type)::INTEGER AS place
    FROM ({LISTED_CELLS_SQL}) WHERE cover_type BETWEEN 1 AND 7 AND wilderness >= 0
    GROUP BY wilderness, cover_type WINDOW area AS (PARTITION BY wilderness)
"""


def distance_to_water(spark: SparkSession, tables: str) -> DataFrame:
    """Compute each cell's Euclidean distance to water with a row-wise Python function.

    Only cells with no null features and a positive horizontal distance are included.
    """
    complete_cells = read_table(spark, tables, "cover_cells").filter(
        all_not_null(FEATURES)
    )
    return map_vectors(complete_cells, FEATURES, _euclidean_distance_to_water).select(
        "cell_id", "value"
    )


def _euclidean_distance_to_water(features: np.ndarray) -> float | None:
    horizontal = features[_ACROSS_TO_WATER]
    vertical = features[_DOWN_TO_WATER]
    return (
        math.sqrt(horizontal * horizontal + vertical * vertical)
        if horizontal > 0
        else None
    )


DISTANCE_TO_WATER_SQL = f"""
    SELECT cell_id, sqrt(features[4] ** 2 + features[5] ** 2) AS value
    FROM ({LISTED_CELLS_SQL}) WHERE is_complete AND features[4] > 0
"""


def cover_quantiles_approx(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate each measure's deciles per cover type, to show which ones separate the classes."""
    labelled_cells = read_table(spark, tables, "cover_cells").filter(has_cover_type())
    return profiles.compute_deciles_by_label(labelled_cells, LABEL, MEASURES)
