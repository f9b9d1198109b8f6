"""Filtering, decoding and validation of forest cells."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    nullif,
    substring,
    when,
)

from larkwood.functions.indicators import (
    all_not_null,
    first_hot_index,
    has_null_indicator,
    is_one_hot,
)
from larkwood.functions.numbers import INT_MAX
from larkwood.operators.classifier.settings import Problem
from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.tables import (
    COVER_TYPES,
    FEATURES,
    LABEL,
    MEASURES,
    SOIL_INDICATORS,
    WILDERNESS_INDICATORS,
)

INDICATOR_GROUPS = {"wilderness": WILDERNESS_INDICATORS, "soil": SOIL_INDICATORS}

# Cover type prediction from either the 54 raw numeric features or the 12 decoded features.
COVER_PROBLEM = Problem(
    key="cell_id", features=FEATURES, label=LABEL, classes=COVER_TYPES
)
DECODED_COVER_PROBLEM = Problem(
    key="cell_id",
    features=(*MEASURES, *INDICATOR_GROUPS),
    label=LABEL,
    classes=COVER_TYPES,
    max_categories=len(SOIL_INDICATORS),
)

# Rule name -> (column name prefix, minimum, maximum). Bounds are inclusive.
_VALID_RANGES = {
    "aspect": ("aspect", 0, 360),
    "slope": ("slope", 0, 90),
    "distance": ("horizontal_distance", 0, INT_MAX),
    "hillshade": ("hillshade", 0, 255),
}


def has_cover_type() -> Column:
    """Return whether the label is a known cover type."""
    return col(LABEL).between(min(COVER_TYPES), max(COVER_TYPES))


def filter_trainable_cells(cells: DataFrame) -> DataFrame:
    """Keep cells with a known cover type and no null features."""
    return cells.filter(has_cover_type() & all_not_null(FEATURES))


def decode_indicators(cells: DataFrame) -> DataFrame:
    """Replace the one-hot groups with `wilderness` and `soil`: the index of the first 1, or -1."""
    categories = {
        name: first_hot_index(group) for name, group in INDICATOR_GROUPS.items()
    }
    return cells.withColumns(categories).drop(*WILDERNESS_INDICATORS, *SOIL_INDICATORS)


def indicator_code(group: str) -> Column:
    """Return the 1-based code book code for a one-hot group, or null if no indicator is 1."""
    return nullif(first_hot_index(INDICATOR_GROUPS[group]) + 1, lit(0))


def find_rule_violations(cells: DataFrame) -> DataFrame:
    """Return one row per `cell_id` and violated data dictionary `rule`."""
    null_checks = [
        ~all_not_null(MEASURES),
        *map(has_null_indicator, INDICATOR_GROUPS.values()),
    ]
    rules = {"missing": reduce(or_, null_checks), "label": ~has_cover_type()}
    for rule, (prefix, min_value, max_value) in _VALID_RANGES.items():
        columns = (col(name) for name in MEASURES if name.startswith(prefix))
        rules[rule] = reduce(
            or_, (~column.between(min_value, max_value) for column in columns)
        )
    for rule, group in INDICATOR_GROUPS.items():
        rules[rule] = ~is_one_hot(group)
    violations = array(
        *(when(is_violated, rule) for rule, is_violated in rules.items())
    )
    checked = cells.select("cell_id", violations.alias("verdicts"))
    # With a plain explode, Spark would add a filter that evaluates every rule a second time.
    exploded = checked.select("cell_id", explode_outer("verdicts").alias("rule"))
    return exploded.filter("rule IS NOT NULL")


class CodeBook:
    """Lookup table that maps codes to names, keyed by `book` and `code`."""

    def __init__(self, entries: DataFrame):
        self._entries = Lookup(entries).renamed(
            book="_book", code="_code", name="_name", unit_code="_unit_code"
        )

    def look_up(
        self, df: DataFrame, book: str, code: Column, **outputs: str
    ) -> DataFrame:
        """Left join code book fields, specified as `output_col="name"` or `output_col="unit_code"`."""
        keyed = df.withColumns({"_book": lit(book), "_code": code})
        lookup_cols = (
            col(f"_{field}").alias(output_col) for output_col, field in outputs.items()
        )
        return self._entries.join(keyed, ["_book", "_code"], "left").select(
            *df.columns, *lookup_cols
        )

    def describe(self, cells: DataFrame) -> DataFrame:
        """Look up the names of each cell's wilderness area, soil, zones and cover type.

        The first digit of a soil's unit code is its climatic zone, the second its geologic zone.
        """
        codes = (indicator_code(book).alias(book) for book in INDICATOR_GROUPS)
        df = cells.select("cell_id", *codes, LABEL)
        df = self.look_up(df, "wilderness", col("wilderness"), wilderness_name="name")
        df = self.look_up(
            df, "soil", col("soil"), soil_name="name", unit_code="unit_code"
        )
        for position, zone in enumerate(("climatic_zone", "geologic_zone"), start=1):
            digit = substring("unit_code", position, 1).try_cast("int")
            df = self.look_up(df, zone, digit, **{zone: "name"})
        df = self.look_up(df, "cover", col(LABEL), cover_name="name")
        return df.drop(*INDICATOR_GROUPS, LABEL)
