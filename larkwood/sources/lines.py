"""Ordered scans of headerless text files and parsing of their lines into typed fields."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    inline,
    lit,
    monotonically_increasing_id,
    raise_error,
    struct,
    when,
)

from larkwood.functions.text import is_full_match

FIELD_COUNT = "field_count"
BAD_INTEGER = "bad_integer"


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into `file`, `line` and the sort key `place`.

    Sorting by `place` restores the line order, with files ordered by name. The key is cheap to
    compute because it does not depend on other splits; `ParsedFile` converts it to a line number.
    """
    sort_key = struct(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
    )
    return spark.read.text(path).select(
        *file_and_line_columns(), sort_key.alias("place")
    )


def file_and_line_columns() -> list[Column]:
    """Return the `file` and `line` columns for a batch or streaming text scan."""
    return [col("_metadata.file_path").alias("file"), col("value").alias("line")]


@dataclass(frozen=True)
class LineFormat:
    """Validation and parsing rules for one line format.

    A well-formed line matches `pattern`, and `fields` parses it into a struct. Any other line is
    rejected: as `BAD_INTEGER` if it matches `shape` and so has the right number of fields,
    otherwise as `FIELD_COUNT`. The rejection reasons in `fatal` fail a strict load.
    """

    name: str
    pattern: str
    shape: str
    fields: Callable[[Column], Column]
    fatal: tuple[str, ...]

    def is_well_formed(self) -> Column:
        """Return a predicate that is true when the `line` column can be parsed."""
        return is_full_match(col("line"), self.pattern)

    def parse(self, lines: DataFrame, strict: bool = False) -> DataFrame:
        """Parse well-formed lines, replacing `line` with its fields and keeping other columns.

        With `strict`, a line with a fatal error fails the job that evaluates the result.
        """
        predicate = self.is_well_formed()
        if strict:
            message = concat(lit(f"malformed line in {self.name}: "), "line")
            predicate = when(predicate, True).when(
                self._is_fatal(), raise_error(message)
            )
        other_cols = [name for name in lines.columns if name != "line"]
        # Spark cannot push later filters through a generator, so each line is parsed only once.
        return lines.filter(predicate).select(
            *other_cols, inline(array(self.fields(col("line"))))
        )

    def sort_out(self, lines: DataFrame) -> DataFrame:
        """Return every row with its parsed `fields` if well-formed, or its raw `line` otherwise."""
        other_cols = [name for name in lines.columns if name != "line"]
        line = col("line")
        return lines.withColumn("is_parsed", self.is_well_formed()).select(
            *other_cols,
            when(col("is_parsed"), self.fields(line)).alias("fields"),
            when(~col("is_parsed"), line).alias("line"),
        )

    def rejects(self, lines: DataFrame) -> DataFrame:
        """The malformed lines, with their `dataset`, `reason` and whether it `is_fatal`."""
        return lines.filter(~self.is_well_formed()).select(
            lit(self.name).alias("dataset"),
            *lines.columns,
            self._reason().alias("reason"),
            self._is_fatal().alias("is_fatal"),
        )

    def _reason(self) -> Column:
        return when(is_full_match(col("line"), self.shape), BAD_INTEGER).otherwise(
            FIELD_COUNT
        )

    def _is_fatal(self) -> Column:
        return self._reason().isin(*self.fatal)
