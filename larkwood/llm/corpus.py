"""Corpus table schemas and helpers for identifying documents and attaching result columns.

A document is a row with `doc_id` and `text`. Both are nullable, and ids may be duplicated.
Operators nest the input columns in a struct to avoid name collisions with intermediate columns.
A result column overwrites any input column of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    md5,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_per_group
from larkwood.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

WORD = r"[^\x20\x09-\x0D]+"

_NULL_ID_SENTINEL = 2**63 - 1


def read_table(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<base_path>/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{base_path}/{name}.parquet")


def content_digest(content: Column | str = "text") -> Column:
    """Return the 16-byte MD5 digest of `content`, treating null as empty."""
    content = col(content) if isinstance(content, str) else content
    return unhex(md5(coalesce(content.cast("binary"), lit(b""))))


def doc_order() -> Column:
    """Return `doc_id` as a non-null join and sort key. Null ids sort last."""
    return coalesce("doc_id", lit(_NULL_ID_SENTINEL))


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column to its keyword argument name."""
    return [column.alias(name) for name, column in columns.items()]


def nest_documents(docs: DataFrame, **columns: Column) -> DataFrame:
    """Nest each row in a `doc` struct and add `columns` at the top level."""
    return docs.select(struct("*").alias("doc"), *alias_columns(**columns))


def join_lookup(docs: DataFrame, lookup_df: DataFrame, **key: Column) -> DataFrame:
    """Nest the documents and left join them to `lookup_df` on the `key` expressions."""
    return Lookup(lookup_df).join(nest_documents(docs, **key), list(key), "left")


def unnest_documents(nested: DataFrame, **results: Column) -> DataFrame:
    """Flatten the `doc` struct from `nest_documents`, adding or overwriting `results` columns."""
    doc = col("doc")
    for name, result in results.items():
        doc = doc.withField(name, result)
    return nested.select(doc.alias("doc")).select("doc.*")


def has_duplicate_keys(df: DataFrame, key: str) -> bool:
    """Return whether any value of `key`, including null, occurs more than once."""
    return not df.groupBy(key).count().filter("count > 1").isEmpty()


def drop_duplicate_documents(docs: DataFrame) -> DataFrame:
    """Deduplicate on id and text, choosing deterministically when other columns differ.

    Checks for duplicate ids first to skip the shuffle and materialization when there are none.
    """
    if not has_duplicate_keys(docs, "doc_id"):
        return docs
    nested = nest_documents(docs, identity=struct("doc_id", content_digest()))
    return materialize(
        unnest_documents(
            top_per_group(nested, "identity", [xxhash64(to_json("doc"))], 1)
        )
    )
