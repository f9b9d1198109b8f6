"""Named queries that run the corpus operators on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from larkwood.llm.corpus import content_digest, alias_columns, read_table
from larkwood.llm.fuzzy_lines import drop_near_duplicate_lines
from larkwood.llm.language import fit_language_model
from larkwood.llm.mixing import MixPlan
from larkwood.llm.near_duplicates import (
    NearDuplicateSettings,
    find_near_duplicate_groups,
)
from larkwood.llm.neighbours import VectorIndex
from larkwood.llm.packing import pack_documents
from larkwood.llm.quality import BASE_COUNTS, fit_quality_rules, apply_quality_rules
from larkwood.llm.repeated_spans import remove_repeated_spans
from larkwood.llm.sharding import shard_rows
from larkwood.llm.toxicity import TOXICITY_THRESHOLD, fit_toxicity_model

_ID_BYTES = 8
_QUERY_EVERY = 50


def rotating_weight() -> Column:
    """Return mix weights that cycle through 1, 2, 3 over the sources, in code point order."""
    return col("source_no") % 3 + 1


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer under `$TOKENIZER_DIR`."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _in_fold(fold: int, num_folds: int) -> Column:
    """Return whether `doc_id` hashes to the given fold. A null id belongs to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's toxicity probability, holding out a third of the labels."""
    docs = read_table(spark, tables, "documents")
    is_holdout = _in_fold(1, 3)
    model = fit_toxicity_model(
        docs, read_table(spark, tables, "labels").filter(~is_holdout)
    )
    scored_df = docs.select(
        "doc_id", *alias_columns(held_out=is_holdout, score=model.score())
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def repeated_span_report(spark: SparkSession, tables: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report per-document counts and an output digest."""
    cleaned_df = remove_repeated_spans(
        read_table(spark, tables, "documents").select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "removed",
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
    return cleaned_df.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Return the documents with exact and near duplicates of earlier lines removed."""
    cleaned_df = drop_near_duplicate_lines(read_table(spark, tables, "documents"))
    return cleaned_df.withColumn("n_chars", length("text").cast("long"))


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's word allocation in a corpus-sized mix with rotating weights."""
    return MixPlan(
        read_table(spark, tables, "documents"), rotating_weight()
    ).documents()


def nearest_neighbours(spark: SparkSession, tables: str) -> DataFrame:
    """Find the top five cosine neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, tables, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(col("vec_id") % _QUERY_EVERY == 0)
    )


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents from training."""
    docs = read_table(spark, tables, "documents")
    is_holdout = _in_fold(0, 5)
    predictions = fit_language_model(docs.filter(~is_holdout)).predict(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", is_holdout.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Return each document's counts, base and learned rule results, and rejection reason."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    evaluated_df = apply_quality_rules(
        docs, fit_quality_rules(docs, read_table(spark, tables, "labels"))
    )
    return evaluated_df.select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "broken_rule"
    )


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Group documents linked by 80% word bigram overlap, flagging the first in each group."""
    docs = read_table(spark, tables, "documents")
    return find_near_duplicate_groups(docs, NearDuplicateSettings(shingle_words=2))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count, co-locating identical texts."""
    text = coalesce("text", lit(""))
    metadata_df = read_table(spark, tables, "documents").select(
        "doc_id",
        (octet_length(text).cast("long") + _ID_BYTES).alias("size"),
        crc32(text).alias("text_crc32"),
        lit("rows").alias("law"),
        content_digest().alias("digest"),
    )
    sharded_df = shard_rows(metadata_df, col("digest")).drop("digest")
    return sharded_df.withColumn("grown_shard", lit(None).cast("int"))


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    packed_df = pack_documents(
        read_table(spark, tables, "documents"), default_tokenizer()
    )
    return packed_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )
