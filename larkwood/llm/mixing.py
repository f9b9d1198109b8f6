"""Mix sources to target weights using Sainte-Laguë apportionment. No Python runs on executors.

Each source's documents, in seeded random order and repeated up to the allowed number of epochs,
form a word stream that is split into equal-sized blocks. The mix has a fixed block budget. Block
`k` (zero-based) of a source has the priority `target / (2k + 1)`, and the highest-priority blocks
are allocated. They are assigned to shards in the same order, so every shard has integer quotas
that follow the weights. The seed determines which documents fill the allocated blocks. A source
whose target is too small to be allocated a block gets an extra one, truncated to that target.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    sequence,
    struct,
    try_divide,
    when,
)

from larkwood.functions.chance import DEFAULT_SEED, random_bits
from larkwood.functions.numbers import sum_or_zero
from larkwood.llm.corpus import (
    WORD,
    drop_duplicate_documents,
    doc_order,
    join_lookup,
    alias_columns,
    unnest_documents,
)
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.running import running_sums, with_position
from larkwood.sources.scratch import materialize, release_unused

_ALLOCATIONS_PER_PAGE = 4096


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size, repetition and sharding of a mix.

    The mix contains `volume` times the corpus word count and uses no word more than `max_repeats`
    times.

    Blocks are sized so that a source gets `blocks_per_source` of them on average, but are capped at
    `max_block_words`. A source's allocation deviates from its target by about half a block. A
    source too small for a block gets exactly its target word count.
    """

    volume: float = 1.0
    max_repeats: int = 3
    shards: int = 24
    blocks_per_source: int = 1024
    seed: int = DEFAULT_SEED
    max_block_words: int = 4096


class MixPlan:
    """A plan that assigns word ranges of documents to shards.

    `weight` is an expression over `source`, `source_size` (word count) and `source_no` (zero-based
    index in code point order). A null source counts as its own source and sorts last. A null or
    non-positive weight excludes the source. Null and empty texts have no words and are never
    sampled. Every row is treated as a separate document, even if it is a duplicate or has no id.
    """

    def __init__(
        self, docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
    ):
        self._settings = settings
        doc_sizes = docs.select(
            "doc_id",
            *alias_columns(
                source=struct(col("source").isNull().alias("is_null"), "source"),
                size=coalesce(regexp_count("text", lit(WORD)), lit(0)).cast("long"),
                row=monotonically_increasing_id(),
                **_sampling_key_columns(settings),
            ),
        )
        doc_sizes = materialize(doc_sizes)
        sort_keys = ["draw", "order", "row"]
        self._streams = materialize(
            running_sums(doc_sizes, "source", sort_keys, through=col("size"))
        )
        source_sizes = materialize(
            doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
        )
        release_unused(docs.sparkSession)
        self._targets = Lookup(_targets(source_sizes, weight, settings))
        release_unused(docs.sparkSession)

        target_words = round(self._targets.table.agg(sum_or_zero("target")).first()[0])
        ideal_block_words = target_words // max(
            settings.blocks_per_source * self._targets.count, 1
        )
        self.block_words = max(min(ideal_block_words, settings.max_block_words), 1)
        self._seats = Lookup(self._apportion(-(-target_words // self.block_words)))

    def quotas(self) -> DataFrame:
        """Return the number of `blocks` allocated per `shard` and `source`."""
        return self._seats.table.groupBy("shard", "source.source").agg(
            count("*").alias("blocks")
        )

    def spans(self) -> DataFrame:
        """Return the sampled spans: `shard`, `source`, `block`, `doc_id`, `first_word`, `words`."""
        columns = ["shard", "source.source", "block", "doc_id", "first_word", "words"]
        return self._spans().select(*columns)

    def documents(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, `target` and `taken` for each input row.

        `taken` is the number of words sampled from the document, including repeats.
        """
        return self._taken().select("doc_id", "size", "source_size", "target", "taken")

    def copies(self) -> DataFrame:
        """Return the number of `copies` of each sampled document, rounded to the nearest integer."""
        copies = F.round(col("taken") / col("size")).cast("int")
        return (
            self._taken()
            .filter("taken > 0")
            .select("draw", "order", copies.alias("copies"))
        )

    def _apportion(self, block_budget: int) -> DataFrame:
        """Allocate blocks, returning `source`, `block`, `shard` and `room` (capacity in words)."""
        # Upper bound on a source's blocks, even if every other source's quota is rounded down.
        quota = col("target") / self.block_words
        max_blocks = ceil(quota * (1 + self._targets.count / max(block_budget, 1))) + 1
        available_blocks = ceil(
            self._settings.max_repeats * col("source_size") / self.block_words
        )
        last_block = col("last")
        page_start = col("page")
        pages = (
            self._targets.table.filter("target > 0")
            .withColumn("last", least(max_blocks, available_blocks) - 1)
            .withColumn(
                "page",
                explode(sequence(lit(0), last_block, lit(_ALLOCATIONS_PER_PAGE))),
            )
            .repartition("source", "page")
        )
        blocks = sequence(
            page_start, least(page_start + _ALLOCATIONS_PER_PAGE - 1, last_block)
        )
        candidates = pages.select("source", "target", explode(blocks).alias("block"))
        priority = col("target") / (2 * col("block") + 1)
        position = col("position")
        num_shards = self._settings.shards
        within_budget = position < block_budget
        shard = when(
            within_budget, floor(position * num_shards / block_budget)
        ).otherwise(position % num_shards)
        capacity = least(
            lit(self.block_words), when(~within_budget, F.round("target"))
        ).cast("long")
        allocations = with_position(candidates, [priority.desc(), "source"]).filter(
            within_budget | ((col("block") == 0) & (capacity > 0))
        )
        return allocations.select(
            "source", "block", *alias_columns(shard=shard.cast("int"), room=capacity)
        )

    def _spans(self) -> DataFrame:
        """Intersect each document's word range in each epoch with the allocated blocks."""
        size = col("size")
        start = col("start")
        block_words = self.block_words
        epochs = sequence(lit(0), lit(self._settings.max_repeats - 1))
        blocks = sequence(
            floor(start / block_words), floor((start + size - 1) / block_words)
        )
        doc_blocks = (
            self._streams.filter(size > 0)
            .withColumn("lap", explode(epochs))
            .withColumn(
                "start", col("lap") * col("through_total") + col("through") - size
            )
            .withColumn("block", explode(blocks))
        )
        span_start = greatest(col("block") * block_words - start, lit(0))
        span_stop = least(col("block") * block_words + col("room") - start, size)
        allocated_spans = self._seats.join(doc_blocks, ["source", "block"]).filter(
            span_stop > span_start
        )
        return allocated_spans.withColumns(
            {"first_word": span_start, "words": span_stop - span_start}
        )

    def _taken(self) -> DataFrame:
        sampled_word_counts = (
            self._spans().groupBy("row").agg(F.sum("words").alias("taken"))
        )
        docs_with_targets = self._targets.join(self._streams, "source")
        return docs_with_targets.join(sampled_word_counts, "row", "left").fillna(
            0, "taken"
        )


def mix_documents(
    docs: DataFrame, weight: Column, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the whole documents sampled by a `MixPlan`, with all columns and one row per copy.

    The one document per source that is split by the last block is included if at least half of it
    is sampled. Input rows are first deduplicated by id and text.
    """
    docs = drop_duplicate_documents(docs)
    docs_with_copies = join_lookup(
        docs,
        MixPlan(docs, weight, settings).copies(),
        **_sampling_key_columns(settings),
    )
    return unnest_documents(
        docs_with_copies.withColumn("copy", explode(array_repeat(lit(0), "copies")))
    )


def _sampling_key_columns(settings: MixSettings) -> dict[str, Column]:
    return {
        "draw": random_bits("mix", ["doc_id", "text"], settings.seed),
        "order": doc_order(),
    }


def _targets(
    source_sizes: DataFrame, weight: Column, settings: MixSettings
) -> DataFrame:
    """Return each `source`, its `source_size` and its `target` word count, using water-filling.

    A target is the source's weight times a common scale factor, limited by the source's cap.
    Sources are sorted by the factor at which they reach their cap. Each yields a candidate factor,
    assuming that all earlier sources are capped and the rest share the remaining words. The
    correct factor is the largest candidate.
    """
    indexed_sources = with_position(source_sizes, ["source"]).select(
        col("source").alias("key"),
        "source.source",
        "source_size",
        col("position").alias("source_no"),
    )
    clamped_weight = greatest(weight.cast("double"), lit(0.0))
    cap = when(clamped_weight > 0, settings.max_repeats * col("source_size")).otherwise(
        0
    )
    weighted_sources = materialize(
        indexed_sources.select(
            "key", "source_size", *alias_columns(share=clamped_weight, cap=cap)
        )
    )
    running_totals = running_sums(
        weighted_sources,
        None,
        [try_divide("cap", "share"), "key"],
        caps=col("cap"),
        shares=col("share"),
        sizes=col("source_size"),
    )
    remaining_words = settings.volume * col("sizes_total") - (col("caps") - col("cap"))
    remaining_weight = col("shares_total") - col("shares") + col("share")
    scale_factor = (
        running_totals.filter("share > 0")
        .agg(F.max(remaining_words / remaining_weight))
        .first()[0]
        or 0.0
    )
    target = least(scale_factor * col("share"), col("cap").cast("double"))
    return weighted_sources.select(
        col("key").alias("source"), "source_size", target.alias("target")
    )
