"""Remove exact and near-duplicate lines across a corpus without Python UDFs.

Lines are normalised to lowercase words (runs of letters, marks and digits). Lines with the same
word sequence are exact duplicates; others match if their word-level edit distance is small. Only
lines that share a blocking key and have close sketches are compared, which never misses a match.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    bit_or,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    decode,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    length,
    levenshtein,
    lit,
    lower,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    split,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from larkwood.llm.corpus import (
    drop_duplicate_documents,
    doc_order,
    alias_columns,
    nest_documents,
    unnest_documents,
)
from larkwood.llm.edit_filters import (
    parity_bits,
    parity_distance,
    parity_sketch,
    ngram_blocking_keys,
)
from larkwood.llm.linking import Buckets, Similarity
from larkwood.operators.relational.lookup import Lookup
from larkwood.sources.scratch import (
    Materializer,
    finished_step,
    materialize,
    ensure_materialized,
    temporary_tables,
)

_DOCUMENT_KEY = ["doc_order", "doc_hash"]
_LINE_POSITION_KEY = [*_DOCUMENT_KEY, "line_no"]
_LINE_SKETCH_COLUMNS = ["line_hash", "words", "parities"]

# Each word is encoded as one character: a UTF-16 surrogate pair, which has 20 free bits.
_SURROGATE_PAIR = 0xD800_DC00
_FREE_BITS = 0x03FF_03FF

_PIECE_WORDS = 128

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


def drop_near_duplicate_lines(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence in each connected component of matches.

    Two lines match if their word-level edit distance is at most `100 - percent` percent of the
    longer line's word count. Occurrences are ordered by `doc_id` (nulls last), then line number.
    Retained lines are unchanged, and lines without words are never removed.

    A document is dropped if removing lines leaves only whitespace; null and empty texts are
    preserved. Duplicate rows are returned once, and documents with the same id but different texts
    are treated as distinct. Other columns pass through unchanged.
    """
    docs = drop_duplicate_documents(docs)
    duplicates = _find_duplicate_lines(docs, percent)
    first_occurrences = materialize(
        duplicates.groupBy("group").agg(F.min("place").alias("first"))
    )
    lines_to_drop = (
        duplicates.join(first_occurrences, "group")
        .filter("place <> first")
        .select("place.*")
    )
    deletions = lines_to_drop.groupBy(*_DOCUMENT_KEY).agg(
        collect_list("line_no").alias("dropped")
    )
    return _remove_lines(docs, deletions)


def compute_line_fingerprints(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Return the position, `line_hash`, word count, `parities` and `keys` of lines with words."""
    exploded = posexplode(_split_lines("text")).alias("line_no", "line")
    lines = docs.select(*alias_columns(**_document_key_columns()), exploded)
    tokenized = lines.filter(col("line").rlike(_WORD_PATTERN)).select(
        *_LINE_POSITION_KEY, _words("line").alias("split")
    )
    return tokenized.withColumn("bits", parity_bits(col("split"))).select(
        *_LINE_POSITION_KEY,
        xxhash64("split").alias("line_hash"),
        F.size("split").alias("words"),
        parity_sketch(col("bits")).alias("parities"),
        ngram_blocking_keys(col("split"), percent).alias("keys"),
    )


@dataclass(frozen=True)
class _EditSimilarity(Similarity):
    docs: DataFrame
    percent: int

    key_passes = 4
    paired_members = 64

    def keys(self, sketch: Column) -> Column:
        """Return the `keys` column.

        Keys grow with line length, so they are stored outside the sketch, which every pair carries.
        """
        return col("keys")

    def is_close(self, sketch: Column, other: Column) -> Column:
        """Apply the length and parity filters.

        At least `length_diff` edits are insertions or deletions, which flip only one bit each.
        """
        max_edits = self.allowed_edits(greatest(sketch["words"], other["words"]))
        length_diff = F.abs(sketch["words"] - other["words"])
        hamming_distance = parity_distance(sketch["parities"], other["parities"])
        return (length_diff <= max_edits) & (
            hamming_distance <= 2 * max_edits - length_diff
        )

    def contents(self, items: DataFrame) -> DataFrame:
        """Encode lines as one character per word so that `levenshtein` counts word-level edits.

        Characters are derived from word hashes, with a collision rate of about one in a million.
        """
        positions = collect_list(struct("line_no", "node")).alias("wanted")
        requested_lines = items.groupBy(*_DOCUMENT_KEY).agg(positions)
        texts = self.docs.select(*alias_columns(**_document_key_columns()), "text")
        texts = Lookup(requested_lines).join_unsorted(texts, _DOCUMENT_KEY)
        split_texts = texts.select("wanted", _split_lines("text").alias("lines"))
        lines = split_texts.select("lines", inline("wanted"))

        def encode_word(word: Column) -> Column:
            return F.hex(
                xxhash64(word).bitwiseAND(_FREE_BITS).bitwiseOR(_SURROGATE_PAIR)
            )

        hex_digits = array_join(
            transform(_words(get("lines", "line_no")), encode_word), ""
        )
        return lines.select(
            "node", decode(unhex(hex_digits), "UTF-16BE").alias("content")
        )

    def is_similar(self, content: Column, other: Column) -> Column:
        """Return whether the edit distance is within the threshold.

        Levenshtein is quadratic, so long lines are first compared in chunks. The sum of the chunk
        distances is an upper bound, so it can confirm a match but cannot rule one out.
        """
        max_length = greatest(length(content), length(other))
        max_edits = self.allowed_edits(max_length).cast("int")
        num_chunks = ceil(max_length / _PIECE_WORDS)

        def add_chunk_distance(acc: Column, index: Column) -> Column:
            sides = [
                (line, ceil(length(line) / num_chunks)) for line in (content, other)
            ]
            chunks = (substring(line, index * size + 1, size) for line, size in sides)
            return acc + levenshtein(*chunks)

        upper_bound = aggregate(
            sequence(lit(0), num_chunks - 1), lit(0), add_chunk_distance
        )
        is_within_threshold = (
            call_function("levenshtein", content, other, max_edits) >= 0
        )
        return ((num_chunks > 2) & (upper_bound <= max_edits)) | is_within_threshold

    def allowed_edits(self, word_count: Column) -> Column:
        """Return the maximum edit distance for a match, given the longer line's word count."""
        return floor(word_count.cast("long") * (100 - self.percent) / 100)


def _find_duplicate_lines(docs: DataFrame, percent: int) -> DataFrame:
    """Return the `group` and position (`place`) of every line with an exact or near duplicate."""
    with temporary_tables(docs.sparkSession) as materializer:
        positions, buckets = _bucket_lines(docs, percent, materializer)
        with_components = positions.join(
            buckets.groups().hint("shuffle_hash"), "node", "left"
        )
        duplicates = with_components.filter("is_copied OR component IS NOT NULL")
        group = coalesce("component", "node")
        position = struct(*_LINE_POSITION_KEY)
        return finished_step(
            duplicates.select(*alias_columns(group=group, place=position))
        )


def _bucket_lines(
    docs: DataFrame, percent: int, materializer: Materializer
) -> tuple[DataFrame, Buckets]:
    """Map each line position to the `node` of its distinct line, and bucket the distinct lines.

    Blocking keys take as much space as the texts, so they are released before lines are compared.
    """
    similarity = _EditSimilarity(docs, percent)
    fingerprints = compute_line_fingerprints(docs, percent).withColumn(
        "node", monotonically_increasing_id()
    )
    with temporary_tables(docs.sparkSession) as local_materializer:
        occurrences = local_materializer(fingerprints)
        line_counts = occurrences.groupBy(*_LINE_SKETCH_COLUMNS).agg(
            *alias_columns(copies=count("*"), first=F.min("node"))
        )
        exact_duplicates = local_materializer(line_counts.filter("copies > 1")).hint(
            "shuffle_hash"
        )
        node, first_node = col("node"), col("first")
        dedup_columns = alias_columns(
            own=node, node=coalesce(first_node, node), is_copied=first_node.isNotNull()
        )
        positions = materializer(
            occurrences.join(exact_duplicates, _LINE_SKETCH_COLUMNS, "left").select(
                *_LINE_POSITION_KEY, *dedup_columns
            )
        )

        fuzzy_candidates = occurrences.filter(
            similarity.allowed_edits(col("words") * 100 / percent) > 0
        )
        distinct_lines = _exclude_nodes(
            fuzzy_candidates, positions.filter("own <> node").selectExpr("own AS node")
        )
        sketch = struct("words", "parities").alias("sketch")
        return positions, Buckets(
            distinct_lines.select("node", *_LINE_POSITION_KEY, "keys", sketch),
            similarity,
            materializer,
        )


def _exclude_nodes(df: DataFrame, nodes: DataFrame) -> DataFrame:
    """Anti-join the materialized `df` against `nodes`, returning a result that is cheap to re-read.

    Node ids come in consecutive ranges, so packing them into 64-bit bitmaps allows far more of them
    to be broadcast.
    """
    page = shiftright("node", 6).alias("page")
    bit_mask = expr("shiftleft(1L, int(node & 63))")
    bitmaps = Lookup(nodes.groupBy(page).agg(bit_or(bit_mask).alias("bits")))
    joined = bitmaps.join_unsorted(df.select("*", page), "page", "left")
    is_absent = coalesce(col("bits").bitwiseAND(bit_mask), lit(0)) == 0
    return ensure_materialized(joined.filter(is_absent).select(df.columns))


def _remove_lines(docs: DataFrame, deletions: DataFrame) -> DataFrame:
    has_deletions = col("dropped").isNotNull()
    joined = Lookup(deletions).join_unsorted(
        nest_documents(docs, **_document_key_columns()), _DOCUMENT_KEY, "left"
    )
    joined = joined.withColumn("lines", when(has_deletions, _split_lines("doc.text")))
    retained_indices = array_except(sequence(lit(0), F.size("lines") - 1), "dropped")
    new_text = array_join(
        transform(retained_indices, lambda index: get("lines", index)), "\n"
    )
    # Filter inside the generator so each new text is built once; `where` would build it twice.
    texts = when(
        has_deletions, F.filter(array(new_text), lambda text: text.rlike(r"\S"))
    )
    rewritten = joined.select(
        "doc", explode(texts.otherwise(array("doc.text"))).alias("text")
    )
    return unnest_documents(rewritten, text=col("text"))


def _document_key_columns() -> dict[str, Column]:
    return {"doc_order": doc_order(), "doc_hash": xxhash64("doc_id", "text")}


def _split_lines(text_col: str) -> Column:
    return split(text_col, "\n")


def _words(line: Column | str) -> Column:
    return regexp_extract_all(lower(line), lit(_WORD_PATTERN), 0)
