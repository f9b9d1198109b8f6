"""Small test corpora. All words, toxic terms and languages here are synthetic."""

import random
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larkwood.sources.literals import create_dataframe

TOXIC_WORDS = ["grolb", "snivet", "muckwit", "dratch", "plonk", "wazzle"]

# Intermediate and output column names used by operators, for testing name collisions.
CONFLICTING_COLUMNS = (
    *(
        "doc",
        "digest",
        "node",
        "sketch",
        "content",
        "order",
        "size",
        "rank",
        "row",
        "label",
    ),
    *(
        "words",
        "lines",
        "dropped",
        "spans",
        "start",
        "kept",
        "score",
        "copies",
        "group",
        "_salt",
    ),
)


def make_vocabulary(alphabet: str, size: int = 3000, seed: int = 0) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(size)]


WORDS = make_vocabulary("etaoinshrdlucmé")


def make_text(num_words: int, seed: int, vocabulary: Sequence[str] = WORDS) -> str:
    """Generate text with Zipf-like word frequencies, as in natural language."""
    rng = random.Random(seed)
    return " ".join(
        vocabulary[int(len(vocabulary) ** rng.random()) - 1] for _ in range(num_words)
    )


def replace_random_words(
    text: str, num_edits: int, seed: int, vocabulary: Sequence[str] = WORDS
) -> str:
    """Replace `num_edits` randomly chosen words with words sampled from `vocabulary`."""
    rng, tokens = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(tokens)), num_edits):
        tokens[i] = rng.choice(vocabulary)
    return " ".join(tokens)


def edge_case_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    duplicate_text = make_text(70, seed=9001)
    texts = [
        None,
        None,
        "",
        " \t\n ",
        "\x00\U0001f600 ",
        "word",
        make_text(40_000, seed=9002),
    ]
    return [
        *enumerate(texts, first_id),
        *[(first_id + 10, duplicate_text)] * 2,
        (first_id + 10, make_text(60, seed=9003)),
        (None, make_text(80, seed=9004)),
        (None, None),
    ]


def documents(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame from `rows` with an extra column per name in `CONFLICTING_COLUMNS`."""
    return create_dataframe(spark, rows, schema).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("extra"))
    )


def reference_components(nodes: Iterable[Hashable], edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
