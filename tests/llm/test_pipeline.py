"""End-to-end tests of the corpus pipeline stages on synthetic documents."""

from collections import Counter

import corpus_pipeline
from larkwood.llm.corpus import SCHEMAS
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize_to_parquet
from tests.llm.made_up import documents, edge_case_rows, make_text
from tests.llm.test_packing import assert_packed, expected_pieces
from tests.llm.test_toxicity import text_of

FOOTER = "All rights reserved."


def write_tables(spark, data_dir, rows, labels):
    for name, table_rows in (("documents", rows), ("labels", labels)):
        create_dataframe(spark, table_rows, SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    texts = [(doc_id, f"{text_of(doc_id)}\n{FOOTER}") for doc_id in range(400)]
    # These two documents differ only in line breaks, so only document deduplication catches them.
    words = make_text(200, seed=1000).split()
    texts += [
        (500, " ".join(words)),
        (501, f"{' '.join(words[:90])}\n{' '.join(words[90:])}"),
    ]
    rows = [
        (doc_id, text, "aa", ["big", "big", "small", None][i % 4], None)
        for i, (doc_id, text) in enumerate([*texts, *edge_case_rows()])
    ]
    labels = [(doc_id, 1, int(doc_id % 5 == 0)) for doc_id in range(300)]
    data_dir = write_tables(spark, tmp_path, rows, labels)

    docs_df = documents(spark, rows, SCHEMAS["documents"])
    stage_outputs = []
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize_to_parquet(stage(spark, docs_df, data_dir), name)
        stage_outputs.append(docs_df.collect())
    non_toxic, line_deduped, doc_deduped, mixed, pieces = stage_outputs

    def count_ids(rows):
        return Counter(row[0] for row in rows)

    assert count_ids(rows) - count_ids(non_toxic) == Counter(range(0, 400, 5))
    assert [row.doc_id for row in line_deduped if FOOTER in (row.text or "")] == [1]
    assert all(row.n_chars == len(row.text) for row in line_deduped if row.text)
    assert count_ids(line_deduped) - count_ids(doc_deduped) == {501: 1}
    assert set(mixed) < set(doc_deduped) and max(Counter(mixed).values()) in (2, 3)
    piece_counts = Counter((*piece[:4], bytes(piece.ids)) for piece in pieces)
    assert piece_counts == Counter(expected_pieces((row[:2] for row in mixed), 1024))
    assert_packed(pieces, 1024)


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    pieces_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, [], []))
    assert pieces_df.isEmpty() and "sequence_id" in pieces_df.columns
