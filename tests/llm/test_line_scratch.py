"""Tests that line deduplication cleans up its temporary blocking key tables."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from larkwood.llm.fuzzy_lines import drop_near_duplicate_lines
from larkwood.sources.scratch import get_scratch_dir
from tests.comparing import assert_rows_equal
from tests.llm.made_up import documents, replace_random_words, make_text


def test_deletes_temporary_blocking_key_tables(spark):
    scratch_dir = Path(urlparse(get_scratch_dir(spark)).path)
    files_before = set(scratch_dir.rglob("*.parquet"))
    line = make_text(40, seed=1)
    deduped_df = drop_near_duplicate_lines(
        documents(spark, enumerate([line, line, replace_random_words(line, 1, seed=2)]))
    )
    assert_rows_equal(deduped_df.select("doc_id"), [(0,)])
    files_after = set(scratch_dir.rglob("*.parquet"))
    assert files_before <= files_after
    assert not any(
        {"key", "keys"} & set(pq.read_schema(file).names)
        for file in files_after - files_before
    )
