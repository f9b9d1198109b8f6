"""Tests that an ALS half-step shuffles the fixed factors to shards once, regardless of wave count."""

import pyarrow as pa

from larkwood.limits import WAVE_BYTES
from larkwood.operators.recommender.delivery import PackedPairBlocks
from larkwood.session import session_settings
from tests.comparing import assert_rows_equal


def test_fixed_factors_are_shuffled_once_across_waves(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def emit_received_values(block):
        yield pa.record_batch(
            {"id": block.ids, "value": block.vectors[block.partner, 1]}
        )

    entry_exprs = ["id", "false AS is_split", "1L AS play_count", "1L AS copies"]
    pairs_df = spark.range(200).selectExpr(
        "int(id % 4) AS block", "id % 25 - 5 AS given", *entry_exprs
    )
    vectors_df = spark.range(-3, 27).selectExpr(
        "id AS given", "array(0D, id / 2) AS features"
    )
    with session_settings(spark, {WAVE_BYTES.setting: 1}):
        fixed_factors_df = vectors_df.mapInArrow(count_rows, vectors_df.schema)
        actual = PackedPairBlocks(pairs_df, 4).solve(
            fixed_factors_df, 2, emit_received_values, "id bigint, value double"
        )
    assert_rows_equal(
        actual, [(i, (i % 25 - 5) / 2) for i in range(200) if i % 25 >= 2]
    )
    assert rows_read.value == 30
