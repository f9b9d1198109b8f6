"""Test that results are unchanged when executors lose their shuffle files and cached blocks."""

import pytest

from larkwood.plans import baselines, listening
from tests.comparing import to_sorted_rows


def lose_executor_storage(spark):
    sc = spark.sparkContext._jsc.sc()
    spark_env = sc.env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_info in sc.getRDDStorageInfo():
        spark_env.blockManager().master().removeRdd(rdd_info.id(), True)


@pytest.mark.parametrize(
    "query", [listening.dense_id_index, baselines.sample_negatives]
)
def test_range_partitioning_salting_and_sampling_are_deterministic(
    spark, awkward_tables, cramped, query
):
    result_df = query(spark, awkward_tables)
    before = to_sorted_rows(result_df)
    lose_executor_storage(spark)
    assert to_sorted_rows(result_df) == before
