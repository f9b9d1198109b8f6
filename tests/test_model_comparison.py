"""Test that model comparison scans the input once, regardless of the number of models."""

from pyspark.sql.functions import col, lit

from larkwood.operators.classifier.rivals import compare_models
from larkwood.operators.classifier.settings import Problem
from tests.comparing import assert_rows_equal


def test_all_models_predict_in_one_pass(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    def make_constant_fitter(label):
        return lambda train_df: lambda input_df: input_df.withColumn(
            "prediction", lit(label)
        )

    df = spark.range(40).selectExpr("id", "if(id % 4 = 0, 1, 2) AS label")
    problem = Problem("id", ("id",), "label", classes=(1, 2))
    fitters = {"ones": make_constant_fitter(1), "twos": make_constant_fitter(2)}
    leaderboard_df = compare_models(
        df.mapInArrow(count_rows, df.schema), problem, col("id") < 8, fitters
    )
    actual_df = leaderboard_df.select(
        "place", "model", "train_cells", "test_cells", "test_accuracy"
    )
    assert_rows_equal(actual_df, [(1, "twos", 32, 8, 0.75), (2, "ones", 32, 8, 0.25)])
    assert rows_read.value == 40
