"""Test random forest inference on flat arrays against the MLlib pipeline."""

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.ml.wrapper import JavaTransformer
from pyspark.sql.functions import col, when

from larkwood.operators.classifier.cells import COVER_PROBLEM
from larkwood.operators.classifier.features import index_to_label
from larkwood.operators.classifier.settings import TreeSettings
from larkwood.operators.classifier.trees import fit_trees
from larkwood.sources.literals import create_dataframe
from larkwood.sources.tables import SCHEMAS
from tests import made_up
from tests.stopping import calls_to


@pytest.mark.parametrize(("trees", "depth"), [(4, 30), (2, 0)])
def test_predictions_match_mllib_without_calling_slow_transformers(spark, trees, depth):
    rows = (
        (cell_id, *values)
        for cell_id, values in enumerate(made_up.make_cell_values(400))
    )
    cells_df = create_dataframe(spark, rows, SCHEMAS["cover_cells"])
    model = fit_trees(
        cells_df.filter("cell_id < 200"),
        COVER_PROBLEM,
        TreeSettings("gini", depth, trees=trees),
    )
    expected_df = model.pipeline.transform(cells_df).select(
        "cell_id",
        index_to_label(COVER_PROBLEM, col("_prediction")),
        vector_to_array("_probability"),
    )
    incomplete_df = cells_df.withColumn("slope", when(col("cell_id") > 0, col("slope")))
    with calls_to(JavaTransformer, "_transform") as transform_calls:
        predictions_df = model.predict(incomplete_df, probabilities=True)
    actual = sorted(
        predictions_df.select("cell_id", "prediction", "probabilities").collect()
    )
    assert actual == [(0, None, None), *sorted(expected_df.collect())[1:]]
    assert not transform_calls
