"""Test tree models, tuning and metrics against direct fits and reference calculations."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from larkwood.operators.classifier import profiles, rivals
from larkwood.operators.classifier.cells import (
    COVER_PROBLEM,
    DECODED_COVER_PROBLEM,
    decode_indicators,
)
from larkwood.operators.classifier.settings import BASELINE_TREE, TreeSettings
from larkwood.operators.classifier.trees import TreeModel, fit_trees
from larkwood.plans import classifier as plans
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize
from larkwood.sources.tables import FEATURES, LABEL, SCHEMAS
from tests import made_up
from tests.comparing import assert_rows_equal, to_sorted_rows

CELL_VALUES = made_up.make_cell_values(600)
LARGE_ROW_COUNT = 700_000


@pytest.fixture(scope="module")
def cells(spark):
    rows = ((cell_id, *values) for cell_id, values in enumerate(CELL_VALUES))
    return materialize(create_dataframe(spark, rows, SCHEMAS["cover_cells"]))


@pytest.fixture(scope="module")
def tree(cells):
    return fit_trees(cells, COVER_PROBLEM, BASELINE_TREE)


@pytest.fixture(scope="module")
def many_cells(spark, tmp_path_factory):
    """Return a directory with more synthetic training cells than the default `max_training_rows`."""
    assert 0.9 * LARGE_ROW_COUNT > TreeSettings.max_training_rows
    column_exprs = dict.fromkeys(FEATURES, "0") | {
        "elevation": "1000 * (id % 3) + pmod(hash(id), 500)",
        "slope": "id % 3",
        "soil_type_0": "1",
        LABEL: "1 + id % 3",
    }
    columns = (f"int({expr}) AS {name}" for name, expr in column_exprs.items())
    data_dir = tmp_path_factory.mktemp("many")
    df = spark.range(LARGE_ROW_COUNT, numPartitions=8).selectExpr(
        "id AS cell_id", *columns
    )
    df.write.parquet(f"{data_dir}/cover_cells.parquet")
    return str(data_dir)


@pytest.mark.parametrize("query", [plans.tree_rules, plans.categorical_tree_rules])
def test_rules_count_every_cell_of_a_large_table(spark, many_cells, query):
    rules_df = query(spark, many_cells)
    assert_rows_equal(
        rules_df.filter("path = 'root'").select("cells"), [(LARGE_ROW_COUNT,)]
    )
    leaf_total_df = rules_df.filter("feature IS NULL").groupBy().sum("cells")
    assert_rows_equal(leaf_total_df, [(LARGE_ROW_COUNT,)])


def test_regression_leaf_predicts_mean_of_all_its_training_rows(spark, many_cells):
    train_df = plans.elevation_regression(spark, many_cells).filter("NOT is_test")
    estimates, means = zip(
        *to_sorted_rows(train_df.groupBy("tree_estimate").avg("elevation"))
    )
    assert len(estimates) == 3 and estimates == pytest.approx(means, abs=1e-6)


def test_seeded_forest_is_independent_of_partitioning(spark, cells):
    forests = (
        fit_trees(cells.repartition(n), COVER_PROBLEM, TreeSettings(trees=3))
        for n in (1, 7)
    )
    single_partition, multi_partition = (
        to_sorted_rows(forest.importances(spark)) for forest in forests
    )
    assert single_partition == multi_partition


def test_reloaded_forest_needs_no_label_and_predicts_null_for_incomplete_rows(
    spark, cells, tmp_path
):
    forest = fit_trees(cells, COVER_PROBLEM, TreeSettings(trees=3))
    forest.save(spark, str(tmp_path / "model"))
    loaded = TreeModel.load(spark, str(tmp_path / "model"))
    assert loaded.problem == COVER_PROBLEM

    incomplete_df = cells.drop(LABEL).withColumn(
        "slope", when(col("cell_id") > 0, col("slope"))
    )
    before, after = (
        to_sorted_rows(model.predict(df).select("cell_id", "prediction"))
        for model, df in ((forest, cells), (loaded, incomplete_df))
    )
    assert after == [(0, None), *before[1:]]


def test_feature_importances_sum_to_one_and_rank_elevation_first(spark, tree):
    ranked = to_sorted_rows(
        tree.importances(spark).select("place", "importance", "feature")
    )
    assert [rank for rank, *_ in ranked] == list(range(1, 55))
    assert [row[1:] for row in ranked] == sorted(
        (row[1:] for row in ranked), reverse=True
    )
    assert sum(importance for _, importance, _ in ranked) == pytest.approx(1)
    assert ranked[0][2] == "elevation"


def test_category_indexing_respects_max_bins_and_handles_unseen_values(cells):
    decoded_df = decode_indicators(cells)
    settings = TreeSettings(max_depth=4, max_bins=40)
    model = fit_trees(decoded_df, DECODED_COVER_PROBLEM, settings)
    unseen_soil_df = model.predict(decoded_df.withColumn("soil", lit(77)))
    assert unseen_soil_df.filter("prediction IS NULL").isEmpty()
    with pytest.raises(ValueError, match="bins"):
        fit_trees(decoded_df, DECODED_COVER_PROBLEM, replace(settings, max_bins=30))

    category_maps = model.pipeline.stages[1].categoryMaps
    features = DECODED_COVER_PROBLEM.features
    expected = [
        (features[i], *entry)
        for i in category_maps
        for entry in category_maps[i].items()
    ]
    assert_rows_equal(
        profiles.build_category_indexes(decoded_df, features, 40).drop("rows"), expected
    )


def test_linear_discriminant_matches_mahalanobis_reference(cells):
    features = np.array(CELL_VALUES, float)[:, :-1]
    labels = np.array(CELL_VALUES)[:, -1]
    classes, class_indices, class_counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    means = np.array([features[labels == label].mean(axis=0) for label in classes])
    residuals = features - means[class_indices]
    precision = np.linalg.pinv(
        residuals.T @ residuals / (len(labels) - len(classes)), 1e-12
    )
    offsets = features[:, None] - means[None]
    costs = np.einsum("ncf,fg,ncg->nc", offsets, precision, offsets) / 2 - np.log(
        class_counts
    )
    predictions_df = rivals.fit_linear_discriminant(cells, COVER_PROBLEM)(cells).select(
        "cell_id", "prediction"
    )
    assert_rows_equal(predictions_df, enumerate(classes[costs.argmin(axis=1)].tolist()))
