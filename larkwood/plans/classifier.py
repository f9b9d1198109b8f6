"""Model training and evaluation on the forest cover cells.

Every query scores and counts all valid cells, and trains on up to `max_training_rows` of them.
Cells whose id is divisible by ten form the test set, so all models are evaluated on the same split.
"""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, pmod

from larkwood.functions.indicators import all_not_null, first_hot_index
from larkwood.jobs.cover_models import score_cells, train_once, tune_resumably
from larkwood.operators.classifier import metrics, rivals
from larkwood.operators.classifier.cells import (
    COVER_PROBLEM,
    DECODED_COVER_PROBLEM,
    INDICATOR_GROUPS,
    decode_indicators,
    has_cover_type,
    filter_trainable_cells,
)
from larkwood.operators.classifier.nodes import rule_table
from larkwood.operators.classifier.settings import (
    BASELINE_TREE,
    FOREST,
    REGRESSION_FOREST,
    REGRESSION_TREE,
    RULE_TREE,
    TUNED_TREE,
    Problem,
    TreeSettings,
)
from larkwood.operators.classifier.trees import fit_trees
from larkwood.operators.classifier.tuning import (
    judge_nested_trees,
    leave_groups_out,
    leave_variables_out,
)
from larkwood.plans.cells import LISTED_CELLS_SQL
from larkwood.session import run_concurrently
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import new_scratch_path
from larkwood.sources.tables import (
    COVER_TYPES,
    FEATURES,
    LABEL,
    MEASURES,
    SOIL_INDICATORS,
    WILDERNESS_INDICATORS,
    read_table,
)

_FOLDS = 5
_DEPTHS = (5, 10, 20, 30)

_ELEVATION = Problem(
    key="cell_id",
    features=tuple(name for name in FEATURES if name != "elevation"),
    label="elevation",
)
_COVER_WITHOUT_AREA = replace(COVER_PROBLEM, features=MEASURES + SOIL_INDICATORS)

_LABELLED_SQL = f"""
    SELECT cover_type, soil, cell_id % 10 = 0 AS is_test
    FROM ({LISTED_CELLS_SQL}) WHERE cover_type BETWEEN 1 AND 7
"""


def _is_test() -> Column:
    return col("cell_id") % 10 == 0


def _read_labelled_cells(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "cover_cells").filter(has_cover_type())


def _read_trainable_cells(spark: SparkSession, tables: str) -> DataFrame:
    return filter_trainable_cells(read_table(spark, tables, "cover_cells"))


def random_guess_accuracy(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the random and majority-class baseline accuracies that any classifier must beat."""
    counts = (
        _read_labelled_cells(spark, tables)
        .groupBy(col(LABEL).alias("actual"))
        .agg(
            count_if(~_is_test()).alias("train_rows"),
            count_if(_is_test()).alias("test_rows"),
        )
    )
    return metrics.guessing_accuracy(counts)


RANDOM_GUESS_ACCURACY_SQL = f"""
    WITH counts AS (
        SELECT cover_type, count(*) FILTER (NOT is_test) AS train, count(*) FILTER (is_test) AS test
        FROM ({_LABELLED_SQL}) GROUP BY ALL)
    SELECT coalesce(sum(train), 0)::BIGINT AS train_cells,
           coalesce(sum(test), 0)::BIGINT AS test_cells,
           sum(train * test) / nullif(train_cells * test_cells, 0) AS random_accuracy,
           CASE WHEN train_cells * test_cells > 0
                THEN first(test ORDER BY train DESC, cover_type) / test_cells
           END AS majority_accuracy
    FROM counts
"""


def _soil_baseline_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Return test confusion counts from predicting each soil type's majority training class."""
    cells = _read_labelled_cells(spark, tables).withColumn(
        "soil", first_hot_index(SOIL_INDICATORS)
    )
    predict = rivals.fit_majority_class(cells.filter(~_is_test()), LABEL, by="soil")
    return metrics.confusion_counts(predict(cells), COVER_PROBLEM, test=_is_test())


_SOIL_BASELINE_SQL = f"""
    WITH cells AS ({_LABELLED_SQL}),
    counts AS (SELECT soil, cover_type, count(*) AS n FROM cells WHERE NOT is_test GROUP BY ALL),
    by_soil AS (
        SELECT soil, first(cover_type ORDER BY n DESC, cover_type) AS best FROM counts GROUP BY 1),
    overall AS (SELECT cover_type FROM counts GROUP BY 1 ORDER BY sum(n) DESC, 1 LIMIT 1)
    SELECT cover_type AS actual, coalesce(best, (FROM overall)) AS predicted
    FROM cells LEFT JOIN by_soil USING (soil) WHERE is_test
"""


def baseline_confusion_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the confusion matrix for a baseline that predicts cover type from soil alone."""
    return metrics.confusion_matrix(
        _soil_baseline_counts(spark, tables), "test", COVER_TYPES
    )


BASELINE_CONFUSION_MATRIX_SQL = f"""
    SELECT actual::INTEGER AS actual,
           {", ".join(f"count(*) FILTER (predicted = {n}) AS predicted_{n}" for n in COVER_TYPES)}
    FROM range(1, 8) AS every(actual) LEFT JOIN ({_SOIL_BASELINE_SQL}) USING (actual) GROUP BY 1
"""


def baseline_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the soil baseline's accuracy, weighted F1 and per-class precision, recall and F1."""
    report = metrics.class_report(_soil_baseline_counts(spark, tables), "test")
    return report.withColumnRenamed("class", LABEL)


BASELINE_CLASS_METRICS_SQL = f"""
    WITH per_type AS (
        SELECT n::INTEGER AS cover_type, count(*) FILTER (actual = n) AS actual_cells,
               count(*) FILTER (predicted = n) AS predicted_cells,
               count(*) FILTER (actual = predicted) AS hits,
               coalesce(hits / nullif(predicted_cells, 0), 0) AS class_precision,
               coalesce(hits / nullif(actual_cells, 0), 0) AS class_recall,
               coalesce(2 * hits / nullif(actual_cells + predicted_cells, 0), 0) AS f1
        FROM range(1, 8) AS every(n) LEFT JOIN ({_SOIL_BASELINE_SQL}) ON n IN (actual, predicted)
        GROUP BY n)
    SELECT *, coalesce(sum(hits) OVER () / nullif(sum(actual_cells) OVER (), 0), 0) AS accuracy,
           coalesce(sum(f1 * actual_cells) OVER () / nullif(sum(actual_cells) OVER (), 0), 0)
               AS weighted_f1
    FROM per_type
"""


def _predict_train_and_test(
    spark: SparkSession, tables: str, settings: TreeSettings
) -> DataFrame:
    cells = _read_trainable_cells(spark, tables).withColumn("is_test", _is_test())
    model = fit_trees(cells.filter("NOT is_test"), COVER_PROBLEM, settings)
    predictions = model.predict(cells, probabilities=True)
    return predictions.select(
        "cell_id", "is_test", LABEL, "prediction", "probabilities"
    )


def tree_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Return each cell's label with an untuned tree's prediction and class probabilities."""
    return _predict_train_and_test(spark, tables, BASELINE_TREE)


def forest_predict(spark: SparkSession, tables: str) -> DataFrame:
    """Return random forest predictions for each cell, to compare training and test accuracy."""
    return _predict_train_and_test(spark, tables, FOREST)


def tree_class_metrics(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the tuned tree's per-class precision, recall and F1, to expose rare-class errors."""
    cells = _read_trainable_cells(spark, tables)
    predictions = fit_trees(
        cells.filter(~_is_test()), COVER_PROBLEM, TUNED_TREE
    ).predict(cells)
    counts = metrics.confusion_counts(predictions, COVER_PROBLEM, test=_is_test())
    return metrics.class_report(counts, "test").withColumnRenamed("class", LABEL)


def tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return the splits and leaves of an untuned tree as a table of readable rules."""
    tree = fit_trees(_read_trainable_cells(spark, tables), COVER_PROBLEM, RULE_TREE)
    return rule_table(spark, tree).drop("left_categories")


def categorical_tree_rules(spark: SparkSession, tables: str) -> DataFrame:
    """Return tree rules and left-branch categories, treating area and soil as categorical."""
    cells = decode_indicators(_read_trainable_cells(spark, tables)).filter("soil >= 0")
    settings = replace(RULE_TREE, max_bins=DECODED_COVER_PROBLEM.max_categories)
    rules = rule_table(spark, fit_trees(cells, DECODED_COVER_PROBLEM, settings)).drop(
        "impurity"
    )
    return rules.withColumn(
        "left_categories", col("left_categories").cast("array<int>")
    )


def feature_importance(spark: SparkSession, tables: str) -> DataFrame:
    """Rank features by importance for a decision tree and a random forest."""
    cells = _read_trainable_cells(spark, tables)

    def rank_features(model_name: str, settings: TreeSettings) -> DataFrame:
        importances = fit_trees(cells, COVER_PROBLEM, settings).importances(spark)
        return importances.select(lit(model_name).alias("model"), "*")

    tasks = [
        partial(rank_features, "tree", BASELINE_TREE),
        partial(rank_features, "forest", FOREST),
    ]
    return reduce(DataFrame.union, run_concurrently(spark, tasks))


def forest_predict_unlabelled(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Train and save a random forest, then load it to write predictions for unlabelled cells."""
    output_dir = output or new_scratch_path(spark, "cover-forest")
    cells = read_table(spark, tables, "cover_cells")
    train_once(cells, f"{output_dir}/model", FOREST)
    unlabelled_cells = cells.filter(col(LABEL).isNull()).drop(LABEL)
    return score_cells(
        unlabelled_cells, f"{output_dir}/model", f"{output_dir}/predictions"
    )


def elevation_regression(spark: SparkSession, tables: str) -> DataFrame:
    """Predict elevation with tree and forest regressors for each cell with no null features."""
    complete_cells = read_table(spark, tables, "cover_cells").filter(
        all_not_null(FEATURES)
    )
    cells = complete_cells.withColumn("is_test", _is_test())
    fit = partial(fit_trees, cells.filter("NOT is_test"), _ELEVATION)
    tasks = [partial(fit, REGRESSION_TREE), partial(fit, REGRESSION_FOREST)]
    tree, forest = run_concurrently(spark, tasks)
    predictions = forest.predict(
        tree.predict(cells, "tree_estimate"), "forest_estimate"
    )
    return predictions.select(
        "cell_id", "is_test", "elevation", "tree_estimate", "forest_estimate"
    )


def tree_tuning_leaderboard(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rank sixteen tree configurations by validation accuracy, with test accuracy for the best."""
    cells = _read_trainable_cells(spark, tables)
    output_dir = output or new_scratch_path(spark, "tree-tuning")
    return tune_resumably(
        cells.filter(~_is_test()), cells.filter(_is_test()), output_dir
    )


def tree_cross_validate(spark: SparkSession, tables: str) -> DataFrame:
    """Run five-fold cross-validation of the tuned tree and return the accuracy per fold."""
    cells = _read_trainable_cells(spark, tables).withColumn(
        "fold", pmod("cell_id", lit(_FOLDS))
    )
    return leave_groups_out(
        cells, COVER_PROBLEM, TUNED_TREE, "fold", expected=range(_FOLDS)
    )


def tree_area_holdout(spark: SparkSession, tables: str) -> DataFrame:
    """Compute a tree's accuracy per wilderness area using leave-one-group-out cross-validation."""
    cells = _read_trainable_cells(spark, tables).withColumn(
        "area", first_hot_index(WILDERNESS_INDICATORS)
    )
    return leave_groups_out(
        cells.filter("area >= 0"), _COVER_WITHOUT_AREA, BASELINE_TREE, "area"
    )


def tree_depth_curve(spark: SparkSession, tables: str) -> DataFrame:
    """Compute training and test accuracy by maximum depth, to show where the tree overfits."""
    cells = _read_trainable_cells(spark, tables)
    split_counts = cells.agg(count_if(~_is_test()), count_if(_is_test())).first()
    param_grid = [replace(TUNED_TREE, max_depth=depth) for depth in _DEPTHS]
    results = judge_nested_trees(cells, COVER_PROBLEM, param_grid, _is_test())
    return create_dataframe(
        spark,
        (
            (settings.max_depth, *split_counts, *result)
            for settings, result in results.items()
        ),
        "max_depth int, train_cells bigint, test_cells bigint, leaves bigint, "
        "train_accuracy double, test_accuracy double",
    )


def cover_variable_subsets(spark: SparkSession, tables: str) -> DataFrame:
    """Run feature ablation on the tuned tree, dropping each of the twelve variables in turn."""
    feature_groups = {name: (name,) for name in MEASURES} | INDICATOR_GROUPS
    cells = _read_trainable_cells(spark, tables)
    is_validation = pmod("cell_id", lit(10)) == 1
    return leave_variables_out(
        cells, COVER_PROBLEM, TUNED_TREE, feature_groups, is_validation, _is_test()
    )


def cover_model_comparison(spark: SparkSession, tables: str) -> DataFrame:
    """Compare the tuned tree and forest with a neural network and linear discriminant analysis."""
    trainers = {
        "forest": lambda train: fit_trees(train, COVER_PROBLEM, FOREST).predict,
        "tree": lambda train: fit_trees(train, COVER_PROBLEM, TUNED_TREE).predict,
        "neural_network": lambda train: rivals.fit_neural_network(train, COVER_PROBLEM),
        "linear_discriminant": lambda train: rivals.fit_linear_discriminant(
            train, COVER_PROBLEM
        ),
    }
    return rivals.compare_models(
        _read_trainable_cells(spark, tables), COVER_PROBLEM, _is_test(), trainers
    )
