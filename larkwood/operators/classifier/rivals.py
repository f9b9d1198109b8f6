"""Baselines to compare with tree models: majority class, linear discriminant and neural network.

Each `fit_` function returns a predictor that adds a `prediction` column to a DataFrame.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml import Pipeline
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import StandardScaler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    grouping,
    mode,
)

from larkwood.functions.chance import DEFAULT_SEED
from larkwood.functions.vectors import to_matrix
from larkwood.operators.classifier import features
from larkwood.operators.classifier.metrics import class_report, confusion_counts
from larkwood.operators.classifier.settings import Problem, TreeSettings
from larkwood.operators.relational.lookup import Lookup
from larkwood.operators.relational.ranking import top_n_rows
from larkwood.operators.vectors.sums import gram_matrix
from larkwood.session import run_concurrently
from larkwood.sources.literals import create_dataframe
from larkwood.sources.scratch import materialize, temporary_tables

Predictor = Callable[[DataFrame], DataFrame]

# Directions with less than this fraction of the largest variance are dropped as collinear.
_COLLINEARITY_TOLERANCE = 1e-9


def fit_majority_class(train_df: DataFrame, label_col: str, by: str) -> Predictor:
    """Fit a predictor that returns the most frequent label for each `by` value.

    Unseen values fall back to the global mode. Ties resolve to the smaller label.
    """
    label_mode = mode(label_col, deterministic=True).alias("_commonest")
    modes = materialize(
        train_df.rollup(by).agg(label_mode, grouping(by).alias("is_overall"))
    )
    global_mode = modes.filter("is_overall = 1").select(F.min("_commonest")).scalar()
    group_modes = Lookup(modes.filter("is_overall = 0").drop("is_overall"))

    def predict(df: DataFrame) -> DataFrame:
        prediction = coalesce("_commonest", global_mode).alias("prediction")
        return group_modes.join(df, by, "left").select(*df.columns, prediction)

    return predict


def fit_linear_discriminant(train_df: DataFrame, problem: Problem) -> Predictor:
    """Fit linear discriminant analysis: Gaussian classes with a shared covariance matrix.

    One-hot class indicators are prepended to the features, so one Gram matrix yields the class
    counts, class sums and second moments in a single pass.
    """
    num_classes = len(problem.classes)
    vector = array(*problem.features).cast("array<double>")
    indicators = array(*(col(problem.label) == value for value in problem.classes))
    augmented = concat(indicators.cast("array<double>"), vector)
    gram = gram_matrix(train_df, augmented, num_classes + len(problem.features))

    seen_classes = np.flatnonzero(gram.diagonal()[:num_classes])
    counts = gram.diagonal()[seen_classes]
    sums = gram[seen_classes, num_classes:]
    means = sums / counts[:, None]
    covariance = (gram[num_classes:, num_classes:] - sums.T @ means) / max(
        counts.sum() - len(seen_classes), 1
    )
    # Standardise before inverting so the cutoff drops one-hot collinearity, not small-scale features.
    std_dev = np.sqrt(np.where(covariance.diagonal() > 0, covariance.diagonal(), 1.0))
    scale = np.outer(std_dev, std_dev)
    weights = (
        np.linalg.pinv(covariance / scale, _COLLINEARITY_TOLERANCE, hermitian=True)
        / scale
        @ means.T
    )
    intercepts = np.log(counts / counts.sum()) - (means * weights.T).sum(axis=1) / 2

    @arrow_udf("bigint")
    def predict_index(vectors: pa.Array) -> pa.Array:
        return pa.array(
            seen_classes[(to_matrix(vectors) @ weights + intercepts).argmax(axis=1)]
        )

    return lambda df: df.withColumn(
        "prediction", features.index_to_label(problem, predict_index(vector))
    )


def fit_neural_network(
    train_df: DataFrame,
    problem: Problem,
    hidden_layer_sizes: Sequence[int] = (24,),
    max_iterations: int = 80,
    seed: int = DEFAULT_SEED,
    max_training_rows: int = TreeSettings.max_training_rows,
) -> Predictor:
    """Fit a multilayer perceptron on standardised features, using the same sample as the trees."""
    train_df = features.sample_training_rows(train_df, problem, max_training_rows, seed)
    scaler = StandardScaler(
        inputCol=features.VECTOR_COL, outputCol="_scaled", withMean=True
    )
    network = MultilayerPerceptronClassifier(
        featuresCol="_scaled",
        labelCol=features.TARGET_COL,
        predictionCol="_index",
        layers=[len(problem.features), *hidden_layer_sizes, len(problem.classes)],
        maxIter=max_iterations,
        seed=seed,
    )
    pipeline = Pipeline(stages=[features.build_assembler(problem), scaler, network])
    model = pipeline.fit(features.with_target(train_df, problem))
    prediction = features.index_to_label(problem, col("_index")).alias("prediction")
    return lambda df: model.transform(df).select(*df.columns, prediction)


def compare_models(
    df: DataFrame,
    problem: Problem,
    is_test: Column,
    trainers: Mapping[str, Callable[[DataFrame], Predictor]],
) -> DataFrame:
    """Fit each named model on the same training split and rank the models by test accuracy.

    Predictions for all models are computed in a single pass over the data.
    """
    spark = df.sparkSession
    test_flag = col("_is_test")
    fit_tasks = (partial(fit, df.filter(~is_test)) for fit in trainers.values())
    prediction_cols = [f"_model_{index}" for index in range(len(trainers))]
    predictions = df.withColumn("_is_test", is_test)
    for predict, column in zip(run_concurrently(spark, fit_tasks), prediction_cols):
        predictions = predict(predictions).withColumnRenamed("prediction", column)

    def evaluate(name: str, scored_df: DataFrame) -> tuple:
        counts = materialize(
            confusion_counts(scored_df, problem, train=~test_flag, test=test_flag)
        )
        split_sizes = counts.agg(F.sum("train"), F.sum("test")).first()
        train, test = (
            class_report(counts, split).first() for split in ("train", "test")
        )
        return (
            name,
            *split_sizes,
            train["accuracy"],
            test["accuracy"],
            test["weighted_f1"],
        )

    with temporary_tables(spark) as materialize_temp:
        materialized = materialize_temp(
            predictions.select(problem.label, test_flag, *prediction_cols)
        )
        scored_dfs = (
            materialized.withColumnRenamed(column, "prediction")
            for column in prediction_cols
        )
        metrics = run_concurrently(
            spark, (partial(evaluate, *args) for args in zip(trainers, scored_dfs))
        )
    results = create_dataframe(
        spark,
        metrics,
        "model string, train_cells bigint, test_cells bigint, "
        "train_accuracy double, test_accuracy double, test_weighted_f1 double",
    )
    return top_n_rows(
        results, ["test_accuracy", "model"], len(trainers), "place", ascending=False
    )
