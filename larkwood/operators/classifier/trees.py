"""Decision trees and random forests, fitted and saved together with their feature pipelines."""

from dataclasses import asdict, dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import VectorIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    col,
    lit,
    transform,
    when,
)

from larkwood.functions.indicators import all_not_null
from larkwood.operators.classifier.features import (
    TARGET_COL,
    VECTOR_COL,
    build_assembler,
    index_to_label,
    sample_training_rows,
    with_target,
)
from larkwood.operators.classifier.settings import Problem, TreeSettings
from larkwood.operators.classifier.votes import (
    FlatTree,
    class_votes,
    broadcast_flat_trees,
)
from larkwood.sources import files
from larkwood.sources.literals import create_dataframe

_INDEXED_COL = "_indexed"
_PREDICTION_COL = "_prediction"
_PROBABILITY_COL = "_probability"
_LEAF_COL = "_leaf"
_VOTES_COL = "_votes"


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree or forest that takes raw feature columns."""

    problem: Problem
    pipeline: PipelineModel

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TreeModel":
        """Load the model saved at `path`."""
        record = files.read_json_record(spark, f"{path}/problem.json")
        record |= {name: tuple(record[name]) for name in ("features", "classes")}
        return cls(Problem(**record), PipelineModel.load(f"{path}/pipeline"))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to `path`, which must not already exist."""

        def write(output_dir: str) -> None:
            self.pipeline.save(f"{output_dir}/pipeline")
            files.write_json_record(
                spark, f"{output_dir}/problem.json", asdict(self.problem)
            )

        files.write_atomically(spark, path, write)

    def predict(
        self,
        rows: DataFrame,
        output_col: str = "prediction",
        probabilities: bool = False,
    ) -> DataFrame:
        """Add the predicted class or value and, optionally, the class `probabilities`.

        The input may be unlabelled or streaming. Rows with a null feature get null outputs.
        """
        prediction = col(_PREDICTION_COL)
        outputs = {
            output_col: (
                index_to_label(self.problem, prediction)
                if self.problem.classes
                else prediction
            )
        }
        if probabilities:
            outputs["probabilities"] = vector_to_array(_PROBABILITY_COL)
        is_complete = all_not_null(self.problem.features)
        masked_cols = (
            when(is_complete, value).alias(name) for name, value in outputs.items()
        )
        return self._scored(rows).select(*rows.columns, *masked_cols)

    def _scored(self, rows: DataFrame) -> DataFrame:
        """Add predictions and probabilities, matching the pipeline on rows without null features."""
        is_forest = isinstance(
            self.pipeline.stages[-1], RandomForestClassificationModel
        )
        if not is_forest or self.problem.max_categories is not None:
            return self.pipeline.transform(rows)
        features = array(*(col(name).cast("double") for name in self.problem.features))
        with_votes = rows.withColumn(
            _VOTES_COL, class_votes(self._flat_trees, features)
        )
        total_votes = aggregate(_VOTES_COL, lit(0.0), lambda acc, votes: acc + votes)
        probabilities = array_to_vector(
            transform(_VOTES_COL, lambda votes: votes / total_votes)
        )
        class_index = array_position(_VOTES_COL, array_max(_VOTES_COL)) - 1
        return with_votes.withColumns(
            {_PREDICTION_COL: class_index, _PROBABILITY_COL: probabilities}
        )

    @cached_property
    def _flat_trees(self) -> Broadcast[list[FlatTree]]:
        return broadcast_flat_trees(SparkSession.active(), self.pipeline.stages[-1])

    def with_leaf(self, rows: DataFrame) -> DataFrame:
        """Add each row's `leaf` index, numbered left to right. Single-tree models only."""
        leaf = col(_LEAF_COL).cast("int").alias("leaf")
        return self.pipeline.transform(rows).select(*rows.columns, leaf)

    def categories(self) -> dict[int, dict[int, float]]:
        """Return each categorical feature's index-to-value mapping, keyed by feature position."""
        if self.problem.max_categories is None:
            return {}
        category_maps = self.pipeline.stages[1].categoryMaps
        return {
            pos: {index: value for value, index in category_maps[pos].items()}
            for pos in category_maps
        }

    def importances(self, spark: SparkSession) -> DataFrame:
        """Return each `feature` with its impurity-based `importance` and rank (`place`)."""
        scores = self.pipeline.stages[-1].featureImportances.toArray().tolist()
        ranked = enumerate(
            sorted(zip(scores, self.problem.features), reverse=True), start=1
        )
        rows = ((feature, score, rank) for rank, (score, feature) in ranked)
        return create_dataframe(
            spark, rows, "feature string, importance double, place int"
        )


def fit_trees(
    rows: DataFrame, problem: Problem, settings: TreeSettings, sharers: int = 1
) -> TreeModel:
    """Fit a tree or forest on the rows selected by `sample_training_rows`.

    Rows must have a valid label and no null features. `sharers` is the number of concurrent fits.
    """
    rows = sample_training_rows(
        rows, problem, settings.max_training_rows, settings.seed, sharers
    )
    if problem.max_categories is None:
        stages = [
            build_assembler(problem),
            _build_estimator(problem, settings, VECTOR_COL),
        ]
        return TreeModel(
            problem, Pipeline(stages=stages).fit(with_target(rows, problem))
        )

    if settings.max_bins < problem.max_categories:
        raise ValueError(
            f"{problem.max_categories} categories need as many bins: {settings}"
        )
    indexer = VectorIndexer(
        inputCol=VECTOR_COL,
        outputCol=_INDEXED_COL,
        maxCategories=problem.max_categories,
    )
    stages = [
        build_assembler(problem),
        indexer,
        _build_estimator(problem, settings, _INDEXED_COL),
    ]
    assembler, indexer_model, tree_model = (
        Pipeline(stages=stages).fit(with_target(rows, problem)).stages
    )
    # Unseen categories get an extra index only when scoring; in training it would cost a bin.
    scoring_indexer = indexer_model.copy({indexer_model.handleInvalid: "keep"})
    return TreeModel(problem, PipelineModel([assembler, scoring_indexer, tree_model]))


def _build_estimator(
    problem: Problem, settings: TreeSettings, features_col: str
) -> Estimator:
    params = {
        "featuresCol": features_col,
        "labelCol": TARGET_COL,
        "predictionCol": _PREDICTION_COL,
        "impurity": settings.impurity,
        "maxDepth": settings.max_depth,
        "maxBins": settings.max_bins,
        "minInfoGain": settings.min_gain,
        "minInstancesPerNode": settings.min_leaf_rows,
        "seed": settings.seed,
        # Avoid sending all partially built trees to every task on each iteration.
        "cacheNodeIds": True,
    }
    if problem.classes:
        tree_cls = DecisionTreeClassifier
        forest_cls = RandomForestClassifier
        params |= {"probabilityCol": _PROBABILITY_COL, "rawPredictionCol": _VOTES_COL}
    else:
        tree_cls = DecisionTreeRegressor
        forest_cls = RandomForestRegressor
    if settings.trees == 1:
        return tree_cls(leafCol=_LEAF_COL, **params)
    return forest_cls(numTrees=settings.trees, **params)
