"""Streaming classification of forest cells."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from larkwood.operators.classifier.trees import TreeModel
from larkwood.sources.tables import LABEL
from larkwood.streaming.feed import Feed

_PREDICTIONS_SCHEMA = f"cell_id bigint, {LABEL} int, scored boolean, prediction int"


class CellScoringStream:
    """Appends each incoming cell's prediction to the `predictions` table, exactly once.

    The model is loaded from `model_path` on every start, so a restart uses the same model.
    """

    def __init__(self, spark: SparkSession, output: str, model_path: str):
        self._spark, self._model_path = spark, model_path
        self._predictions = f"{output}/predictions"
        self._checkpoint = f"{output}/checkpoint"

    def start(self, source: Feed) -> StreamingQuery:
        """Start or resume scoring. Cells with a null feature are written with `scored` false."""
        model = TreeModel.load(self._spark, self._model_path)
        predictions = model.predict(source.rows(self._spark, "cover_cells")).select(
            "cell_id",
            LABEL,
            col("prediction").isNotNull().alias("scored"),
            "prediction",
        )
        writer = predictions.writeStream.format("parquet").option(
            "path", self._predictions
        )
        return source.start(self._spark, writer, self._checkpoint)

    def read(self) -> DataFrame:
        """Read the stored predictions."""
        return self._spark.read.schema(_PREDICTIONS_SCHEMA).parquet(self._predictions)
