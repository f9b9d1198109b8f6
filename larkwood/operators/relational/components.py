"""Connected components of a graph of any size."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, min_by

from larkwood.functions.chance import random_bits
from larkwood.limits import GROUP_ROWS
from larkwood.sources.scratch import materialize_to_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` in the edge list (`node`, `other`) with its `component` label.

    Uses local contraction (Łącki, Mirrokni and Włodarczyk, 2018): each iteration draws a new random
    ordering and labels every node with the first node within two hops, until no edge connects
    different labels. The iteration count is logarithmic, and a star graph needs only one. A
    high-degree node costs one pre-aggregated minimum, and adaptive query execution splits its
    edges in the joins. Once at most `GROUP_ROWS` edges remain, iterations run without a shuffle.
    """
    edges = materialize_to_parquet(edges.select("node", "other"), "links")
    contractions = []
    for iteration in count():
        num_edges = edges.count()
        if contractions and not num_edges:
            break
        contractions.append(
            _Contraction(
                edges,
                iteration,
                is_small=num_edges <= GROUP_ROWS.of(edges.sparkSession),
            )
        )
        edges = contractions[-1].links_left

    labels_df = contractions.pop().names
    for contraction in reversed(contractions):
        labels_df = contraction.stored(_relabel_nodes(contraction.names, labels_df))
    return labels_df.toDF("node", "component")


class _Contraction:
    """One contraction step, with new node labels in `names` and remaining edges in `links_left`."""

    def __init__(self, edges: DataFrame, iteration: int, is_small: bool):
        self._step, self._is_small = iteration, is_small
        edges = edges.coalesce(1) if is_small else edges
        candidates_df = edges.selectExpr(
            "stack(4, node, other, other, node, node, node, other, other) AS (node, name)"
        )
        self.names = self._first(
            _relabel_nodes(candidates_df, self._first(candidates_df))
        )

        endpoints_df = _relabel_nodes(
            edges.withColumn("name", explode(array("node", "other"))), self.names
        )
        relabeled_edges = endpoints_df.groupBy("node", "other").agg(
            F.min("name"), F.max("name")
        )
        remaining_edges = (
            relabeled_edges.drop("node", "other")
            .toDF("node", "other")
            .filter("node <> other")
        )
        self.links_left = self.stored(remaining_edges.distinct())

    def stored(self, df: DataFrame) -> DataFrame:
        """Materialize `df` to Parquet, reading it back as one partition if this step is small."""
        materialized_df = materialize_to_parquet(df, "contraction")
        return materialized_df.coalesce(1) if self._is_small else materialized_df

    def _first(self, candidates_df: DataFrame) -> DataFrame:
        """Select each node's first candidate label in this iteration's random ordering."""
        first_label = min_by(
            "name", random_bits("contraction", ["name"], seed=self._step)
        )
        return self.stored(candidates_df.groupBy("node").agg(first_label.alias("name")))


def _relabel_nodes(df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Replace each `name` with its new label. Converged components have none and are unchanged."""
    # Never broadcast: the broadcasts from all iterations would accumulate in application memory.
    joined_df = df.join(labels_df.toDF("name", "new").hint("merge"), "name", "left")
    return joined_df.withColumn("name", coalesce("new", "name")).select(df.columns)
