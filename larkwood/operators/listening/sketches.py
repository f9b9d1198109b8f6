"""Per-artist estimates from mergeable sketches, whose size does not grow with an artist's rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    percentile_approx,
)

from larkwood.operators.listening.plays import USER_ARTIST_KEY

# 2^13 HyperLogLog buckets give a standard error of about 1.1%; small sets are counted exactly.
_LOG2_BUCKETS = 13

# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
_PERCENTILES = (50, 90, 99)


def estimate_listeners(**sources: DataFrame) -> DataFrame:
    """Estimate distinct users per artist, by source (`<name>_listeners`) and overall.

    The overall estimate, `all_listeners`, merges the per-source sketches and needs no extra pass.
    """
    source_dfs = (
        df.dropna(subset=USER_ARTIST_KEY).select(
            "artist_id", col("user_id").alias(name)
        )
        for name, df in sources.items()
    )
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), source_dfs
    )
    sketches = combined.groupBy("artist_id").agg(
        *(hll_sketch_agg(name, _LOG2_BUCKETS).alias(name) for name in sources)
    )
    return sketches.select(
        "artist_id",
        *(hll_sketch_estimate(name).alias(f"{name}_listeners") for name in sources),
        hll_sketch_estimate(reduce(hll_union, sources)).alias("all_listeners"),
    )


def estimate_play_count_quantiles(plays: DataFrame) -> DataFrame:
    """Estimate `p50`, `p90` and `p99` of positive play counts per artist; `play_rows` is exact."""
    probabilities = [percentile / 100 for percentile in _PERCENTILES]
    quantiles = percentile_approx("play_count", probabilities, _QUANTILE_ACCURACY)
    return (
        plays.filter("artist_id IS NOT NULL AND play_count > 0")
        .groupBy("artist_id")
        .agg(
            count("*").alias("play_rows"),
            *(
                quantiles[i].alias(f"p{percentile}")
                for i, percentile in enumerate(_PERCENTILES)
            ),
        )
    )
