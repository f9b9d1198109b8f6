"""Size thresholds at which operators switch execution strategy.

Each limit is a Spark session config. Limits never drop data: above the threshold, an operator
switches to a strategy that distributes the same work over more tasks.
"""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Limit:
    """An integer Spark session config and its default value."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured in this session, or the default if unset."""
        return int(spark.conf.get(self.setting, str(self.default)))


# Maximum measured table size for a broadcast join; larger tables use a salted shuffle join.
BROADCAST_BYTES = Limit("spark.larkwood.broadcastBytes", 32 * 2**20)

# Maximum rows per key that a single task sorts or solves; larger groups are split.
GROUP_ROWS = Limit("spark.larkwood.groupRows", 100_000)

# Maximum number of vectors in either operand of a matrix multiplication.
BLOCK_VECTORS = Limit("spark.larkwood.blockVectors", 32_768)

# Operations that fan out their input run in batches (waves) that each shuffle about this much.
WAVE_BYTES = Limit("spark.larkwood.waveBytes", 4 * 2**30)

# Partition even small inputs so that they use the same kind of query plan as large ones.
MIN_TASKS = 2


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return the number of tasks to distribute `num_rows` rows across.

    Each task gets at most `max_rows` rows. Idle cores are used as long as each task still gets
    about `min_rows` rows.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return max(
        MIN_TASKS,
        min(num_cores, math.ceil(num_rows / min_rows)),
        math.ceil(num_rows / max_rows),
    )
