"""Task count estimates for stages with high row fan-out.

Adaptive query execution sizes tasks by input bytes, regardless of how much memory they then need.
"""

import math

from pyspark.sql import SparkSession

# A hash aggregate uses about 100 bytes per narrow row, so this is roughly 50 MB per task.
TARGET_ROWS_PER_TASK = 1 << 19


def estimate_task_count(spark: SparkSession, num_rows: float) -> int:
    """Return a task count that targets ``TARGET_ROWS_PER_TASK``, with at least one task per core."""
    return max(
        math.ceil(num_rows / TARGET_ROWS_PER_TASK),
        spark.sparkContext.defaultParallelism,
    )
