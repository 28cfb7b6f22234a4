"""Size shuffle partitions by row count.

The session's shuffle partition count is fixed, and adaptive query execution (AQE) only coalesces
partitions, based on compressed size. A task that sorts and aggregates narrow rows needs many
times that size in memory.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 400_000


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_partitions(spark: SparkSession, n_rows: float) -> int | None:
    """Return the partition count needed for ``n_rows``, or None if Spark's defaults suffice."""
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    default_partitions = min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    )
    return n_partitions if n_partitions > default_partitions else None


def repartition_if_large(df: DataFrame, n_rows: float, *keys: str) -> DataFrame:
    """Repartition a large input by ``keys`` for a downstream join, window or aggregation.

    ``n_rows`` may be an estimate. Hot keys must already be salted or filtered out.
    """
    n_partitions = estimate_partitions(df.sparkSession, n_rows)
    return df.repartition(n_partitions, *keys) if n_partitions else df
