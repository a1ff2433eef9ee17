"""Skew handling: route hot keys to a dedicated plan so all other keys can use a cheaper one."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize

# Session config for the maximum number of rows of a single key processed in one task.
HOT_KEY_SETTING = "spark.chartcue.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000
# Session config for the target number of rows sorted per task, across all of its keys.
TASK_ROWS_SETTING = "spark.chartcue.taskRows"
_DEFAULT_TASK_ROWS = 250_000
# A hot key has at least this many times the rows of an average hash bucket.
_BUCKET_HEADROOM = 4

Transform = Callable[[DataFrame], DataFrame]


def task_count(df: DataFrame) -> int:
    """Return the number of tasks needed to use every core and bound the rows per task.

    Spark sizes tasks by compressed bytes, which can put millions of narrow rows in one task, and
    every sort and aggregate in the stage then holds a copy of them. This sizes by row count instead.
    """
    return _task_count_for_rows(df.sparkSession, df.count())


def _task_count_for_rows(spark: SparkSession, row_count: int) -> int:
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(_DEFAULT_TASK_ROWS)))
    return max(
        math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame | None:
    """Return the exact set of keys above the hot key threshold, or None if there are none.

    Counting every key would need millions of counters per task. A hot key always pushes its hash
    bucket over the threshold, so count buckets first, then only the keys in oversized buckets.
    """
    threshold = int(
        df.sparkSession.conf.get(HOT_KEY_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )

    def find_oversized_groups(
        input_df: DataFrame, *group_cols: str
    ) -> DataFrame | None:
        oversized = materialize(
            input_df.groupBy(*group_cols)
            .count()
            .filter(F.col("count") > threshold)
            .drop("count")
        )
        return None if oversized.isEmpty() else oversized

    num_buckets = _BUCKET_HEADROOM * row_count // max(threshold, 1) + 1
    hashed = df.select(
        *keys, F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).alias("_bucket")
    )
    hot_buckets = find_oversized_groups(hashed, "_bucket")
    if hot_buckets is None:
        return None
    return find_oversized_groups(
        join_skew_aware(hashed, hot_buckets, ["_bucket"], "left_semi"), *keys
    )


def route_by_key_size(
    df: DataFrame, keys: Sequence[str], ordinary: Transform, hot: Transform
) -> DataFrame:
    """Apply `hot` to the rows of hot keys and `ordinary` to all others.

    Runs up to three counts up front, reading only the key columns, so `df` should be a scan or a
    materialized table. Keys must not be null.

    Args:
        ordinary: Receives rows partitioned by key, so it can deduplicate, sort and group within a
            key without another shuffle. Larger inputs get more partitions, not larger ones.
        hot: Must never move all rows of a key into one task. Not called if there are no hot keys.
    """
    row_count = df.count()
    hot_keys = _find_hot_keys(df, keys, row_count)
    num_partitions = _task_count_for_rows(df.sparkSession, row_count)
    if hot_keys is None:
        return ordinary(df.repartition(num_partitions, *keys))
    ordinary_df = join_skew_aware(df, hot_keys, keys, "left_anti").repartition(
        num_partitions, *keys
    )
    return ordinary(ordinary_df).unionByName(
        hot(join_skew_aware(df, hot_keys, keys, "left_semi"))
    )


def with_range_id(
    df: DataFrame, order_by: Sequence[str], num_ranges: int | None = None
) -> DataFrame:
    """Range-partition rows by `order_by` and add the ordered partition ID as `_range`.

    Ranges are roughly equal in size and, unlike time buckets, also split bursts. Tied rows stay
    together. Boundaries come from a random sample, so the result is materialized to keep repeated
    reads consistent. Spark chooses the number of ranges unless `num_ranges` is given.
    """
    partitioned = (
        df.repartitionByRange(num_ranges, *order_by)
        if num_ranges
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn("_range", F.spark_partition_id()))
