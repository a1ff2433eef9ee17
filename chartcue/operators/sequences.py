"""Operators over each key's time-ordered rows: next-row lookup, run collapsing and sessionization.

An ordinary key is sorted in one partition, with a single shuffle. A hot key is split across
partitions, which are processed separately and then merged using per-partition summaries.

Keys and timestamps must not be null.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcue.functions.codes import is_true
from chartcue.functions.times import shift_time, time_bucket
from chartcue.operators.hot_keys import route_by_key_size, task_count, with_range_id
from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize


def _deduplicate_by_range(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Deduplicate rows and split them into ranges of bounded size, one partition per `_range`."""
    num_partitions = task_count(df)
    return with_range_id(df.distinct(), order_by, num_partitions).repartitionById(
        num_partitions, "_range"
    )


def _deduplicate_by_group(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate a materialized table, partitioning it by `columns` into tasks of bounded size.

    Hot groups skip the repartition and rely on Spark's map-side deduplication before the shuffle.
    """

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return subset_df.distinct()

    return route_by_key_size(df, columns, deduplicate, deduplicate)


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Deduplicate rows and add a `next` struct with `columns` from the key's next row, or null.

    `order_by` must start with the timestamp and uniquely order each key's distinct rows.
    """
    next_row = F.lead(F.struct(*columns))
    key_window = Window.partitionBy(*keys).orderBy(*order_by)
    range_window = Window.partitionBy(*keys, "_range").orderBy(*order_by)

    def process_ordinary_keys(ordinary_df: DataFrame) -> DataFrame:
        return ordinary_df.distinct().withColumn("next", next_row.over(key_window))

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        partitioned = _deduplicate_by_range(hot_df, [*keys, *order_by]).withColumns(
            {
                "_next": next_row.over(range_window),
                "_opens_range": F.row_number().over(range_window) == 1,
            }
        )
        is_range_end = F.isnull("_next")
        interior_rows = partitioned.filter(~is_range_end).withColumn(
            "next", F.col("_next")
        )
        boundary_rows = (
            partitioned.filter(F.col("_opens_range") | is_range_end)
            .withColumn("next", next_row.over(key_window))
            .filter(is_range_end)
        )
        return interior_rows.unionByName(boundary_rows).drop(
            "_range", "_next", "_opens_range"
        )

    return route_by_key_size(df, keys, process_ordinary_keys, process_hot_keys)


def collapse_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each run of a key's consecutive distinct rows with equal `value_col` into one row.

    Nulls compare equal. `order_by` must start with the timestamp and uniquely order each key's
    distinct rows.

    Returns:
        The keys, a 1-based `run_no`, the value, `first_at`, `last_at`, `row_count`, and `next_at`,
        the start time of the next run.
    """

    def process_ordinary_keys(ordinary_df: DataFrame) -> DataFrame:
        return _aggregate_runs(ordinary_df.distinct(), keys, order_by, value_col)

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        partitioned = _deduplicate_by_range(hot_df, [*keys, *order_by])
        return _merge_runs_across_ranges(
            _aggregate_runs(partitioned, [*keys, "_range"], order_by, value_col),
            keys,
            value_col,
        )

    return route_by_key_size(df, keys, process_ordinary_keys, process_hot_keys)


def _aggregate_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    time_col = order_by[0]
    key_window = Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(*order_by)
    # Wrap the value in a struct to distinguish a null value from a missing previous row.
    same_as_previous = F.struct(value_col).eqNullSafe(
        F.lag(F.struct(value_col)).over(ordered_window)
    )
    return (
        df.withColumn("_opens", ~same_as_previous)
        .withColumn("run_no", F.count_if("_opens").over(ordered_window))
        .groupBy(*keys, "run_no", value_col)
        .agg(
            F.min(time_col).alias("first_at"),
            F.max(time_col).alias("last_at"),
            F.count("*").alias("row_count"),
        )
        .withColumn("next_at", F.lead("first_at").over(key_window.orderBy("run_no")))
    )


def _merge_runs_across_ranges(
    partial_runs: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Renumber per-`_range` runs across each key, merging runs split by a range boundary."""
    range_summaries = partial_runs.groupBy(*keys, "_range").agg(
        F.max("run_no").alias("pieces"),
        F.min("first_at").alias("first_at"),
        F.struct(F.min_by(value_col, "run_no").alias(value_col)).alias("opening"),
        F.struct(F.max_by(value_col, "run_no").alias(value_col)).alias("closing"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_range")
    continues_run = F.col("opening").eqNullSafe(F.lag("closing").over(key_window))
    offsets = range_summaries.withColumn(
        "new_runs", F.col("pieces") - continues_run.cast("int")
    ).select(
        *keys,
        "_range",
        (F.sum("new_runs").over(key_window) - F.col("pieces")).alias("_offset"),
        F.lead("first_at").over(key_window).alias("_next_range_at"),
    )
    return (
        partial_runs.join(offsets, [*keys, "_range"], "left")
        .groupBy(*keys, (F.col("_offset") + F.col("run_no")).alias("run_no"), value_col)
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("row_count").alias("row_count"),
            F.max_by(F.coalesce("next_at", "_next_range_at"), "_range").alias(
                "next_at"
            ),
        )
    )


def aggregate_sessions(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
    spread_by: str | None = None,
) -> DataFrame:
    """Aggregate each key's distinct rows into sessions of consecutive rows at most `gap` apart.

    Args:
        spread_by: The column used to partition a hot key's rows. Defaults to `time_col`.
            Its distinct values can be counted within those same partitions.

    Returns:
        The keys, `started_at`, `ended_at`, and the aggregates, which may be of any kind.
    """

    def summarize(sessionized: DataFrame) -> DataFrame:
        bounds = F.min(time_col).alias("started_at"), F.max(time_col).alias("ended_at")
        return (
            sessionized.groupBy(*keys, "session_no")
            .agg(*bounds, *aggregates)
            .drop("session_no")
        )

    def process_ordinary_keys(ordinary_df: DataFrame) -> DataFrame:
        return summarize(
            _label_sessions(ordinary_df.distinct(), keys, gap, time_col, time_col)
        )

    def process_hot_keys(hot_df: DataFrame) -> DataFrame:
        hot_df = materialize(hot_df)
        # Materialize the labels so Spark knows their size and can broadcast them, avoiding a shuffle.
        session_labels = materialize(
            _label_sessions(
                aggregate_slot_spans(hot_df, keys, time_col, gap), keys, gap
            )
        )
        deduplicated = _deduplicate_by_group(hot_df, [*keys, spread_by or time_col])
        bucketed = deduplicated.withColumn("slot", time_bucket(time_col, gap))
        return summarize(join_skew_aware(bucketed, session_labels, [*keys, "slot"]))

    return route_by_key_size(df, keys, process_ordinary_keys, process_hot_keys)


def aggregate_slot_spans(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    gap: timedelta,
    *aggregates: Column,
) -> DataFrame:
    """Aggregate rows into one span, `started_at` to `ended_at`, per key and time bucket (`slot`).

    Buckets are `gap` wide, so all rows in a bucket belong to the same session. A plain aggregation
    is therefore enough, and it benefits from partial aggregation before the shuffle.
    """
    return df.groupBy(*keys, time_bucket(time_col, gap).alias("slot")).agg(
        F.min(time_col).alias("started_at"),
        F.max(time_col).alias("ended_at"),
        *aggregates,
    )


def _label_sessions(
    spans: DataFrame,
    keys: Sequence[str],
    gap: timedelta,
    start_col: str = "started_at",
    end_col: str = "ended_at",
) -> DataFrame:
    """Assign a 1-based `session_no` per key, shared by spans overlapping or at most `gap` apart."""
    key_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = is_true(F.col(start_col) <= shift_time(max_previous_end, gap))
    return (
        spans.withColumn("_opens", ~continues_session)
        .withColumn("session_no", F.count_if("_opens").over(key_window))
        .drop("_opens")
    )


def merge_sessions(
    spans: DataFrame, keys: Sequence[str], gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Merge spans into sessions. Merging several inputs' sessions equals sessionizing their union."""
    return (
        _label_sessions(spans, keys, gap)
        .groupBy(*keys, "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *aggregates,
        )
        .drop("session_no")
    )
