"""Sliding-window aggregates over time spans, computed without a pairwise range join.

Keys and timestamps must not be null.
"""

from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from chartcue.functions.times import shift_time, time_bucket
from chartcue.operators.hot_keys import route_by_key_size, with_range_id
from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize

_MICROSECOND = timedelta(microseconds=1)


def _aggregate_in_span(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    end: Column,
    width: timedelta,
    include_start: Column,
    agg_fn: Callable[[str], Column],
) -> DataFrame:
    """Aggregate the events' `_value` over each probe's span, in two parts: `_head` and `_tail`.

    With time buckets as wide as the span, a span covers the head of the bucket it ends in plus the
    tail of the previous bucket. Each event is therefore emitted to its own bucket and, shifted by
    `width`, to the next. One forward and one backward running aggregate per key and bucket then
    cover all probes. A hot bucket, such as a burst from an interface, is range-partitioned.
    """
    bucket_entries = F.array(
        F.struct(F.col("_time").alias("_at"), F.lit(True).alias("_in_head")),
        F.struct(
            shift_time("_time", width).alias("_at"), F.lit(False).alias("_in_head")
        ),
    )
    event_rows = events.select(*keys, "_value", F.inline(bucket_entries)).select(
        *keys,
        "_at",
        F.col("_at").alias("_from"),
        F.when(F.col("_in_head"), F.col("_value")).alias("_head"),
        F.when(~F.col("_in_head"), F.col("_value")).alias("_tail"),
    )
    probe_rows = probes.withColumns(
        {
            "_at": end,
            "_from": F.when(include_start, end).otherwise(
                shift_time(end, _MICROSECOND)
            ),
            "_is_probe": F.lit(True),
        }
    )
    combined = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    partition_keys = [*keys, "_slot"]

    def aggregate_buckets(df: DataFrame, *extra_keys: str) -> DataFrame:
        bucket_window = Window.partitionBy(*partition_keys, *extra_keys)
        running_aggregates = {
            "_head": agg_fn("_head").over(
                bucket_window.orderBy(F.asc_nulls_first("_at"))
            ),
            "_tail": agg_fn("_tail").over(
                bucket_window.orderBy(F.desc_nulls_first("_from"))
            ),
        }
        return df.withColumns(running_aggregates).filter("_is_probe").drop(*extra_keys)

    def aggregate_hot_buckets(df: DataFrame) -> DataFrame:
        """Seed each range with a row that aggregates the other ranges and sorts first both ways."""
        partitioned = with_range_id(df, [*partition_keys, "_at"])
        range_totals = partitioned.groupBy(*partition_keys, "_range").agg(
            agg_fn("_head").alias("_head"), agg_fn("_tail").alias("_tail")
        )
        bucket_window = Window.partitionBy(*partition_keys).orderBy("_range")
        cross_range_aggregates = {
            "_head": agg_fn("_head").over(
                bucket_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "_tail": agg_fn("_tail").over(
                bucket_window.rowsBetween(1, Window.unboundedFollowing)
            ),
        }
        seed_rows = range_totals.withColumns(cross_range_aggregates)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        seeded = partitioned.unionByName(seed_rows, allowMissingColumns=True)
        return aggregate_buckets(
            seeded.repartitionById(num_partitions, "_range"), "_range"
        )

    combined = materialize(combined.withColumn("_slot", time_bucket("_at", width)))
    return route_by_key_size(
        combined, partition_keys, aggregate_buckets, aggregate_hot_buckets
    )


def count_in_span(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    *,
    end: Column,
    width: timedelta,
    name: str,
    include_start: Column | bool = True,
) -> DataFrame:
    """For each probe, count its key's events from `end - width` through `end`."""
    counts_by_time = events.groupBy(*keys, F.col(time_col).alias("_time")).agg(
        F.count("*").alias("_value")
    )
    partial_counts = _aggregate_in_span(
        probes, counts_by_time, keys, end, width, F.lit(include_start), F.sum
    )
    total = F.zeroifnull("_head") + F.zeroifnull("_tail")
    return partial_counts.select(*probes.columns, total.alias(name))


def min_in_span(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    *,
    end: Column,
    width: timedelta,
) -> DataFrame:
    """For each probe, find its key's minimum event `value_col` from `end - width` through `end`."""
    mins_by_time = events.groupBy(*keys, F.col(time_col).alias("_time")).agg(
        F.min(value_col).alias("_value")
    )
    partial_mins = _aggregate_in_span(
        probes, mins_by_time, keys, end, width, F.lit(True), F.min
    )
    return partial_mins.select(
        *probes.columns, F.least("_head", "_tail").alias(value_col)
    )


def _drop_isolated_events(
    events: DataFrame, keys: Sequence[str], max_gap: timedelta
) -> DataFrame:
    """Drop events with no other actor's event within `max_gap`, which is nearly all of them."""
    asc_window = Window.partitionBy(*keys).orderBy("at", "actor")
    desc_window = Window.partitionBy(*keys).orderBy(F.desc("at"), F.desc("actor"))

    def get_other_actor_time(window: WindowSpec) -> Column:
        """Return the previous row's time on an actor change. Filled forward, it is the nearest other actor's."""
        return F.when(
            F.lag("actor").over(window) != F.col("actor"), F.lag("at").over(window)
        )

    has_match_before = F.max("_before").over(asc_window) >= shift_time("at", -max_gap)
    has_match_after = F.min("_after").over(desc_window) <= shift_time("at", max_gap)
    return (
        events.withColumn("_before", get_other_actor_time(asc_window))
        .withColumn("_met", has_match_before)
        .withColumn("_after", get_other_actor_time(desc_window))
        .withColumn("_met", F.col("_met") | has_match_after)
        .filter("_met")
        .select(*events.columns)
    )


def count_cooccurrences(
    events: DataFrame,
    keys: Sequence[str],
    actor_col: str,
    time_col: str,
    max_gap: timedelta,
) -> DataFrame:
    """Count event pairs at most `max_gap` apart, per key and pair of distinct actors.

    The event pairs are never enumerated. Each event is joined to per-bucket actor summaries to find
    other actors active shortly after it, whose events are then counted with `count_in_span`. Two
    actors with a million events each therefore produce millions of rows rather than a trillion.

    Returns:
        The keys, `actor_a` and `actor_b` (with `actor_a < actor_b`), `pair_count`, and `first_at`,
        the earliest timestamp in any of their pairs. Duplicate events count once.
    """
    events = materialize(
        route_by_key_size(
            events.select(
                *keys, F.col(actor_col).alias("actor"), F.col(time_col).alias("at")
            ),
            keys,
            ordinary=lambda df: _drop_isolated_events(df, keys, max_gap).distinct(),
            hot=lambda df: df.distinct(),
        )
    )
    actor_spans = events.groupBy(
        *keys, F.col("actor").alias("other"), time_bucket("at", max_gap).alias("slot")
    ).agg(F.min("at").alias("arrives"), F.max("at").alias("leaves"))

    event_bucket = time_bucket("at", max_gap)
    span_end = shift_time("at", max_gap)
    overlaps_other_actor = (
        (F.col("other") != F.col("actor"))
        & (F.col("leaves") >= F.col("at"))
        & (F.col("arrives") <= span_end)
    )
    bucketed_events = events.withColumn(
        "slot", F.explode(F.array(event_bucket, event_bucket + 1))
    )
    probes = (
        join_skew_aware(
            bucketed_events, actor_spans, [*keys, "slot"], where=overlaps_other_actor
        )
        .select(*keys, "actor", "other", "at")
        .distinct()
    )
    pair_counts = count_in_span(
        probes,
        events.withColumnRenamed("actor", "other"),
        [*keys, "other"],
        "at",
        end=span_end,
        width=max_gap,
        name="pairs",
        # Simultaneous events match both ways, so count them only for the actor that sorts first.
        include_start=F.col("actor") < F.col("other"),
    )
    return (
        pair_counts.filter(F.col("pairs") > 0)
        .groupBy(
            *keys,
            F.least("actor", "other").alias("actor_a"),
            F.greatest("actor", "other").alias("actor_b"),
        )
        .agg(F.sum("pairs").alias("pair_count"), F.min("at").alias("first_at"))
    )
