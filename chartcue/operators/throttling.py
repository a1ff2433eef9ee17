"""Throttling: emit at most one event per key per cooldown period.

Each trigger depends on the previous one, so this cannot be expressed as a window function.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartcue.functions.times import shift_time, time_bucket
from chartcue.operators.filters import filter_not_null
from chartcue.operators.hot_keys import route_by_key_size, with_range_id
from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize


def throttle(
    events: DataFrame, key: str, time_col: str, cooldown: timedelta
) -> DataFrame:
    """Trigger on a key's first event, then on each next one at least `cooldown` after the last trigger.

    An ordinary key's timestamps are folded as a single array of bounded size. A hot key is never
    collected into one task; it uses a join-based plan that yields identical triggers. Rows with a
    null key or timestamp are ignored.

    Returns:
        The key, a 1-based `trigger_no`, `triggered_at`, and `covered_times`, the number of distinct
        timestamps from this trigger up to the next.
    """
    valid_events = (
        filter_not_null(events, key, time_col).select(key, time_col).toDF("key", "at")
    )
    triggers = route_by_key_size(
        materialize(valid_events),
        ["key"],
        ordinary=lambda df: _throttle_by_fold(df, cooldown),
        hot=lambda df: _throttle_by_pointer_doubling(
            materialize(df.distinct()), cooldown
        ),
    )
    return triggers.withColumnRenamed("key", key)


def _throttle_by_fold(events: DataFrame, cooldown: timedelta) -> DataFrame:
    timestamps = F.col("timeline")
    trigger_positions = F.col("places")

    def append_if_trigger(acc: Column, position: Column) -> Column:
        cooldown_elapsed = timestamps[position] >= shift_time(
            timestamps[F.element_at(acc, -1)], cooldown
        )
        return F.when(cooldown_elapsed, F.array_append(acc, position)).otherwise(acc)

    def build_trigger(position: Column, index: Column) -> Column:
        next_position = F.coalesce(
            F.get(trigger_positions, index + 1), F.size(timestamps)
        )
        return F.struct(
            (index + 1).alias("trigger_no"),
            timestamps[position].alias("triggered_at"),
            (next_position - position).cast("long").alias("covered_times"),
        )

    all_positions = F.sequence(F.lit(0), F.size(timestamps) - 1)
    return (
        events.groupBy("key")
        .agg(F.sort_array(F.collect_set("at")).alias("timeline"))
        .withColumn(
            "places", F.aggregate(all_positions, F.array(F.lit(0)), append_if_trigger)
        )
        .select("key", F.inline(F.transform(trigger_positions, build_trigger)))
    )


def _find_next_triggers(events: DataFrame, cooldown: timedelta) -> DataFrame:
    """Map each timestamp `at` to the timestamp `to` that would trigger next if `at` triggered."""
    candidates = events.select(
        "key", F.col("at").alias("point"), F.col("at").alias("candidate")
    )
    cooldown_ends = events.select(
        "key", shift_time("at", cooldown).alias("point"), "at"
    )
    partitioned = with_range_id(
        candidates.unionByName(cooldown_ends, allowMissingColumns=True),
        ["key", "point"],
    )

    desc_window = Window.partitionBy("key").orderBy(F.desc("_range"))
    later_ranges_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    later_candidates = (
        partitioned.groupBy("key", "_range")
        .agg(F.min("candidate").alias("first"))
        .select(
            "key",
            "_range",
            F.min("first").over(later_ranges_window).alias("beyond_range"),
        )
    )
    range_window = Window.partitionBy("key", "_range").orderBy(F.desc("point"))
    return (
        partitioned.withColumn("in_range", F.min("candidate").over(range_window))
        .join(later_candidates, ["key", "_range"])
        .select("key", "at", F.coalesce("in_range", "beyond_range").alias("to"))
        .dropna()
    )


def _throttle_by_pointer_doubling(events: DataFrame, cooldown: timedelta) -> DataFrame:
    """Throttle by pointer doubling: after n passes, pointers span 2^n triggers and the first 2^n are known."""
    pointers = materialize(_find_next_triggers(events, cooldown))
    triggers = events.groupBy("key").agg(F.min("at").alias("at"))
    while not pointers.isEmpty():
        new_triggers = triggers.join(pointers, ["key", "at"]).select(
            "key", F.col("to").alias("at")
        )
        triggers = materialize(triggers.unionByName(new_triggers))
        next_pointers = pointers.select(
            "key", F.col("at").alias("to"), F.col("to").alias("onward")
        )
        pointers = materialize(
            join_skew_aware(pointers, next_pointers, ["key", "to"]).select(
                "key", "at", F.col("onward").alias("to")
            )
        )

    # Triggers are at least `cooldown` apart, so a key has few, each covering at most two buckets.
    trigger_bucket = time_bucket("triggered_at", cooldown)
    bucketed_triggers = triggers.withColumnRenamed("at", "triggered_at").withColumn(
        "slot", F.explode(F.array(trigger_bucket, trigger_bucket + 1))
    )
    event_time = F.col("at")
    in_cooldown = (event_time >= F.col("triggered_at")) & (
        event_time < shift_time("triggered_at", cooldown)
    )
    bucketed_events = events.withColumn("slot", time_bucket(event_time, cooldown))
    key_window = Window.partitionBy("key").orderBy("triggered_at")
    return (
        join_skew_aware(
            bucketed_events, bucketed_triggers, ["key", "slot"], where=in_cooldown
        )
        .groupBy("key", "triggered_at")
        .agg(F.count("*").alias("covered_times"))
        .withColumn("trigger_no", F.row_number().over(key_window))
    )
