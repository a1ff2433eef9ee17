"""Task count grows with the change log while task size stays bounded."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chartcue import analytics
from chartcue.functions.times import run_clock
from chartcue.operators import hot_keys
from chartcue.sources.schemas import SOURCE_SCHEMAS
from tests.support.compare import assert_matches_spec
from tests.support.hospital import NOON, Hospital
from tests.support.work import measured_work

TASK_ROWS = 1000


@pytest.fixture(params=[10_000, 40_000])
def log(request, spark, settings, tmp_path):
    """Write a synthetic change log with 100 changes per note and per user."""
    settings({hot_keys.TASK_ROWS_SETTING: TASK_ROWS})
    changes_df = spark.range(request.param).select(
        F.expr("id div 100").alias("note_id"),
        F.expr("id div 100").alias("user_id"),
        (run_clock(NOON) + F.lit(timedelta(hours=1)) * F.expr("id div 10")).alias(
            "history_at"
        ),
        (run_clock(NOON) + F.lit(timedelta(minutes=6)) * F.col("id")).alias(
            "created_at"
        ),
        F.expr("int(id div 7 % 3)").alias("status_code"),
    )
    source = Hospital().write(tmp_path, folders=["note_history"])
    changes_df = changes_df.to(SOURCE_SCHEMAS["note_history"])
    changes_df.write.mode("append").parquet(f"{source}/note_history.parquet")
    return source


def largest_task(spark, source, query):
    """Check the query against its spec and return the maximum rows fetched by any task."""
    with measured_work(spark) as metrics:
        assert assert_matches_spec(query(spark, source), source, query.__name__)
    return metrics.largest_task


def test_status_intervals_task_size_is_bounded(spark, log):
    assert largest_task(spark, log, analytics.status_intervals) <= 3 * TASK_ROWS


def test_work_sessions_task_size_is_bounded_with_hot_and_normal_keys(
    spark, settings, log
):
    settings({hot_keys.HOT_KEY_SETTING: 200})
    path = f"{log}/note_history.parquet"
    hot_key_df = (
        spark.read.parquet(path)
        .filter("note_id < 5")
        .withColumn("user_id", F.expr("-1L"))
    )
    hot_key_df.write.mode("append").parquet(path)
    assert largest_task(spark, log, analytics.user_work_sessions) <= 3 * TASK_ROWS


def test_status_transitions_task_size_is_bounded(spark, log):
    assert largest_task(spark, log, analytics.status_transitions) <= 3 * TASK_ROWS


def write_log(spark, folder, num_rows, **column_exprs):
    """Write a synthetic change log from SQL expressions on `id`; `second` is the time offset."""
    event_time = run_clock(NOON) + F.lit(timedelta(seconds=1)) * F.col("second")
    changes_df = (
        spark.range(0, num_rows, numPartitions=4)
        .withColumns({name: F.expr(expr) for name, expr in column_exprs.items()})
        .withColumns({"history_at": event_time, "created_at": event_time})
        .to(SOURCE_SCHEMAS["note_history"])
    )
    source = Hospital().write(folder, folders=["note_history"])
    changes_df.write.mode("append").parquet(f"{source}/note_history.parquet")
    return source


def test_status_transitions_task_size_is_bounded_with_many_notes(
    spark, settings, tmp_path
):
    settings({hot_keys.TASK_ROWS_SETTING: TASK_ROWS})
    source = write_log(spark, tmp_path, 20_000, note_id="id div 2", second="id")
    assert largest_task(spark, source, analytics.status_transitions) <= 3 * TASK_ROWS


@pytest.mark.parametrize("largest, expected", [(100, []), (101, [-1] * 101)])
def test_only_keys_above_threshold_are_hot(spark, settings, largest, expected):
    settings({hot_keys.HOT_KEY_SETTING: 100})
    df = spark.range(2000).select(F.expr(f"if(id < {largest}, -1, id)").alias("key"))
    routed_rows = hot_keys.route_by_key_size(
        df,
        ["key"],
        ordinary=lambda subset_df: subset_df.withColumn("hot", F.lit(False)),
        hot=lambda subset_df: subset_df.withColumn("hot", F.lit(True)),
    ).collect()
    assert (
        len(routed_rows) == 2000
        and [row.key for row in routed_rows if row.hot] == expected
    )


@pytest.mark.parametrize(
    "change", ["id", "least(id, 10000)"], ids=["all differ", "half copies"]
)
def test_work_sessions_splits_hot_key_across_bounded_tasks(
    spark, settings, tmp_path, change
):
    settings(
        {hot_keys.TASK_ROWS_SETTING: TASK_ROWS, hot_keys.HOT_KEY_SETTING: TASK_ROWS}
    )
    column_exprs = {"user_id": "1L", "note_id": f"{change} div 100", "second": change}
    source = write_log(spark, tmp_path, 20_000, **column_exprs)
    assert largest_task(spark, source, analytics.user_work_sessions) <= 3 * TASK_ROWS
