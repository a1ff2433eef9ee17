"""Test operators that partition a key's timeline against brute force on boundary-heavy data."""

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartcue.functions.times import run_clock
from chartcue.operators import sequences, spans
from chartcue.operators.hot_keys import HOT_KEY_SETTING
from chartcue.operators.percentiles import exact_percentiles
from chartcue.operators.throttling import throttle
from tests.support.compare import assert_same_rows
from tests.support.hospital import MICROSECOND

START = datetime(2023, 3, 11)
WIDTH = timedelta(minutes=30)


@pytest.fixture(scope="module", params=[1, 2])
def timelines(request):
    """Generate sorted (timestamp, sequence number, value) rows, with 1 to 400 rows per key."""
    rng = random.Random(request.param)

    def random_ts():
        return (
            START
            + timedelta(minutes=10) * rng.randrange(250)
            + MICROSECOND * rng.choice([0, 0, 1, -1])
        )

    return {
        key: sorted(
            (random_ts(), n, rng.choice([1, 1, 1, 2, 3, None])) for n in range(size)
        )
        for key, size in enumerate([400, 120, 20, 2, 1])
    }


@pytest.fixture(scope="module")
def events(spark, timelines):
    rows = [(key, *row) for key, timeline in timelines.items() for row in timeline]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, "k int, t timestamp_ntz, n int, v int")


@pytest.fixture(
    params=[1000, 50, 0], ids=["no hot keys", "some hot keys", "all keys hot"]
)
def any_route(request, settings):
    # AQE would coalesce so few rows into one range partition, leaving boundary handling untested.
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    settings({HOT_KEY_SETTING: request.param, coalesce_setting: "false"})


@pytest.fixture(params=[1000, 3], ids=["no hot slots", "most slots hot"])
def any_slot_route(request, settings):
    coalesce_setting = "spark.sql.adaptive.coalescePartitions.enabled"
    settings({HOT_KEY_SETTING: request.param, coalesce_setting: "false"})


def test_with_next(events, timelines, any_route):
    actual = sequences.with_next(events.union(events), ["k"], ["t", "n"], ["n"])
    expected = []
    for key, rows in timelines.items():
        seq_nums = [n for _, n, _ in rows]
        expected += [(key, *pair) for pair in zip(seq_nums, [*seq_nums[1:], None])]
    assert_same_rows(actual.select("k", "n", "next.n").collect(), expected)


def test_collapse_runs(events, timelines, any_route):
    expected = []
    for key, rows in timelines.items():
        runs = [
            (v, [t for t, _, _ in run]) for v, run in groupby(rows, lambda row: row[2])
        ]
        for run_number, (value, times) in enumerate(runs, 1):
            next_at = runs[run_number][1][0] if run_number < len(runs) else None
            expected.append(
                (key, run_number, value, times[0], times[-1], len(times), next_at)
            )
    actual = sequences.collapse_runs(events.union(events), ["k"], ["t", "n"], "v")
    assert_same_rows(actual.collect(), expected)


def test_collapse_long_runs_with_identical_timestamps(spark, any_route):
    burst = spark.range(900).select(
        F.lit(1).alias("k"),
        run_clock(START).alias("t"),
        "id",
        (F.col("id") < 700).alias("v"),
    )
    assert_same_rows(
        sequences.collapse_runs(burst, ["k"], ["t", "id"], "v").collect(),
        [
            (1, 1, True, START, START, 700, START),
            (1, 2, False, START, START, 200, None),
        ],
    )


def test_direct_and_incremental_sessionization_match(events, timelines, any_route):
    expected = []
    for key, rows in timelines.items():
        sessions = []
        for ts, _, _ in rows:
            if not sessions or ts - sessions[-1][-1] > WIDTH:
                sessions.append([])
            sessions[-1].append(ts)
        expected += [
            (key, session[0], session[-1], len(session)) for session in sessions
        ]

    def merge(partial_df):
        return sequences.merge_sessions(
            partial_df, ["k"], WIDTH, F.sum("size").alias("size")
        )

    def sessionize(df):
        return merge(
            sequences.aggregate_slot_spans(
                df, ["k"], "t", WIDTH, F.count("*").alias("size")
            )
        )

    partials = [
        sessionize(events.filter(F.col("n") % 2 == parity)) for parity in (0, 1)
    ]
    direct = sequences.aggregate_sessions(
        events.union(events), ["k"], "t", WIDTH, F.count("*")
    )
    assert_same_rows(direct.collect(), expected)
    assert_same_rows(sessionize(events).collect(), expected)
    assert_same_rows(merge(partials[0].union(partials[1])).collect(), expected)


@pytest.mark.parametrize("include_start", [True, False])
def test_count_in_span(events, timelines, include_start, any_slot_route):
    actual = spans.count_in_span(
        events.select("k", "t"),
        events,
        ["k"],
        "t",
        end=F.col("t"),
        width=WIDTH,
        name="count",
        include_start=include_start,
    )
    lookback = WIDTH if include_start else WIDTH - MICROSECOND
    expected = [
        (key, end, sum(end - lookback <= t <= end for t, _, _ in rows))
        for key, rows in timelines.items()
        for end, _, _ in rows
    ]
    assert_same_rows(actual.collect(), expected)


def test_min_in_span(events, timelines, any_slot_route):
    probes = events.select("k", "t")
    sparse_events = events.filter("v = 2")
    actual = spans.min_in_span(
        probes, sparse_events, ["k"], "t", "n", end=F.col("t"), width=WIDTH
    )
    expected = [
        (
            key,
            end,
            min(
                (n for t, n, v in rows if v == 2 and end - WIDTH <= t <= end),
                default=None,
            ),
        )
        for key, rows in timelines.items()
        for end, _, _ in rows
    ]
    assert_same_rows(actual.collect(), expected)


def test_count_cooccurrences(events, timelines, any_route):
    counts, first_times = Counter(), {}
    for key, rows in timelines.items():
        distinct = sorted({(t, v) for t, _, v in rows if v is not None})
        for (earlier_ts, a), (later_ts, b) in combinations(distinct, 2):
            if a != b and later_ts - earlier_ts <= WIDTH:
                pair = (key, min(a, b), max(a, b))
                counts[pair] += 1
                first_times.setdefault(pair, earlier_ts)
    actual = spans.count_cooccurrences(events.dropna(), ["k"], "v", "t", WIDTH)
    assert_same_rows(
        actual.collect(), [(*pair, counts[pair], first_times[pair]) for pair in counts]
    )


def test_counts_ten_billion_cooccurrences_without_materializing_pairs(spark):
    dense_events = spark.range(200_000).select(
        F.lit(1).alias("k"),
        (F.col("id") % 2).alias("actor"),
        (run_clock(START) + F.lit(MICROSECOND) * F.col("id")).alias("t"),
    )
    actual = spans.count_cooccurrences(dense_events, ["k"], "actor", "t", WIDTH)
    assert_same_rows(actual.collect(), [(1, 0, 1, 100_000**2, START)])


def test_throttling(events, timelines, any_route):
    cooldown = timedelta(hours=3)
    expected = []
    for key, rows in timelines.items():
        windows = []
        for ts in sorted({t for t, _, _ in rows}):
            if not windows or ts >= windows[-1][0] + cooldown:
                windows.append([])
            windows[-1].append(ts)
        expected += [
            (key, n, window[0], len(window)) for n, window in enumerate(windows, 1)
        ]
    assert_same_rows(throttle(events, "k", "t", cooldown).collect(), expected)


def test_exact_percentiles(spark):
    rng = random.Random(3)
    groups = {
        "wide": [rng.lognormvariate(5, 4) for _ in range(1000)],
        "narrow": [1000 + rng.random() for _ in range(500)],
        "mostly zero": [0.0] * 89 + [float(n) for n in range(11)],
        "signed": [
            rng.uniform(-0.01, 0.01) * 10 ** rng.randrange(4) for _ in range(200)
        ],
        "two": [1.0, 1e12],
        "one": [7.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    quantiles = {"least": 0.0, "low": 0.1, "median": 0.5, "high": 0.9, "greatest": 1.0}
    df = spark.createDataFrame([*rows, ("only null", None)], "g string, v double")
    expected = [
        (name, *np.quantile(values, list(quantiles.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(exact_percentiles(df, ["g"], "v", quantiles).collect(), expected)
