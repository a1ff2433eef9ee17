"""Tests for column expression helpers and report configuration."""

from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from chartcue import PINNED_RUN, ReportConfig
from chartcue.config import days_between
from chartcue.functions import codes, text, times

# Falls in the session time zone's DST gap, when clocks jump from 02:00 to 03:00.
DST_GAP_TIME = datetime(2023, 3, 12, 2, 30, 0, 1)


@pytest.fixture
def evaluate(spark):
    return lambda *columns: list(spark.range(1).select(*columns).first())


def test_normalize_text_ignores_only_case_and_trailing_spaces(evaluate):
    normalized = [
        text.normalize_text(F.lit(value)) for value in ("ÉA  ", " a", "a\t", "  ")
    ]
    assert evaluate(*normalized, text.normalize_text_or_null(F.lit("  "))) == [
        "éa",
        " a",
        "a\t",
        "",
        None,
    ]


def test_prefix_pattern_escapes_like_wildcards(evaluate):
    pattern = text.prefix_pattern("a_%\\")
    assert evaluate(F.lit("A_%\\z").ilike(pattern), F.lit("abc\\z").ilike(pattern)) == [
        True,
        False,
    ]


def test_codes_and_flags_handle_null(evaluate):
    null = F.lit(None).cast("int")
    assert evaluate(
        codes.decode_code(F.lit(1), {1: "one"}, "other"),
        codes.decode_code(F.lit(2), {}, "other"),
        codes.decode_code(null, {1: "one"}, "other"),
        codes.replace_sentinel(F.lit(99), 99, F.lit(0)),
        codes.replace_sentinel(null, 99, F.lit(0)),
        codes.yes_no_flag(null == 1),
        codes.is_true(null == 1),
    ) == ["one", "other", "other", 0, None, "No", False]


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kathmandu", "UTC"])
def test_time_arithmetic_ignores_session_time_zone(evaluate, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    gap_time = times.run_clock(DST_GAP_TIME)
    previous_evening = times.run_clock(datetime(2023, 3, 11, 23))
    assert evaluate(
        times.shift_time(gap_time, timedelta(days=1)),
        times.hour_floor(gap_time),
        times.day_floor(gap_time),
        times.month_of(gap_time),
        times.day_diff(previous_evening, gap_time),
        times.seconds_between(previous_evening, gap_time),
        times.non_negative_seconds_between(gap_time, previous_evening),
        *times.previous_day_window(gap_time),
    ) == [
        DST_GAP_TIME + timedelta(days=1),
        datetime(2023, 3, 12, 2),
        datetime(2023, 3, 12),
        date(2023, 3, 1),
        1,
        Decimal("12600.000001"),
        0,
        datetime(2023, 3, 11),
        datetime(2023, 3, 11, 23, 59, 59),
    ]


@pytest.mark.parametrize("year", [1900, 1970, 9999])
def test_time_buckets_have_fixed_width_before_and_after_epoch(evaluate, year):
    start = datetime(year, 1, 1)
    width = timedelta(minutes=5)
    epsilon = timedelta(microseconds=1)
    timestamps = [start - epsilon, start, start + width - epsilon, start + width]
    buckets = evaluate(
        *(times.time_bucket(times.run_clock(ts), width) for ts in timestamps)
    )
    assert [bucket - buckets[1] for bucket in buckets] == [-1, 0, 0, 1]


def test_run_time_defaults_to_current_local_time():
    before = datetime.now()
    assert before <= ReportConfig().run_time <= datetime.now()


def test_past_report_dates_use_scheduled_run_time():
    afternoon_config = ReportConfig(run_time=datetime(2024, 5, 1, 15, 37))
    assert afternoon_config.for_report_date(date(2024, 2, 28)).run_time == datetime(
        2024, 2, 29, 6
    )


def test_from_rules_converts_json_types():
    config = ReportConfig.from_rules(
        {"entry_types": [1], "archive_remap": {"98": 1}, "scheduled_at": "05:30"}
    )
    assert (config.entry_types, config.archive_remap) == ((1,), {98: 1})
    assert config.scheduled_at == time(5, 30)


@pytest.mark.parametrize(
    "mistake",
    [
        lambda: ReportConfig(run_time=datetime.now(UTC)),
        lambda: replace(
            PINNED_RUN, window=(datetime(2024, 1, 2), datetime(2024, 1, 1))
        ),
        lambda: ReportConfig.from_rules({"lookback": 3}),
        lambda: ReportConfig.from_rules({"occupations": "Resident"}),
        lambda: days_between(date(2024, 1, 2), date(2024, 1, 1)),
    ],
)
def test_invalid_config_raises_value_error(mistake):
    with pytest.raises(ValueError):
        mistake()
