"""The run time and report window, as column expressions shared by every stage of a plan."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartcue.config import ReportConfig
from chartcue.functions.times import (
    day_floor,
    day_window,
    previous_day_window,
    run_clock,
    shift_time,
)


@dataclass(frozen=True)
class RunClock:
    """The run time and report window that each row is evaluated against.

    For a single run the columns are literals. When several daily runs share a plan, they are
    derived from each row's `report_date`.

    Attributes:
        first_run_time: The earliest run time, always a literal. Rows too old for the first run
            are too old for every run, so it is safe to use in scan filters.
        keys: The columns that identify a run.
    """

    run_time: Column
    window_start: Column
    window_end: Column
    first_run_time: Column
    keys: tuple[str, ...] = ()

    @property
    def varies(self) -> bool:
        """Whether a row's run time can be later than `first_run_time`."""
        return self.run_time is not self.first_run_time

    @property
    def shares_run_time(self) -> bool:
        """Whether multiple windows share one run time, so note attributes match across them."""
        return bool(self.keys) and not self.varies

    def stamp_window(self, df: DataFrame) -> DataFrame:
        """Add the `window_start` and `window_end` columns."""
        return df.withColumns(
            {"window_start": self.window_start, "window_end": self.window_end}
        )


def build_single_run_clock(config: ReportConfig) -> RunClock:
    """Build the clock for the single run defined by `config`."""
    run_time = run_clock(config.run_time)
    start, end = (
        map(run_clock, config.window)
        if config.window
        else previous_day_window(run_time)
    )
    return RunClock(run_time, start, end, first_run_time=run_time)


def scheduled_run_time(report_date: Column | str, config: ReportConfig) -> Column:
    """Return the start time of the scheduled run for `report_date`."""
    offset = config.for_report_date(date.min).run_time - datetime.min
    return shift_time(day_floor(report_date), offset)


def build_daily_run_clock(days: Sequence[date], config: ReportConfig) -> RunClock:
    """Build a clock covering the scheduled runs for `days`. Rows must have a `report_date`."""
    report_date = F.col("report_date")
    return RunClock(
        scheduled_run_time(report_date, config),
        *day_window(report_date),
        first_run_time=run_clock(config.for_report_date(min(days)).run_time),
        keys=("report_date",),
    )
