"""Track and validate a source's change log coverage. An extract covers only its run's window."""

import json
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, datetime, time

from pyspark.sql import SparkSession

from chartcue.config import days_between
from chartcue.sources.files import Folder
from chartcue.sources.tables import CATALOG_PREFIX

_COVERAGE_FILE = "_coverage.json"


@dataclass(frozen=True)
class Coverage:
    """The inclusive time range for which a source contains all changes."""

    start: datetime
    end: datetime

    def includes(self, day: date) -> bool:
        """Whether the entire daily report window for `day` is covered."""
        day_start = datetime.combine(day, time.min)
        day_end = datetime.combine(day, time(23, 59, 59))
        return self.start <= day_start and day_end <= self.end

    @property
    def days(self) -> list[date]:
        """The days that are fully covered."""
        return list(
            filter(self.includes, days_between(self.start.date(), self.end.date()))
        )


def write_coverage(spark: SparkSession, source: str, coverage: Coverage) -> None:
    """Write coverage metadata to a new source directory, marking its change log as partial."""
    bounds = {"start": coverage.start.isoformat(), "end": coverage.end.isoformat()}
    folder = Folder(spark, source)
    if folder.find("*.parquet"):
        raise FileExistsError(f"{source} already holds source tables")
    folder.create_text(_COVERAGE_FILE, json.dumps(bounds))


def read_coverage(spark: SparkSession, source: str) -> Coverage | None:
    """Read a source's coverage metadata, or return None if it has the full change log."""
    if str(source).startswith(CATALOG_PREFIX):
        return None
    folder = Folder(spark, str(source))
    if not folder.find(_COVERAGE_FILE):
        return None
    bounds = json.loads(folder.read_text(_COVERAGE_FILE))
    return Coverage(
        datetime.fromisoformat(bounds["start"]), datetime.fromisoformat(bounds["end"])
    )


def require_days(spark: SparkSession, source: str, days: Iterable[date]) -> None:
    """Raise ValueError unless the source covers all of `days`."""
    coverage = read_coverage(spark, source)
    if missing_days := [day for day in days if coverage and not coverage.includes(day)]:
        raise ValueError(
            f"{source} holds only the changes from {coverage.start} to {coverage.end}, "
            f"and not those of {missing_days[0]}"
        )


def require_window(
    spark: SparkSession, source: str, start: datetime, end: datetime
) -> None:
    """Raise ValueError unless the source covers `start` through `end`."""
    coverage = read_coverage(spark, source)
    if coverage and not coverage.start <= start <= end <= coverage.end:
        raise ValueError(
            f"{source} holds only the changes from {coverage.start} to {coverage.end}, "
            f"and not all from {start} to {end}"
        )
