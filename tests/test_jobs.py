"""Tests for jobs that write results, covering idempotency and failure recovery."""

import csv
import re
from dataclasses import replace
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from chartcue import PINNED_RUN, jobs, plans
from chartcue.config import days_between
from chartcue.sources.coverage import Coverage, write_coverage
from chartcue.specs import load_sql_spec
from tests.support.compare import (
    assert_matches_spec,
    assert_same_rows,
    final_plan,
    sql_rows,
)
from tests.support.failures import SimulatedCrash, stopped_before_publishing
from tests.support.hospital import DAY_START, NOON, Hospital
from tests.support.work import written_plans

DAY = timedelta(days=1)
LAST_DAY = PINNED_RUN.report_date


def make_single_note_hospital(*change_times):
    hospital = Hospital.with_catalogs()
    author_id = hospital.provider("Attending")
    note = hospital.note(hospital.visit(), author_id, authored_at=min(change_times))
    for changed_at in change_times:
        hospital.change(note, author_id, changed_at)
    return hospital, note


def assert_reports_since(reports, source, first_day):
    expected_sql = f"SELECT * FROM ({load_sql_spec('report_backfill')}) WHERE report_date >= '{first_day}'"
    assert_same_rows(reports.read().collect(), sql_rows(source, expected_sql))


def test_daily_run_uses_local_time_and_cleans_up_cached_view(spark, tmp_path):
    noon = datetime.combine(date.today(), time(12))
    source = make_single_note_hospital(noon - 2 * DAY, noon - DAY, noon)[0].write(
        tmp_path
    )
    with jobs.daily_run(spark, source) as run:
        assert spark.catalog.isCached("note_activity")
        assert [row.signed_at.date() for row in run.activity.collect()] == [
            run.report_date
        ]
        assert [row.window_start.date() for row in run.report.collect()] == [
            run.report_date
        ]
    assert noon.date() - DAY <= run.report_date < date.today()
    assert (
        not spark.catalog.tableExists("note_activity")
        and not run.activity.storageLevel.useDisk
    )


def test_empty_rerun_overwrites_only_its_own_partition(spark, empty, tmp_path):
    source = make_single_note_hospital(NOON - DAY, NOON)[0].write(tmp_path / "source")
    destination = str(tmp_path / "out")
    jobs.export_extract(
        spark, source, destination, PINNED_RUN.for_report_date(LAST_DAY - DAY)
    )
    jobs.export_extract(spark, source, destination, PINNED_RUN)
    assert jobs.read_extract(spark, destination).count() == 4

    jobs.export_extract(spark, empty, destination, PINNED_RUN)
    remaining = (
        jobs.read_extract(spark, destination)
        .select("result_set", "report_date")
        .collect()
    )
    assert_same_rows(
        remaining, [("activity", LAST_DAY - DAY), ("report", LAST_DAY - DAY)]
    )


def test_repeated_export_has_no_duplicates_when_read_as_parquet(
    spark, small, scratch_files, tmp_path
):
    files_before = scratch_files()
    for _ in range(2):
        jobs.export_extract(spark, small, str(tmp_path), PINNED_RUN)
    exported_df = spark.read.parquet(f"{tmp_path}/report/report_date={LAST_DAY}").drop(
        "version"
    )
    assert_matches_spec(exported_df, small, "daily_notes_report")
    assert scratch_files() == files_before


def test_failed_job_cleans_up_scratch_tables(spark, scratch_files, tmp_path):
    source = make_single_note_hospital(NOON)[0].write(tmp_path / "source")
    files_before = scratch_files()
    with pytest.raises(SimulatedCrash), stopped_before_publishing():
        jobs.backfill_reports(spark, source, str(tmp_path / "out"), LAST_DAY, LAST_DAY)
    assert scratch_files() == files_before


class TestSourceOfOneDay:
    """Run jobs on a source covering only day two, after a full load and backfill of both days."""

    DAYS = (LAST_DAY - DAY, LAST_DAY)

    @pytest.fixture(scope="class")
    @classmethod
    def folders(cls, spark, tmp_path_factory):
        base_dir = tmp_path_factory.mktemp("one-day")
        hospital, note = make_single_note_hospital(NOON - DAY, NOON)
        hospital.change(note, None, None)
        full_source = hospital.write(base_dir / "whole")
        destination = str(base_dir / "out")
        jobs.backfill_reports(spark, full_source, destination, *cls.DAYS)
        jobs.load_history(spark, full_source, destination)
        hospital.tables["note_history"] = hospital.tables["note_history"][1:2]
        incremental_source = str(base_dir / "pulled")
        write_coverage(
            spark,
            incremental_source,
            Coverage(DAY_START, DAY_START + timedelta(seconds=86399)),
        )
        return hospital.write(incremental_source), destination

    def test_recovery_rejects_dates_outside_coverage(self, spark, folders):
        with pytest.raises(ValueError, match="not those of 2024-01-14"):
            jobs.recover_late_changes(spark, *folders, *self.DAYS)
        assert jobs.stored_reports(spark, folders[1]).read().count() == 2

    def test_dates_outside_coverage_are_not_published_as_empty(self, spark, folders):
        uncovered_day = LAST_DAY - 2 * DAY
        with pytest.raises(ValueError, match="not those of 2024-01-13"):
            jobs.backfill_reports(spark, *folders, uncovered_day, LAST_DAY)
        with pytest.raises(ValueError, match="not those of 2024-01-13"):
            jobs.export_extract(
                spark, *folders, PINNED_RUN.for_report_date(uncovered_day)
            )
        with pytest.raises(ValueError, match="holds only"):
            plans.report_for_window(spark, folders[0])
        assert jobs.stored_reports(spark, folders[1]).partitions == set(
            map(str, self.DAYS)
        )

    def test_load_preserves_other_partitions_and_quarantine(self, spark, folders):
        with written_plans() as captured_plans:
            jobs.load_history(spark, *folders)
        assert len(captured_plans) == 1 and "InMemoryTableScan" not in captured_plans[0]
        expected = [
            *((day, "loaded", 1, 1) for day in self.DAYS),
            (None, "no_time", 1, 1),
        ]
        assert_same_rows(
            jobs.history_load_totals(spark, folders[1]).collect(), expected
        )
        with pytest.raises(ValueError, match="not those of 2024-01-14"):
            jobs.load_history(spark, *folders, list(self.DAYS))

    def test_backfill_reads_history_from_landed_partitions(
        self, spark, settings, folders, tmp_path
    ):
        settings({"spark.sql.maxMetadataStringLength": "2000"})
        (incremental_source, landing_path), day = folders, self.DAYS[0]
        with written_plans() as captured_plans:
            jobs.backfill_reports(
                spark, incremental_source, str(tmp_path), day, day, landed=landing_path
            )
        assert set(re.findall(r"history_date=([\d-]+)", "".join(captured_plans))) == {
            str(day)
        }
        assert jobs.stored_reports(spark, str(tmp_path)).read().count() == 1


def test_export_extract_rejects_custom_window(spark, empty, tmp_path):
    with pytest.raises(ValueError, match="window"):
        jobs.export_extract(
            spark, empty, str(tmp_path), replace(PINNED_RUN, window=(NOON, NOON))
        )


def test_output_files_preserve_report_sort_order(spark, settings, tangled, tmp_path):
    expected_ids = [
        row.note_id for row in plans.daily_notes_report(spark, tangled).collect()
    ]
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    jobs.export_extract(spark, tangled, f"{tmp_path}/daily", PINNED_RUN)
    jobs.backfill_reports(
        spark, tangled, f"{tmp_path}/backfill", LAST_DAY - DAY, LAST_DAY
    )
    jobs.hand_off_report(spark, tangled, f"{tmp_path}/text", PINNED_RUN)

    def read_note_ids(path: Path):
        if path.suffix == ".parquet":
            return pq.ParquetFile(path).read()["note_id"].to_pylist()
        with path.open(newline="", encoding="utf-8") as csv_file:
            return [int(record["note_id"]) for record in csv.DictReader(csv_file)]

    partition_glob = f"report/report_date={LAST_DAY}/*/*.parquet"
    for pattern in (
        f"daily/{partition_glob}",
        f"backfill/{partition_glob}",
        "text/*.csv",
    ):
        files = sorted(tmp_path.glob(pattern))
        assert len(files) > 1
        assert [
            note_id for path in files for note_id in read_note_ids(path)
        ] == expected_ids


def test_interrupted_backfill_reprocesses_only_incomplete_days(
    spark, tangled, tmp_path
):
    first_day = LAST_DAY - 11 * DAY

    def run_backfill():
        return jobs.backfill_reports(
            spark, tangled, str(tmp_path), first_day, LAST_DAY, days_per_pass=7
        )

    # Crash after the second batch publishes its activity but before it publishes its reports.
    with pytest.raises(SimulatedCrash), stopped_before_publishing(after=3):
        run_backfill()
    assert run_backfill() == days_between(first_day + 7 * DAY, LAST_DAY)
    assert run_backfill() == []

    reports = jobs.stored_reports(spark, str(tmp_path))
    assert str(first_day) in reports.partitions and reports.read([first_day]).isEmpty()
    assert_reports_since(reports, tangled, first_day)
    last_two_days_df = jobs.read_extract(spark, str(tmp_path)).filter(
        f"report_date >= '{LAST_DAY - DAY}'"
    )
    assert_matches_spec(last_two_days_df, tangled, "daily_extract_export")


def test_recovery_is_idempotent_and_overwrites_only_corrected_partitions(
    spark, tmp_path
):
    hospital, note = make_single_note_hospital(NOON - DAY, NOON)
    destination = str(tmp_path / "out")
    days = (LAST_DAY - DAY, LAST_DAY)
    jobs.backfill_reports(
        spark, hospital.write(tmp_path / "before"), destination, *days
    )
    hospital.change(note, None, NOON - DAY, created_at=NOON + 5 * DAY, status_code=5)
    source = hospital.write(tmp_path / "after")

    def list_partition_files():
        return [
            jobs.stored_reports(spark, destination).read([day]).inputFiles()
            for day in days
        ]

    def run_recovery():
        corrections_df = jobs.recover_late_changes(
            spark, source, destination, days[0] - DAY, days[1]
        )
        return corrections_df.select(
            "report_date", "correction", "status_label"
        ).collect()

    original_files = list_partition_files()
    with pytest.raises(SimulatedCrash), stopped_before_publishing(after=1):
        run_recovery()
    assert_same_rows(
        run_recovery(),
        [(days[0], "added", "Incomplete"), (days[0], "removed", "Final")],
    )
    corrected_files = list_partition_files()
    assert (
        corrected_files[0] != original_files[0]
        and corrected_files[1] == original_files[1]
    )

    assert run_recovery() == [] and list_partition_files() == corrected_files
    assert jobs.stored_corrections(spark, destination).read().count() == 2
    reports_df = (
        jobs.stored_reports(spark, destination)
        .read()
        .select("report_date", "status_label")
    )
    assert_same_rows(
        reports_df.collect(), [(days[0], "Incomplete"), (days[1], "Final")]
    )
    activity_df = (
        jobs.stored_activity(spark, destination).read().select(*reports_df.columns)
    )
    assert_same_rows(activity_df.collect(), [(days[0], "Final"), *reports_df.collect()])


def test_upsert_handles_out_of_order_and_interrupted_merges(spark, tangled, tmp_path):
    destination = str(tmp_path)
    days = days_between(LAST_DAY - 3 * DAY, LAST_DAY)
    jobs.backfill_reports(spark, tangled, destination, days[0], days[-1])

    def merge_day(index):
        report_df = jobs.stored_reports(spark, destination).read([days[index]])
        jobs.merge_report(jobs.coder_table(spark, destination), report_df, days[index])

    merge_day(2)
    with pytest.raises(SimulatedCrash), stopped_before_publishing():
        merge_day(3)
    for index in (0, 3, 1, 3):
        merge_day(index)
    assert_matches_spec(
        jobs.coder_table(spark, destination).read(), tangled, "report_table_upsert"
    )


def test_load_history_is_idempotent(spark, tangled, tmp_path):
    destination = str(tmp_path)
    for days in (None, None, [LAST_DAY, LAST_DAY - 2 * DAY]):
        jobs.load_history(spark, tangled, destination, days)
    assert_matches_spec(
        jobs.history_load_totals(spark, destination), tangled, "history_daily_load"
    )

    history_table = jobs.history_table(spark, destination)
    quarantined_df = jobs.history_quarantine(spark, destination).read().drop("outcome")
    combined_df = history_table.read().unionByName(quarantined_df).drop("history_date")
    assert_same_rows(
        combined_df.collect(), sql_rows(tangled, "SELECT * FROM note_history")
    )

    partition_df = history_table.read([LAST_DAY])
    assert all(f"history_date={LAST_DAY}" in path for path in partition_df.inputFiles())
    with jobs.daily_run(spark, tangled, PINNED_RUN, history=partition_df) as run:
        assert_matches_spec(run.report, tangled, "daily_notes_report")


def test_quarantined_row_is_loaded_after_parent_note_arrives(spark, tmp_path):
    hospital, _ = make_single_note_hospital(NOON)
    complete_source = hospital.write(tmp_path / "complete")
    destination = str(tmp_path / "out")
    hospital.tables["notes"].clear()
    jobs.load_history(
        spark, hospital.write(tmp_path / "early"), destination, [LAST_DAY]
    )
    jobs.load_history(spark, complete_source, destination, [LAST_DAY])
    totals_df = jobs.history_load_totals(spark, destination)
    assert_same_rows(totals_df.collect(), [(LAST_DAY, "loaded", 1, 1)])


def test_report_stages_are_queryable_and_unpersisted_on_failure(spark, tangled):
    with pytest.raises(SimulatedCrash), jobs.report_stages(
        spark, tangled, PINNED_RUN
    ) as stages:
        assert len(stages) == 5 and all(map(spark.catalog.isCached, stages))
        assert_matches_spec(
            spark.table("latest_note_status"), tangled, "latest_note_status"
        )
        for downstream_view in (
            "note_activity",
            "latest_note_status",
            "daily_notes_report",
        ):
            assert (
                final_plan(spark.table(downstream_view)).count("InMemoryTableScan") > 2
            )
        raise SimulatedCrash
    assert not any(map(spark.catalog.tableExists, stages))
    assert not any(stage.storageLevel.useDisk for stage in stages.values())
