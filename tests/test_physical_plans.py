"""Test the physical plan properties that the report needs to scale on a large cluster."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from chartcue import analytics, plans
from chartcue.functions.times import run_clock
from chartcue.jobs import rehearsals
from chartcue.sources.schemas import SOURCE_SCHEMAS
from tests.support.compare import assert_matches_spec, final_plan
from tests.support.hospital import (
    ATTESTATION_ITEM,
    NOON,
    SERVICE_ITEM,
    MICROSECOND,
    Hospital,
)
from tests.support.work import measured_work, written_plans


@pytest.fixture
def scans(spark, settings, small):
    """Return the pushed filters and read schema of every scan in the report's plans, by table."""
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    with written_plans() as write_plans:
        report = plans.daily_notes_report(spark, small)
    scans_by_table = {}
    for line in "\n".join([*write_plans, final_plan(report)]).splitlines():
        if match := re.search(r"FileScan.*/(\w+)\.parquet", line):
            scans_by_table.setdefault(match[1], []).append(
                line.partition("PushedFilters")[2]
            )
    return scans_by_table


def test_window_and_lookback_filters_are_pushed_down(scans):
    for scan in scans["note_history"]:
        assert "GreaterThanOrEqual(history_at,2024-01-15T00:00)" in scan
        assert "LessThanOrEqual(history_at,2024-01-15T23:59:59)" in scan
    assert "GreaterThan(authored_at,2023-01-16T06:00)" in scans["notes"][0]
    assert "GreaterThan(recorded_at,2023-01-16T06:00)" in scans["observations"][0]


def test_large_tables_are_scanned_once_with_column_pruning(scans):
    for table in (
        "visits",
        "notes",
        "note_history",
        "observations",
        "observation_values",
    ):
        assert len(scans[table]) == 1
    assert "to_be_signed" not in scans["notes"][0]


def test_duplicate_rows_do_not_cause_join_fanout(spark, tmp_path):
    """Joining these rows without deduplication would produce billions of rows."""
    hospital = Hospital.with_catalogs()
    attending = hospital.provider("Attending")
    note = hospital.note(hospital.visit(), attending)
    hospital.change(note, attending)
    hospital.observation(note, SERVICE_ITEM, "Renal")
    for table in ("provider_ids", "note_history", "observations", "observation_values"):
        hospital.tables[table] *= 100_000
    report = plans.daily_notes_report(spark, hospital.write(tmp_path))
    assert [row.service for row in report.collect()] == ["Renal"]


def test_report_runs_without_broadcast_joins(spark, settings, tangled):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "13",
        }
    )
    report = plans.daily_notes_report(spark, tangled)
    assert_matches_spec(report, tangled, "daily_notes_report")
    assert "Broadcast" not in final_plan(
        report
    ) and "SinglePartition" not in final_plan(report)


def write_source_with_old_notes(path, old_notes):
    hospital = Hospital.with_catalogs()
    attending = hospital.provider("Attending")
    for changed_at in [NOON] + [NOON - timedelta(days=9)] * old_notes:
        note = hospital.note(hospital.visit(), attending)
        hospital.change(note, attending, changed_at)
        hospital.observation(note, SERVICE_ITEM, "Renal")
        hospital.observation(note, ATTESTATION_ITEM)
    return hospital.write(path)


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
@pytest.mark.parametrize(
    "query", [plans.daily_notes_report, analytics.reported_visit_worklist]
)
def test_old_notes_are_filtered_before_aggregation_and_shuffle(
    spark, settings, tmp_path, query, broadcast_limit
):
    settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    source = write_source_with_old_notes(tmp_path, old_notes=3000)
    with measured_work(spark) as metrics:
        assert len(query(spark, source).collect()) == 1
    assert metrics.read > 12_000 and metrics.shuffled < 150


def test_bucketed_roster_is_joined_without_shuffle(spark, settings, tangled):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    with written_plans() as write_plans:
        result = rehearsals.clustered_activity_table(spark, tangled)
    # Spark uses a bucketed scan only if it avoids a downstream exchange.
    scans = re.findall(
        r"FileScan parquet \S*rehearsed_roster.*",
        "".join([*write_plans, final_plan(result)]),
    )
    assert len(scans) == 3 and all("Bucketed: true" in scan for scan in scans)


def test_signature_burst_is_distributed_across_tasks(spark, settings, tmp_path):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    burst = spark.range(1_000_000).select(
        F.col("id").alias("note_id"),
        F.lit(1).cast("long").alias("user_id"),
        (run_clock(NOON) + F.lit(500 * MICROSECOND) * F.col("id")).alias("history_at"),
        F.lit(4).alias("signature_status"),
    )
    burst.to(SOURCE_SCHEMAS["note_history"]).write.parquet(
        f"{tmp_path}/note_history.parquet"
    )
    with measured_work(spark) as metrics:
        peaks = analytics.bulk_signing_peaks(spark, str(tmp_path)).collect()
    assert [tuple(row) for row in peaks] == [
        (1, 1_000_000, 1_000_000, NOON + 499_999_500 * MICROSECOND)
    ]
    # Each signature expands to three rows: one probe, and one event in each of two time slots.
    assert metrics.largest_task <= 3_000_000 / 4
