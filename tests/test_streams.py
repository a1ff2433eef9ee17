"""Streaming results do not depend on arrival order, batch boundaries or restarts."""

import os
import random
from datetime import timedelta
from itertools import count
from unittest.mock import patch

import pytest

from chartcue import streaming
from chartcue.sources.schemas import ID, build_schema
from chartcue.sources.scratch import materialize
from chartcue.sources.tables import scan_table
from chartcue.streaming.runner import Pace
from chartcue.streaming.upserts import UpsertTable, build_note_upsert_table
from tests.support.compare import assert_matches_spec, assert_same_rows
from tests.support.hospital import (
    ATTESTATION_ITEM,
    NOON,
    SERVICE_ITEM,
    MICROSECOND,
    Hospital,
    write_rows,
)
from tests.support.work import measured_work

HOUR = timedelta(hours=1)
ONE_FILE_PER_BATCH = Pace(batch_bytes=1)

# Number of tables each stream publishes per micro-batch.
PUBLISHED_TABLES = {
    "stream_attestation_match": 2,
    "stream_current_status": 1,
    "stream_daily_report": 1,
    "stream_distinct_changes": 1,
    "stream_hourly_status_counts": 1,
    "stream_note_activity": 1,
    "stream_note_edit_bursts": 1,
    "stream_overdue_alerts": 3,
    "stream_ready_visits": 2,
}


class IncrementalSource:
    """A test source whose `streamed` tables are appended to one file at a time."""

    def __init__(self, spark, folder, hospital, streamed=("note_history",)):
        self.spark = spark
        self.source = f"{folder}/source"
        self.destination = f"{folder}/out"
        self._serial = count()
        for name, rows in hospital.tables.items():
            if name not in streamed:
                write_rows(f"{self.source}/{name}.parquet", name, rows)

    def deliver(self, rows, table="note_history"):
        path = f"{self.source}/{table}.parquet/{next(self._serial)}.parquet"
        write_rows(path, table, rows)
        return path

    def run(self, stream):
        return stream(
            self.spark, self.source, self.destination, pace=ONE_FILE_PER_BATCH
        )


def change(note_id, at, **columns):
    return {"note_id": note_id, "patient_id": 1, "history_at": at, **columns}


@pytest.fixture
def feed(spark, tmp_path):
    return IncrementalSource(spark, tmp_path, Hospital())


def test_overdue_alert_fires_without_note_update_and_can_be_retracted(feed):
    def ingest_and_get_alerts(*changes):
        feed.deliver(list(changes))
        return [
            row.note_id for row in feed.run(streaming.stream_overdue_alerts).collect()
        ]

    due_at = NOON + 48 * HOUR
    assert ingest_and_get_alerts(change(1, NOON), change(2, due_at)) == []
    assert ingest_and_get_alerts(change(2, due_at + MICROSECOND)) == [1]
    assert ingest_and_get_alerts(change(1, due_at, status_code=8)) == []
    assert ingest_and_get_alerts(change(1, NOON - MICROSECOND)) == [1]


def test_late_change_in_backdated_file_merges_edit_bursts(feed):
    feed.deliver([change(1, NOON), change(1, NOON + 4 * HOUR)])
    assert feed.run(streaming.stream_note_edit_bursts).count() == 2
    os.utime(feed.deliver([change(1, NOON + 2 * HOUR)]), (1, 1))
    merged_df = feed.run(streaming.stream_note_edit_bursts)
    assert_same_rows(merged_df.collect(), [(1, NOON, NOON + 4 * HOUR, 3)])


def test_new_unsigned_note_retracts_ready_visit(spark, tmp_path):
    hospital = Hospital()
    visit = hospital.visit(visit_status="DSC")
    feed = IncrementalSource(
        spark, tmp_path, hospital, streamed=("notes", "note_history")
    )

    def ingest_and_get_ready_visits(note, **overrides):
        feed.deliver([hospital.change(note, None, **overrides)])
        return [tuple(row) for row in feed.run(streaming.stream_ready_visits).collect()]

    first = hospital.note(visit, None)
    second = hospital.note(visit, None)
    feed.deliver([first], "notes")
    assert ingest_and_get_ready_visits(first) == [(visit["visit_id"], 1, NOON)]
    feed.deliver([second], "notes")
    assert ingest_and_get_ready_visits(second, signature_status=1) == []
    assert ingest_and_get_ready_visits(second, at=NOON + HOUR) == [
        (visit["visit_id"], 2, NOON + HOUR)
    ]


@pytest.mark.parametrize(
    "stream", [streaming.stream_note_activity, streaming.stream_daily_report]
)
def test_stream_reads_notes_added_after_startup(spark, scratch_files, tmp_path, stream):
    hospital = Hospital.with_catalogs()
    author = hospital.provider("Attending")
    visit = hospital.visit()
    feed = IncrementalSource(
        spark, tmp_path, hospital, streamed=("notes", "note_history")
    )
    old, new = notes = [hospital.note(visit, author) for _ in range(2)]
    feed.deliver([old], "notes")
    for mtime, note in enumerate(notes, 1):
        os.utime(feed.deliver([hospital.change(note, author)]), (mtime, mtime))
    original_upsert = UpsertTable.upsert
    files_before = scratch_files()

    def upsert_and_add_note(table, batch_df, batch_id):
        original_upsert(table, batch_df, batch_id)
        feed.deliver([new] if batch_id == 0 else [], "notes")

    with patch.object(UpsertTable, "upsert", upsert_and_add_note):
        note_ids = [row.note_id for row in feed.run(stream).collect()]
    assert (
        sorted(note_ids) == [old["note_id"], new["note_id"]]
        and scratch_files() == files_before
    )


def test_small_batch_reads_only_matching_state(spark, tmp_path):
    table = build_note_upsert_table(spark, str(tmp_path), build_schema(note_id=ID))
    for batch_id in range(20):
        table.upsert(spark.range(batch_id, 1_000_000, 20, 1).toDF("note_id"), batch_id)
    keys_df = materialize(spark.createDataFrame([(7,), (600_018,)], "note_id long"))
    with measured_work(spark) as metrics:
        assert sorted(table.read(matching=keys_df).collect()) == [(7,), (600_018,)]
    assert metrics.read < 20_000


def test_sort_per_file_avoids_shuffle_and_supports_data_skipping(spark, tmp_path):
    table = build_note_upsert_table(
        spark, str(tmp_path), build_schema(note_id=ID), sort_per_file=True
    )
    unsorted_df = spark.range(0, 400_000, 1, 4).selectExpr(
        "id * 7919 % 400000 AS note_id"
    )
    with measured_work(spark) as write_metrics:
        table.upsert(unsorted_df, 0)
    keys_df = materialize(spark.createDataFrame([(7,), (300_018,)], "note_id long"))
    with measured_work(spark) as lookup_metrics:
        assert sorted(table.read(matching=keys_df).collect()) == [(7,), (300_018,)]
    assert write_metrics.shuffled == 0 and lookup_metrics.read < 20_000


def test_note_details_are_not_shuffled_once_per_day(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hospital = Hospital.with_catalogs()
    # Use a long, random synthetic name so that shuffle compression cannot hide duplicates.
    name = random.Random(0).randbytes(40_000).hex()
    author = hospital.provider("Attending")
    note = hospital.note(hospital.visit(patient_name=name), author)
    for days_ago in range(100):
        hospital.change(note, author, NOON - timedelta(days=days_ago))
    source = hospital.write(tmp_path)
    with measured_work(spark) as metrics:
        report_df = streaming.stream_daily_report(spark, source)
    assert assert_matches_spec(report_df, source, "stream_daily_report") == 100
    assert len(name) / 2 < metrics.shuffled_bytes < 10 * len(name)


def test_streaming_report_joins_notes_on_all_join_keys(spark, settings, tmp_path):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    hospital = Hospital.with_catalogs()
    author = hospital.provider("Attending")
    note = hospital.note(hospital.visit(), author)
    hospital.change(note, author)
    hospital.observation(note, SERVICE_ITEM, "Renal")
    for mismatched_key in (
        {"patient_id": 1},
        {"archive_type": 1},
        {"archive_type": None},
    ):
        hospital.change(note, author, NOON + HOUR, **mismatched_key)
    for mismatched_key in ({"patient_id": 1}, {"chart_id": 1}, {"chart_id": None}):
        hospital.observation(note, ATTESTATION_ITEM, **mismatched_key)
    report_df = streaming.stream_daily_report(spark, hospital.write(tmp_path))
    actual = report_df.select("signed_at", "attestation_present", "service").collect()
    assert_same_rows(actual, [(NOON, "No", "Renal")])


def test_stream_preserves_session_config_and_leaves_no_active_queries(spark, feed):
    conf_before = spark.conf.getAll
    feed.deliver([change(1, NOON)])
    feed.run(streaming.stream_hourly_status_counts)
    assert spark.conf.getAll == conf_before and not spark.streams.active


def test_stream_reads_from_catalog_table(spark, tangled):
    spark.sql("CREATE DATABASE live")
    scan_table(spark, tangled, "note_history").write.saveAsTable("live.note_history")
    statuses_df = streaming.stream_current_status(spark, "catalog:live")
    assert_matches_spec(statuses_df, tangled, "stream_current_status")


def test_compaction_is_tiered_and_batch_replay_is_idempotent(spark, tmp_path):
    schema = build_schema(key=ID, value=ID)
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], fan_in=2)
    batches = [
        [(1, 0), (1, 1), (2, 0)],
        [(1, 2), (3, 0), (3, 1)],
        [(2, 3)],
        [],
        [(1, 4)],
    ]
    stored_batch_ids = []
    for batch_id in (0, 1, 2, 2, 3, 4, 4):
        table.upsert(spark.createDataFrame(batches[batch_id], schema), batch_id)
        stored_batch_ids.append(table.batch_ids())
    assert stored_batch_ids == [[0], [0, 1], [1, 2], [1, 2], [1, 2, 3], [3, 4], [3, 4]]
    assert_same_rows(table.read().collect(), [(1, 4), (2, 3), (3, 0), (3, 1)])
    assert_same_rows(table.read(before=4).collect(), [(1, 2), (2, 3), (3, 0), (3, 1)])
