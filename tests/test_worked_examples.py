"""Test analytics and audits on small synthetic datasets with hand-computed expected results."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pytest

from chartcue import PINNED_RUN, analytics, audits, models, plans
from tests.support.compare import assert_same_rows
from tests.support.hospital import (
    ATTESTATION_ITEM,
    CARDIOLOGY,
    NOON,
    RUN_TIME,
    MICROSECOND,
    Hospital,
)

DAY = timedelta(days=1)


class Ward:
    """One visit per coding readiness status. Only `REPORTED` visits had a note change yesterday."""

    REPORTED = ("unsigned", "unattested")

    def __init__(self, folder):
        hospital = Hospital.with_catalogs()
        self.resident, self.attending = map(
            hospital.provider, ("Resident", "Attending")
        )
        discharge_fields = {"visit_status": "DSC", "discharged_at": NOON}
        statuses = ("no_notes", "unsigned", "unattested", "ready")
        self.visits = {
            status: hospital.visit(**discharge_fields) for status in statuses
        }
        self.visits["in_house"] = hospital.visit(visit_status="adm ")

        def add_note(status, author, changed_at=NOON - 5 * DAY, **overrides):
            note = hospital.note(self.visits[status], author)
            hospital.change(note, self.attending, changed_at, **overrides)
            return note

        add_note("in_house", self.attending, status_code=5)
        hospital.note(self.visits["no_notes"], self.attending, is_canceled=1)
        add_note("unsigned", self.attending, NOON)
        add_note("unsigned", self.attending, signature_status=1)
        self.unattested = add_note("unattested", self.resident, NOON)
        hospital.observation(self.unattested, ATTESTATION_ITEM, is_canceled=1)
        hospital.observation(add_note("ready", self.resident), ATTESTATION_ITEM)
        self.source = hospital.write(folder)

    def verdict(self, status):
        """Return the expected visit ID, note counts (codable, open, unattested) and status."""
        note_counts = {
            "in_house": (1, 1, 0),
            "no_notes": (0, 0, 0),
            "unsigned": (2, 1, 0),
            "unattested": (1, 0, 1),
            "ready": (1, 0, 0),
        }
        return self.visits[status]["visit_id"], *note_counts[status], status


@pytest.fixture(scope="module")
def ward(tmp_path_factory):
    return Ward(tmp_path_factory.mktemp("ward"))


def test_coding_readiness_reports_first_blocker_per_visit(spark, ward):
    readiness_df = analytics.visit_coding_readiness(spark, ward.source)
    assert_same_rows(readiness_df.collect(), map(ward.verdict, ward.visits))


def test_worklist_readiness_includes_unchanged_notes(spark, ward):
    expected = [
        (visit_id, "0001", "0002", "A Patient", 1, NOON, *readiness)
        for visit_id, *readiness in map(ward.verdict, ward.REPORTED)
    ]
    assert_same_rows(
        analytics.reported_visit_worklist(spark, ward.source).collect(), expected
    )


def test_note_with_canceled_attestation_is_unattested(spark, ward):
    note = ward.unattested
    expected = [
        (note["note_id"], note["visit_id"], ward.resident, ward.attending, NOON)
    ]
    assert_same_rows(
        analytics.unattested_cosignatures(spark, ward.source).collect(), expected
    )


def test_counts_denormalized_keys_that_differ_from_parent(spark, tmp_path):
    hospital = Hospital.with_catalogs()
    visit = hospital.visit(archive_type=99)
    note = hospital.note(visit, None)
    hospital.note(visit, None, chart_id=None, archive_type=99)
    hospital.note(visit, None, visit_id=1, patient_id=1)
    hospital.change(note, None)
    hospital.change(note, None, patient_id=1)
    hospital.observation(note, ATTESTATION_ITEM, chart_id=1)
    expected = [
        ("notes.patient_id", 2, 0),
        ("notes.chart_id", 2, 1),
        ("notes.archive_type", 2, 1),
        ("note_history.patient_id", 2, 1),
        ("note_history.archive_type", 2, 0),
        ("observations.patient_id", 1, 0),
        ("observations.chart_id", 1, 1),
    ]
    assert_same_rows(
        audits.key_disagreements(spark, hospital.write(tmp_path)).collect(), expected
    )


def test_change_in_last_second_of_day_is_never_recovered(spark, tmp_path):
    hospital = Hospital()
    note = hospital.note(hospital.visit(), None)
    for created_at in (
        NOON,
        RUN_TIME,
        RUN_TIME + MICROSECOND,
        RUN_TIME + 2 * DAY + MICROSECOND,
        None,
    ):
        hospital.change(note, None, created_at=created_at)
    hospital.change(note, None, datetime(2024, 1, 15, 23, 59, 59) + MICROSECOND)
    delays_df = audits.history_arrival_delays(spark, hospital.write(tmp_path))
    assert_same_rows(
        delays_df.collect(), [(0, 2, 0.4), (1, 1, 0.6), (3, 1, 0.8), (None, 1, 0.8)]
    )


def test_no_division_spelling_variant_falls_back_to_author_division(spark, tmp_path):
    hospital = Hospital.with_catalogs()
    hospital.add("signature_groups", group_id=9, description="NO DIVISION ")
    note = hospital.note(
        hospital.visit(), hospital.provider("Resident", groups=[CARDIOLOGY])
    )
    hospital.change(note, hospital.provider("Attending", groups=[9]))
    activity_df = plans.note_activity(spark, hospital.write(tmp_path))
    assert [row.division for row in activity_df.collect()] == ["Cardiology"]


def test_model_date_ranges_are_relative_to_run_time(spark, tmp_path):
    config = replace(PINNED_RUN, run_time=datetime(2023, 11, 20, 6))
    hospital = Hospital.with_catalogs()
    resident = hospital.provider("Resident")
    visit = hospital.visit()
    days = [datetime(2023, *day) for day in ((10, 21), (10, 22), (11, 5), (11, 19))]
    note_ids = [
        hospital.note(visit, resident, authored_at=day)["note_id"] for day in days
    ]
    source = hospital.write(tmp_path)

    def collect_sorted_values(model, column):
        return sorted(row[column] for row in model(spark, source, config).collect())

    assert collect_sorted_values(models.late_signature_risk, "note_id") == note_ids[1:3]
    assert collect_sorted_values(models.cosigner_prediction, "note_id") == note_ids[2:]
    forecast_dates = collect_sorted_values(models.note_volume_forecast, "forecast_date")
    assert (forecast_dates[0], forecast_dates[-1]) == (
        date(2023, 11, 5),
        date(2023, 11, 18),
    )


@pytest.mark.parametrize(
    "arguments",
    [{"start": NOON}, {"end": NOON}, {"config": replace(PINNED_RUN, run_time=NOON)}],
)
def test_report_for_window_requires_start_and_end(spark, empty, arguments):
    with pytest.raises(ValueError, match="both"):
        plans.report_for_window(spark, empty, **arguments)
