"""Tests for model accuracy on held-out notes and for target leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from chartcue import models
from chartcue.models.decision_list import predict_by_best_rule
from chartcue.specs import load_sql_spec
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.hospital import ATTESTATION_ITEM, Hospital

NEW_YEAR = datetime(2024, 1, 1)
IS_LATE = "coalesce(final_at > authored_at + INTERVAL 24 HOUR, true)"


def copy_source_without_records(source, destination, table, cutoff):
    """Copy the source, dropping `table` rows for notes with `authored_at` null or >= `cutoff`."""
    hospital = Hospital.read(source)
    notes = hospital.tables["notes"]
    excluded_ids = {
        note["note_id"] for note in notes if (note["authored_at"] or cutoff) >= cutoff
    }
    hospital.tables[table] = [
        row for row in hospital.tables[table] if row["note_id"] not in excluded_ids
    ]
    return hospital.write(destination)


def accuracy(rows):
    matches = [label == predicted for _, label, predicted in rows if label is not None]
    assert len(matches) >= 300
    return sum(matches) / len(matches)


def test_prediction_uses_most_reliable_rule(spark):
    train_df = spark.createDataFrame(
        [(1, 10, "often")] * 5
        + [(2, 20, "once"), (None, None, "clueless"), (3, 30, None)],
        "a long, b long, label string",
    )
    test_df = spark.createDataFrame(
        [(1, 1, 20), (2, 9, 20), (3, 3, 30), (4, None, None)], "id int, a long, b long"
    )
    predictions_df = predict_by_best_rule(
        train_df, test_df, "id", "label", [["b"], ["a"]]
    )
    assert dict(predictions_df.select("id", "prediction").collect()) == {
        1: "often",
        2: "once",
        3: "often",
        4: "often",
    }


def test_late_signature_risk_meets_auc_and_calibration_thresholds(spark, medium):
    notes = models.late_signature_risk(spark, medium).toPandas()
    late_count = notes.is_late.sum()
    on_time_count = (~notes.is_late).sum()
    auc = (
        notes.risk.rank()[notes.is_late].mean() - (late_count + 1) / 2
    ) / on_time_count
    assert len(notes) >= 1000 and auc >= 0.75
    assert notes.risk.mean() == pytest.approx(notes.is_late.mean(), abs=0.03)


def test_late_signature_risk_has_no_target_leakage(spark, tangled, tmp_path):
    rows = models.late_signature_risk(spark, tangled).collect()
    labels_sql = f"""
        SELECT note_id, {IS_LATE} FROM ({load_sql_spec("notes_with_final_time")})
        WHERE authored_at::DATE BETWEEN '2023-12-18' AND '2024-01-14'
    """
    assert_same_rows([row[:2] for row in rows], sql_rows(tangled, labels_sql))
    assert all(0 <= row.risk <= 1 for row in rows)

    unlabeled_source = copy_source_without_records(
        tangled, tmp_path, "note_history", datetime(2023, 12, 18)
    )
    rescored_df = models.late_signature_risk(spark, unlabeled_source).select(
        "note_id", "risk"
    )
    assert_same_rows(rescored_df.collect(), [(row.note_id, row.risk) for row in rows])


def test_service_and_cosigner_predictions_meet_accuracy_thresholds(spark, medium):
    assert accuracy(models.missing_service_prediction(spark, medium).collect()) >= 0.8
    assert accuracy(models.cosigner_prediction(spark, medium).collect()) >= 0.6


@pytest.mark.parametrize(
    ("query", "hidden_table", "known"),
    [
        (
            models.missing_service_prediction,
            "observations",
            f"""
            SELECT note_id, nullif(lower(rtrim(service, ' ')), '') AS known
            FROM ({load_sql_spec("codable_notes")}) JOIN ({load_sql_spec("note_service")}) USING (note_id)
            WHERE (known IS NOT NULL AND authored_at < '2024-01-01') IS NOT TRUE
            """,
        ),
        (
            models.cosigner_prediction,
            "note_history",
            f"""
            SELECT note_id, attending_id
            FROM ({load_sql_spec("resident_notes")})
            LEFT JOIN ({load_sql_spec("cosignatures")}) USING (note_id)
            WHERE authored_at >= '2024-01-01'
            """,
        ),
    ],
    ids=["service", "cosigner"],
)
def test_predictions_cover_every_note_without_target_leakage(
    spark, tangled, tmp_path, query, hidden_table, known
):
    rows = query(spark, tangled).collect()
    assert_same_rows([row[:2] for row in rows], sql_rows(tangled, known))
    assert None not in {row[2] for row in rows}

    unlabeled_rows = query(
        spark, copy_source_without_records(tangled, tmp_path, hidden_table, NEW_YEAR)
    ).collect()
    assert_same_rows([row[::2] for row in unlabeled_rows], [row[::2] for row in rows])


@pytest.mark.parametrize(("size", "allowed"), [("medium", 1.2), ("large", 1.0)])
def test_forecast_error_relative_to_mean_baseline(spark, request, size, allowed):
    forecast = models.note_volume_forecast(
        spark, request.getfixturevalue(size)
    ).toPandas()
    errors = (
        forecast[["forecast_notes", "baseline_notes"]]
        .sub(forecast.actual_notes, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_notes < allowed * errors.baseline_notes


def test_forecast_covers_full_horizon_without_lookahead(spark, tangled, tmp_path):
    rows = models.note_volume_forecast(spark, tangled).collect()
    counts_sql = f"""
        SELECT division, DATE '2024-01-01' + ahead::INT AS day,
               count(*) FILTER (authored_at::DATE = DATE '2024-01-01' + ahead::INT),
               count(*) FILTER (authored_at::DATE BETWEEN '2023-12-04' AND '2023-12-31') / 28
        FROM ({load_sql_spec("codable_notes")})
        JOIN ({load_sql_spec("provider_division")}) ON provider_id = author_id, range(14) days(ahead)
        GROUP BY ALL HAVING min(authored_at) < '2024-01-01'
    """
    assert_same_rows([row[:4] for row in rows], sql_rows(tangled, counts_sql))
    assert all(row.forecast_notes >= 0 for row in rows)

    training_source = copy_source_without_records(tangled, tmp_path, "notes", NEW_YEAR)
    forecast_df = models.note_volume_forecast(spark, training_source)
    assert_same_rows(
        forecast_df.drop("actual_notes").collect(), [row[:2] + row[3:] for row in rows]
    )


def test_habit_clusters_are_compact(spark, medium):
    authors = models.author_habit_clusters(spark, medium).collect()
    features_sql = f"""
        SELECT author_id, avg({IS_LATE}::INT), avg((entry_type = 1)::INT),
               avg((hour(authored_at) < 7 OR hour(authored_at) >= 19)::INT)
        FROM ({load_sql_spec("notes_with_final_time")})
        WHERE author_id IS NOT NULL AND authored_at IS NOT NULL GROUP BY ALL HAVING count(*) >= 10
    """
    assert_same_rows([row[:4] for row in authors], sql_rows(medium, features_sql))

    points = np.array([row[1:4] for row in authors])
    labels = np.array([row.cluster_no for row in authors])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    nearest_centroid = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    assert (nearest_centroid == labels).mean() >= 0.95
    assert ((points - centroids[labels]) ** 2).sum() <= (
        (points - points.mean(axis=0)) ** 2
    ).sum() / 2


def test_single_author_forms_one_cluster(spark, tmp_path):
    hospital = Hospital()
    for _ in range(10):
        hospital.note(hospital.visit(), author_id=1)
    clusters_df = models.author_habit_clusters(spark, hospital.write(tmp_path))
    assert [row.cluster_no for row in clusters_df.collect()] == [0]


def test_unusual_signing_days_flags_only_injected_anomalies(spark, tmp_path):
    hospital = Hospital.with_catalogs()
    rng = random.Random(5)
    resident = hospital.provider("Resident")
    visit = hospital.visit()
    day_attending = hospital.provider("Attending")
    night_attending = hospital.provider("Attending")

    def add_signed_notes(
        attending, day, hour=8, count=8, interval=timedelta(minutes=3), attested=True
    ):
        for index in range(count):
            note = hospital.note(visit, resident)
            signed_at = NEW_YEAR + timedelta(days=day, hours=hour) + interval * index
            hospital.change(note, attending, signed_at)
            hospital.change(note, attending, signed_at)
            if attested:
                hospital.observation(note, ATTESTATION_ITEM)

    for day in range(4, 40):
        add_signed_notes(day_attending, day, count=rng.randint(5, 10))
        add_signed_notes(night_attending, day, count=rng.randint(5, 10), hour=2)
    add_signed_notes(day_attending, 0, hour=2)
    add_signed_notes(day_attending, 1, interval=timedelta(seconds=4))
    add_signed_notes(day_attending, 2, count=60)
    add_signed_notes(night_attending, 3, hour=2, attested=False)
    hospital.change(hospital.note(visit, resident), day_attending, at=None)

    days = models.unusual_signing_days(spark, hospital.write(tmp_path)).collect()
    assert len(days) == 2 * 36 + 4
    assert {
        (d.attending_id, d.signing_date.day, d.reason) for d in days if d.is_unusual
    } == {
        (day_attending, 1, "hours"),
        (day_attending, 2, "pace"),
        (day_attending, 3, "volume"),
        (night_attending, 4, "attestation"),
    }


def test_unusual_days_are_rare_in_realistic_data(spark, large):
    days = models.unusual_signing_days(spark, large).toPandas()
    assert np.isfinite(days.filter(like="_score")).all(axis=None)
    assert 0 < days.is_unusual.mean() < 0.02
