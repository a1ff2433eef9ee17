"""Tests for approximate aggregation accuracy and unbiased audit sampling."""

import math
import random
from collections import Counter

import pytest

from chartcue import analytics, audits
from chartcue.analytics.estimates import rolling_patients
from chartcue.specs import load_sql_spec
from tests.support.compare import assert_same_rows, sql_rows
from tests.support.hospital import Hospital


@pytest.fixture(params=["tangled", "large"])
def source(request):
    return request.getfixturevalue(request.param)


def assert_estimates_within_tolerance(estimated_rows, exact_rows):
    """Assert that the last two columns are within 5% or +/-2 and all others match exactly."""
    exact_by_key = {row[:-2]: row[-2:] for row in exact_rows}
    assert sorted(row[:-2] for row in estimated_rows) == sorted(exact_by_key)
    for row in estimated_rows:
        assert row[-2:] == pytest.approx(exact_by_key[row[:-2]], rel=0.05, abs=2)


def exact_rolling_patients(source, window_days):
    return sql_rows(
        source,
        f"""
        WITH log AS (SELECT history_at::DATE AS day, patient_id FROM note_history)
        SELECT day, count(*), count(DISTINCT patient_id),
               (SELECT count(DISTINCT patient_id) FROM log earlier
                WHERE earlier.day BETWEEN log.day - {window_days - 1} AND log.day)
        FROM log WHERE day IS NOT NULL GROUP BY day
        """,
    )


def test_approx_patients_by_division_within_tolerance(spark, source):
    exact_rows = sql_rows(
        source,
        f"""
        SELECT division, date_trunc('month', history_at)::DATE, count(*),
               count(DISTINCT patient_id), count(DISTINCT note_id)
        FROM note_history JOIN ({load_sql_spec("provider_division")}) ON provider_id = user_id
        WHERE history_at IS NOT NULL GROUP BY ALL
        """,
    )
    assert_estimates_within_tolerance(
        analytics.approx_patients_by_division(spark, source).collect(), exact_rows
    )


def test_rolling_patient_sketches_support_multiple_window_sizes(
    spark, source, tmp_path
):
    sketch_path = str(tmp_path / "sketches")
    monthly_df = analytics.approx_rolling_patients(
        spark, source, destination=sketch_path
    )
    assert_estimates_within_tolerance(
        monthly_df.collect(), exact_rolling_patients(source, 30)
    )
    weekly_df = rolling_patients(spark.read.parquet(sketch_path), days=7)
    assert_estimates_within_tolerance(
        weekly_df.collect(), exact_rolling_patients(source, 7)
    )


def test_estimates_are_independent_of_partitioning(spark, settings, large):
    def collect_estimates(partition_bytes):
        settings({"spark.sql.files.maxPartitionBytes": partition_bytes})
        settings({"spark.sql.files.openCostInBytes": partition_bytes})
        return analytics.approx_patients_by_division(spark, large).collect()

    assert_same_rows(collect_estimates("1m"), collect_estimates("1g"))


def test_approx_signing_percentiles_within_tolerance(spark, source):
    latencies = dict(
        sql_rows(
            source,
            f"""
            SELECT template_id,
                   list_sort(list(greatest(epoch_us(final_at) - epoch_us(authored_at), 0) / 3.6e9))
            FROM ({load_sql_spec("notes_with_final_time")})
            WHERE template_id IS NOT NULL AND authored_at IS NOT NULL AND final_at IS NOT NULL
            GROUP BY ALL
            """,
        )
    )
    estimated_rows = analytics.approx_signing_percentiles(spark, source).collect()
    assert sorted(row.template_id for row in estimated_rows) == sorted(latencies)
    for template_id, count, *estimates in estimated_rows:
        assert count == len(latencies[template_id]) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            low = latencies[template_id][
                max(math.floor((quantile - 0.005) * count), 1) - 1
            ]
            high = latencies[template_id][
                min(math.ceil((quantile + 0.005) * count), count) - 1
            ]
            assert low <= estimate <= high


def test_audit_sample_is_stratified_by_author_and_unbiased(spark, source):
    notes_by_author = dict(
        sql_rows(
            source,
            f"""
            SELECT author_id, list(note_id ORDER BY note_id)
            FROM ({load_sql_spec("notes_with_final_time")})
            WHERE author_id IS NOT NULL AND final_at IS NOT NULL GROUP BY ALL
            """,
        )
    )
    sample = audits.audit_note_sample(spark, source).collect()
    assert len({row.note_id for row in sample}) == len(sample)
    assert Counter((row.author_id, row.pool_size) for row in sample) == {
        (author, len(note_ids)): min(len(note_ids), 10)
        for author, note_ids in notes_by_author.items()
    }
    relative_ranks = [
        ((notes_by_author[author].index(note) + 0.5) / size, size)
        for note, author, size in sample
    ]
    sampled_ranks = [rank for rank, size in relative_ranks if size > 10]
    assert sum(sampled_ranks) / len(sampled_ranks) == pytest.approx(
        0.5, abs=1.5 / math.sqrt(len(sampled_ranks))
    )


def test_audit_sample_depends_on_seed_not_row_order(spark, tangled, tmp_path):
    shuffled = Hospital.read(tangled)
    for rows in shuffled.tables.values():
        random.Random(1).shuffle(rows)

    def draw_sample(source, seed):
        return set(audits.audit_note_sample(spark, source, seed=seed).collect())

    assert (
        draw_sample(tangled, 42)
        == draw_sample(shuffled.write(tmp_path), 42)
        != draw_sample(tangled, 43)
    )
