"""Tests for exact deduplication. All texts are synthetic."""

import pytest
from pyspark.sql import functions as F

from chartcue.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    sha256,
)
from chartcue.llm.queries import exact_copy_groups
from chartcue.specs import load_sql_spec
from tests.llm.corpora import assert_matches_sql, collect_and_check_extras
from tests.support.compare import assert_same_rows, final_plan
from tests.support.work import measured_work, written_plans

LONG_TEXT = "x" * 2_000_000
# Each entry is an input row with its expected keep_id and group_size.
ROWS = [
    ((1, "a"), 3, 4),
    ((3, "a"), 3, 4),
    ((3, "a"), 3, 4),
    ((None, "a"), 3, 4),
    ((3, "A"), 3, 1),
    ((4, "a "), 4, 1),
    ((5, ""), 6, 2),
    ((6, None), 6, 2),
    ((7, LONG_TEXT + "a"), 8, 2),
    ((8, LONG_TEXT + "a"), 8, 2),
    ((9, LONG_TEXT + "b"), 9, 1),
    ((None, "b"), None, 1),
]


@pytest.mark.parametrize(
    "digest",
    [sha256, lambda text: F.length(text).cast("string")],
    ids=["sound", "colliding"],
)
def test_groups_by_full_text_regardless_of_hash_collisions(corpus, digest):
    docs_df = corpus(row for row, _, _ in ROWS).withColumn("keep_id", F.lit("replaced"))
    marked_df = mark_exact_duplicates(docs_df, salts=2, digest=digest)
    expected = [
        (row[0], keep_id, size, row[0] == keep_id) for row, keep_id, size in ROWS
    ]
    assert_same_rows(
        collect_and_check_extras(marked_df, "doc_id", "keep_id", "group_size", "kept"),
        expected,
    )


def test_keeps_one_row_per_distinct_text(corpus):
    deduped_df = drop_exact_duplicates(corpus(row for row, _, _ in ROWS))
    expected = {row for row, keep_id, _ in ROWS if row[0] == keep_id}
    assert_same_rows(collect_and_check_extras(deduped_df, "doc_id", "text"), expected)


def test_duplicates_are_aggregated_before_shuffle(spark):
    duplicates_df = spark.range(0, 300_000, 1, 6).selectExpr(
        "id AS doc_id", "'a' AS text"
    )
    with measured_work(spark) as metrics, written_plans() as write_plans:
        deduped_df = mark_exact_duplicates(duplicates_df, salts=2).filter("kept")
        assert_same_rows(deduped_df.collect(), [(299_999, "a", 299_999, 300_000, True)])
    assert metrics.shuffled == 6 + 2
    plans = "".join([*write_plans, final_plan(deduped_df)])
    assert "Python" not in plans and "Arrow" not in plans


def test_empty_corpus(corpus):
    assert mark_exact_duplicates(corpus([])).isEmpty()


def test_query_matches_sql_spec(spark, small):
    assert_matches_sql(
        exact_copy_groups(spark, small), small, load_sql_spec("exact_copy_groups")
    )
