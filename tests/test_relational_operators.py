"""Test the filter, join and ranking operators on small hand-written datasets."""

import pytest
from pyspark.sql import functions as F

from chartcue.operators import filters, joins, ranking
from tests.support.compare import assert_same_rows, final_plan


def values(df):
    return sorted((row[0] for row in df.collect()), key=repr)


@pytest.fixture
def texts(spark):
    return spark.createDataFrame(
        [("Ab",), ("aB  ",), (" ab",), ("c",), (None,)], "t string"
    )


@pytest.fixture
def rows(spark):
    return spark.createDataFrame(
        [(1, "a"), (1, "a"), (2, "b"), (None, "c")], "k long, name string"
    )


@pytest.fixture
def details(spark):
    return spark.createDataFrame(
        [(1, "y"), (1, "x"), (1, None), (None, "n")], "k long, v string"
    )


def test_text_filters_and_their_negations_ignore_case_and_drop_nulls(texts):
    assert values(filters.filter_in_list(texts, "t", ["AB "])) == ["Ab", "aB  "]
    assert values(filters.filter_not_in_list(texts, "t", ["AB "])) == [" ab", "c"]
    assert values(filters.filter_like(texts, "t", "A%")) == ["Ab", "aB  "]
    assert values(filters.filter_not_like(texts, "t", "A%")) == [" ab", "c"]


def test_list_filters_handle_empty_lists(texts):
    assert values(filters.filter_in_list(texts, "t", [])) == []
    assert values(filters.filter_not_in_list(texts, "t", [])) == [
        " ab",
        "Ab",
        "aB  ",
        "c",
    ]


def test_filter_unexpired_at_cutoff(spark):
    expiries = spark.createDataFrame([(1,), (2,), (3,), (None,)], "e int")
    assert values(filters.filter_unexpired(expiries, "e", F.lit(2))) == [3, None]
    assert values(
        filters.filter_unexpired(expiries, "e", F.lit(2), inclusive=True)
    ) == [2, 3, None]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_aware_join_matches_plain_join(rows, details, how):
    joined = joins.join_skew_aware(rows, details, ["k"], how)
    assert_same_rows(joined.collect(), rows.join(details, "k", how).collect())


def test_rejects_mismatched_join_key_types(rows, details):
    with pytest.raises(TypeError, match="different types"):
        joins.join_skew_aware(
            rows, details.withColumn("k", F.col("k").cast("int")), ["k"]
        )


def test_skew_aware_join_splits_hot_key_when_plain_join_does_not(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        }
    )
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 999)
    log = spark.range(100_000, numPartitions=8).select(
        key.alias("k"), F.xxhash64("id").alias("v")
    )
    max_per_key = log.groupBy("k").agg(F.max("v").alias("top"))

    def uses_skew_join(joined):
        totals = joined.groupBy("k").agg(F.count_if(F.col("v") < F.col("top")))
        totals.collect()
        return "skew=true" in final_plan(totals)

    assert not uses_skew_join(log.join(max_per_key, "k"))
    assert uses_skew_join(joins.join_skew_aware(log, max_per_key, ["k"]))


def test_lookups_preserve_row_count(rows, details):
    assert_same_rows(
        joins.mark_membership(rows, "k", details.select("k"), "member").collect(),
        [(1, "a", True), (1, "a", True), (2, "b", False), (None, "c", False)],
    )
    assert_same_rows(
        joins.lookup_first(rows, details, ["k"], "v", default="-").collect(),
        [(1, "a", "x"), (1, "a", "x"), (2, "b", "-"), (None, "c", "-")],
    )


def test_latest_per_key_matches_join_back_max(spark):
    log = spark.createDataFrame(
        [
            (1, 5, "a"),
            (1, 5, "a"),
            (1, 5, "b"),
            (1, 4, "c"),
            (1, None, "d"),
            (2, None, "e"),
        ],
        "k int, t int, v string",
    )
    expected = [(1, 5, "a"), (1, 5, "b")]
    assert_same_rows(ranking.latest_per_key(log, ["k"], "t").collect(), expected)
    assert_same_rows(
        joins.join_back_max(log, ["k"], ["k"], "t").distinct().collect(), expected
    )


def test_rank_limits_apply_before_shuffle(rows):
    for top_df in (
        ranking.latest_per_key(rows, ["k"], "name"),
        ranking.top_per_key(rows, ["k"], ["name"], 10, "place"),
    ):
        limits = [
            line
            for line in final_plan(top_df).splitlines()
            if "WindowGroupLimit" in line
        ]
        assert any(line.endswith("Partial") for line in limits)


def test_number_rows_across_range_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    names = F.element_at(
        F.lit([None, "b", "B ", "a"]), (F.col("id") % 4 + 1).cast("int")
    )
    numbered = ranking.number_rows(
        spark.range(400).withColumn("t", names), ["t", "id"], "n"
    )
    sorted_ids = sorted(range(400), key=lambda key: ([0, 2, 2, 1][key % 4], key))
    assert {row.n: row.id for row in numbered.collect()} == dict(
        enumerate(sorted_ids, 1)
    )


def test_ties_share_a_rank(spark):
    counts = spark.createDataFrame([(1, 9), (1, 9), (1, 3), (2, 3)], "k int, n long")
    assert_same_rows(
        ranking.rank_by_count(counts, ["k"], "n", "rank").collect(),
        [(1, 9, 1), (1, 9, 1), (1, 3, 3), (2, 3, 1)],
    )
