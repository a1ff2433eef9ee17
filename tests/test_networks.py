"""Test the graph queries against brute-force reference implementations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from chartcue import analytics
from chartcue.operators.graphs import with_component
from tests.support.compare import assert_same_rows, sql_rows


@pytest.fixture(params=["tangled", "medium"])
def source(request):
    return request.getfixturevalue(request.param)


def components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def provider_ids(source):
    return [key for (key,) in sql_rows(source, "SELECT provider_id FROM providers")]


def test_long_chain_and_large_star_form_separate_components(spark):
    chain = spark.range(2999).select("id", F.col("id") + 1).toDF("a", "b")
    star = spark.range(3000, 6000).select(F.lit(3000).cast("long"), "id")
    labelled = with_component(spark.range(6002), "id", chain.union(star))
    sizes = (
        labelled.groupBy("component").agg(F.min("id"), F.count("*")).drop("component")
    )
    assert_same_rows(sizes.collect(), [(0, 3000), (3000, 3000), (6000, 1), (6001, 1)])


def test_cosigning_teams(spark, source):
    edges = sql_rows(
        source,
        """
        SELECT DISTINCT author_id, user_id
        FROM notes JOIN note_history USING (note_id) JOIN providers ON provider_id = user_id
        WHERE is_canceled = 0 AND signature_status = 4 AND lower(rtrim(occupation)) = 'attending'
          AND author_id IN (SELECT provider_id FROM providers)
        """,
    )
    teams = components(provider_ids(source), edges)
    expected = [(provider, min(team), len(team)) for provider, team in teams.items()]
    assert_same_rows(analytics.cosigning_teams(spark, source).collect(), expected)


def test_patient_identity_clusters(spark, source):
    visit_counts = Counter(
        key for (key,) in sql_rows(source, "SELECT patient_id FROM visits")
    )
    edges = sql_rows(
        source,
        """
        SELECT DISTINCT a.patient_id, b.patient_id
        FROM visits a JOIN visits b ON lower(rtrim(a.mrn, ' ')) = lower(rtrim(b.mrn, ' '))
        WHERE rtrim(a.mrn, ' ') <> ''
        """,
    )
    expected = [
        (
            patient,
            min(cluster),
            len(cluster),
            sum(visit_counts[member] for member in cluster),
        )
        for patient, cluster in components(visit_counts, edges).items()
    ]
    assert max(cluster_size for _, _, cluster_size, _ in expected) > 2
    assert_same_rows(
        analytics.patient_identity_clusters(spark, source).collect(), expected
    )


def test_provider_reliance_rank(spark, source):
    providers = provider_ids(source)
    out_edges = defaultdict(dict)
    for author, user, weight in sql_rows(
        source,
        """
        SELECT author_id, user_id, count(DISTINCT note_id)
        FROM notes JOIN note_history USING (note_id)
        WHERE is_canceled = 0 AND author_id <> user_id
        GROUP BY ALL
        """,
    ):
        if author in providers and user in providers:
            out_edges[author][user] = weight

    scores = dict.fromkeys(providers, 1 / len(providers))
    for _ in range(10):
        contribs = Counter()
        for provider, score in scores.items():
            weights = out_edges[provider] or dict.fromkeys(providers, 1)
            total = sum(weights.values())
            contribs.update(
                {dst: score * weight / total for dst, weight in weights.items()}
            )
        scores = {
            key: 0.15 / len(providers) + 0.85 * contribs[key] for key in providers
        }

    assert sum(scores.values()) == pytest.approx(1)
    assert_same_rows(
        analytics.provider_reliance_rank(spark, source).collect(), scores.items()
    )
