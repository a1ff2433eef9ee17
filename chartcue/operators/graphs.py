"""Join-based graph algorithms. Each iteration is materialized to the shared scratch directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.operators.joins import join_skew_aware
from chartcue.sources.scratch import materialize


def _normalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and deduplicate undirected edges, ordering endpoints so that `a` < `b`."""
    a = F.least(*edges.columns)
    b = F.greatest(*edges.columns)
    return edges.filter(a < b).select(a.alias("a"), b.alias("b")).distinct()


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the smallest hash among itself and its neighbours."""
    a_has_lower_hash = F.xxhash64(F.lit(seed), "a") < F.xxhash64(F.lit(seed), "b")
    min_hash_node = F.when(a_has_lower_hash, F.col("a")).otherwise(F.col("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_hash_node.alias("leader")
        )
        .groupBy("node")
        .agg(F.min_by("leader", F.xxhash64(F.lit(seed), "leader")).alias("leader"))
    )


def _map_to_representatives(
    df: DataFrame, column: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    joined = join_skew_aware(
        df, representatives.toDF("_node", "_leader"), {column: "_node"}, "left"
    )
    return joined.withColumn(column, F.coalesce("_leader", column)).drop("_leader")


def with_component(nodes: DataFrame, node_col: str, edges: DataFrame) -> DataFrame:
    """Add a `component` column identifying each node's connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges nodes with the same representative, shrinking the graph
    by a constant fraction, so even a long chain converges in a logarithmic number of iterations.
    Hashes replace random numbers so that recomputed tasks select the same representatives.

    Args:
        node_col: Column of `nodes` containing 64-bit node ids.
        edges: Two columns of node ids. Edge direction and duplicates are ignored.
    """
    remaining_edges = materialize(_normalize_edges(edges))
    contractions = []
    while not remaining_edges.isEmpty():
        representatives = _select_representatives(
            remaining_edges, seed=len(contractions)
        )
        contractions.append(representatives)
        remaining_edges = materialize(
            _normalize_edges(
                _map_to_representatives(
                    _map_to_representatives(remaining_edges, "a", representatives),
                    "b",
                    representatives,
                )
            )
        )

    labelled = nodes.withColumn("component", F.col(node_col))
    if not contractions:
        return labelled
    # Compose the mappings in reverse so each join is only about the size of that iteration's graph.
    labels = contractions.pop()
    for representatives in reversed(contractions):
        labels = _map_to_representatives(representatives, "leader", labels)
    return _map_to_representatives(labelled, "component", labels)


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Add the weighted PageRank `score`. Scores of dangling nodes are redistributed uniformly.

    Args:
        nodes: One column of distinct ids.
        edges: Three columns: source, target and positive weight. Both endpoints must be in `nodes`.
    """
    (node_col,) = nodes.columns
    node_count = max(nodes.count(), 1)
    edges = edges.toDF("source", "target", "weight")
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("total"))
    transitions = materialize(
        join_skew_aware(edges, out_weights, ["source"]).select(
            "source", "target", (F.col("weight") / F.col("total")).alias("share")
        )
    )

    def with_score(
        df: DataFrame, column: str, contributions: DataFrame | None
    ) -> DataFrame:
        if contributions is None:
            return df.withColumn("score", F.lit(1 / node_count))
        # Scores sum to 1, so any mass not propagated along an edge is distributed uniformly.
        propagated_mass = contributions.select(F.zeroifnull(F.sum("amount"))).scalar()
        score = (1 - propagated_mass) / node_count + F.zeroifnull("amount")
        return join_skew_aware(
            df, contributions, {column: "target"}, "left"
        ).withColumn("score", score)

    contributions = None
    for _ in range(iterations):
        incoming_mass = F.sum(F.col("score") * F.col("share")) * damping
        contributions = materialize(
            with_score(transitions, "source", contributions)
            .groupBy("target")
            .agg(incoming_mass.alias("amount"))
        )
    return with_score(nodes, node_col, contributions).select(node_col, "score")
