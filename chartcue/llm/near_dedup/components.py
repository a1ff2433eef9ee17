"""Connected components: union-find within bounded edge groups, then contraction across groups."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartcue.llm.runtime import map_groups, materialize
from chartcue.operators.graphs import with_component
from chartcue.operators.joins import join_skew_aware


def _find_local_roots(links: pa.Table) -> pa.RecordBatch:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for a, b in zip(links["a"].to_numpy().tolist(), links["b"].to_numpy().tolist()):
        min_root, max_root = sorted((find_root(a), find_root(b)))
        parents[max_root] = min_root
    nodes = list(parents)
    return pa.record_batch(
        {"node": np.array(nodes), "root": np.array(list(map(find_root, nodes)))}
    )


def find_connected_components(
    links: DataFrame, links_per_group: int = 500_000
) -> DataFrame:
    """Return each `node` with its `component`, identified by one of the component's nodes.

    `links` must be a materialized edge list with columns `a` and `b`. Each group of edges is
    contracted in a single task. A node that appears in several groups connects their local roots,
    and only these cross-group edges go through the iterative distributed algorithm.
    """
    n_groups = links.count() // links_per_group + 1
    grouped_edges = links.withColumn("group", F.pmod(F.hash("a", "b"), F.lit(n_groups)))
    roots = materialize(
        map_groups(grouped_edges, "group", _find_local_roots, "node long, root long")
    )
    if n_groups == 1:
        return roots.withColumnRenamed("root", "component")
    min_roots = roots.groupBy("node").agg(F.min("root").alias("least_root"))
    root_edges = join_skew_aware(roots, min_roots, ["node"]).select(
        "root", "least_root"
    )
    return with_component(min_roots, "least_root", root_edges).select(
        "node", "component"
    )
