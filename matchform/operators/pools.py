"""Team pools: connected components of the graph with teams as nodes and matches as edges."""

from collections.abc import Hashable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.operators.keyed import null_safe_join
from matchform.schema import TEAM_COLUMNS
from matchform.sources.scratch import Materializer, Steps, materialize

# Switch to single-task union-find once contraction leaves at most this many edges.
UNION_FIND_MAX_EDGES = 100_000


def connected_components(
    edges: DataFrame,
    finishing_links: int = UNION_FIND_MAX_EDGES,
    keep: Materializer = materialize,
) -> DataFrame:
    """Return each ``node`` and its ``component`` from an edge list with two columns of the same type.

    A null endpoint creates no connection.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the neighbour
    with the smallest hash. The expected number of iterations is logarithmic regardless of graph diameter, and
    each is an aggregation and two joins, so a high-degree node's edges are never collected in one task.
    """
    with Steps() as steps:
        return keep(
            _contract_graph(
                steps,
                steps.keep(_to_undirected_edges(edges).dropna()),
                finishing_links,
                depth=0,
            )
        )


def _to_undirected_edges(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.least(*edges.columns).alias("a"), F.greatest(*edges.columns).alias("b")
    ).distinct()


def _contract_graph(
    steps: Steps, edges: DataFrame, finishing_links: int, depth: int
) -> DataFrame:
    priorities = (
        F.struct(F.xxhash64(F.lit(depth), col).alias("draw"), F.col(col).alias("name"))
        for col in "ab"
    )
    endpoints = edges.select(
        F.least(*priorities).alias("best"), F.explode(F.array("a", "b")).alias("node")
    )
    leaders = steps.keep(
        endpoints.groupBy("node").agg(F.min("best")["name"].alias("leader"))
    )

    joined = edges
    for col in "ab":
        joined = null_safe_join(joined, leaders.toDF(col, f"{col}_leader"), [col])
    contracted = steps.keep(
        _to_undirected_edges(
            joined.select("a_leader", "b_leader").filter("a_leader <> b_leader")
        )
    )
    steps.release(edges)
    if contracted.count() <= finishing_links:
        components = contracted.coalesce(1).mapInArrow(_union_find, contracted.schema)
    else:
        components = steps.keep(
            _contract_graph(steps, contracted, finishing_links, depth + 1)
        )
    labelled = null_safe_join(
        leaders, components.toDF("leader", "component"), ["leader"]
    )
    return labelled.selectExpr("node", "coalesce(component, leader) AS component")


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run union-find over batches of edges, mapping each node to the root of its component."""
    parent: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parent.setdefault(node, node) != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist()):
            parent[find_root(a)] = find_root(b)
    if parent:
        yield pa.record_batch(
            [list(parent), [find_root(node) for node in parent]], schema=batch.schema
        )


def team_pools(
    matches: DataFrame, finishing_links: int = UNION_FIND_MAX_EDGES
) -> DataFrame:
    """Return each team's pool and pool size. A pool is named after the team that sorts first."""
    components = connected_components(matches.select(*TEAM_COLUMNS), finishing_links)
    pools = components.groupBy("component").agg(
        F.min("node").alias("pool"), F.count("*").alias("pool_size")
    )
    return null_safe_join(components, pools, ["component"]).selectExpr(
        "node AS team", "pool", "pool_size"
    )
