"""Connected components of a graph with integer node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderstar.operators.joins import lookup_join
from orderstar.sources.scratch import materialize_as_parquet

EDGE_SCHEMA = "node bigint, parent bigint"
EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root ``node`` to ``parent``, the smallest id in its connected component.

    ``edges`` is a materialized table of ``node`` and a smaller ``parent``. Each iteration contracts
    every partition into star graphs, then applies pointer jumping, which halves long paths. To
    avoid skew, high-degree nodes are salted in that join, and the edges are then repartitioned by
    their larger endpoint.
    """
    num_partitions = edges.count() // links_per_task + 1
    edges = edges.coalesce(num_partitions)
    while True:
        edges = materialize_as_parquet(
            edges.mapInArrow(_contract_partition, EDGE_SCHEMA)
        )
        child_roles = edges.selectExpr("node AS id", "1 AS parents", "0 AS is_parent")
        roles = child_roles.union(edges.selectExpr("parent", "0", "1")).groupBy("id")
        if (
            not roles.agg(F.expr("sum(parents) + max(is_parent) AS n"))
            .filter("n > 1")
            .count()
        ):
            return edges
        edges = shortcut_to_grandparents(edges).repartition(num_partitions, "node")


def shortcut_to_grandparents(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's own smallest parent, if it has one."""
    grandparents = (
        edges.groupBy("node").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.selectExpr("node", "coalesce(grandparent, parent) AS parent")


def build_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.Table:
    """Build a minimal edge list that links each non-root id to the smallest in its component."""
    ids, inverse = np.unique(np.concatenate((src_ids, dst_ids)), return_inverse=True)
    endpoints = inverse.reshape(2, -1)
    roots = np.arange(len(ids))
    while (roots[endpoints[0]] != roots[endpoints[1]]).any():
        np.minimum.at(roots, roots[endpoints].max(axis=0), roots[endpoints].min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    is_child = roots != np.arange(len(ids))
    return pa.table({"node": ids[is_child], "parent": ids[roots[is_child]]})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batches := list(batches):
        edges = pa.Table.from_batches(batches)
        yield from build_star_edges(
            edges["node"].to_numpy(), edges["parent"].to_numpy()
        ).to_batches()
