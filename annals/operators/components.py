"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The iteration count grows logarithmically with graph size rather than with graph diameter. Before each
step, every task also contracts its own partition's edges locally, which eliminates most iterations.
"""

import itertools
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from annals.operators.skew import salted_join
from annals.runtime import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Limit the number of Arrow batches contracted at once to bound memory usage per task.
_BATCHES_PER_CONTRACTION = 200


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum id in its component.

    Roots and isolated nodes are omitted from the result.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = pairs.selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    for step in itertools.cycle([_large_star, _small_star]):
        edges = checkpoint(
            edges.distinct().mapInArrow(_contract_edges, edges.schema.toNullable())
        )
        if _is_star_forest(edges):
            return edges
        edges = step(edges)


def _min_roots(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key)).agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's minimum neighbour, if it is smaller."""
    joined_df = salted_join(edges, _min_roots(edges, "root"), ["root"], "left")
    return joined_df.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = salted_join(edges, _min_roots(edges, "node"), ["node"])
    return joined_df.selectExpr("IF(root = least, node, root) AS node", "least AS root")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every ``node`` has exactly one edge and no ``root`` has a parent."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_node)")
    degrees = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_node) AND count(*) > 1 AS unsettled")
    )
    return degrees.filter("unsettled").isEmpty()


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each chunk of edges into stars with the same connectivity, using union-find."""
    for chunk in itertools.batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(chunk)
        ids = pc.unique(
            pa.chunked_array([*edges["node"].chunks, *edges["root"].chunks])
        ).sort()
        src, dst = (
            pc.index_in(edges[column], ids).to_numpy() for column in ("node", "root")
        )
        parent = np.arange(len(ids))
        while (parent[src] != parent[dst]).any():
            endpoint_roots = parent[src], parent[dst]
            np.minimum.at(
                parent, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots)
            )
            while (parent != parent[parent]).any():
                parent = parent[parent]
        non_roots = np.flatnonzero(parent != np.arange(len(ids)))
        yield pa.record_batch(
            [ids.take(non_roots), ids.take(parent[non_roots])], ["node", "root"]
        )
