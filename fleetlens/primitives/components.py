"""Connected components of a graph of any size and diameter.

Implements the alternating large-star/small-star algorithm from Kiveris et al., "Connected
Components in MapReduce and Beyond" (2014). The edge count never increases, and the number of iterations is
logarithmic in the component size. Before each iteration, every task also contracts its local batch of
edges, which resolves small components without a shuffle.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.primitives.joins import lookup_join
from fleetlens.storage import materialize, release


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute components as ``(node, root)`` rows from a two-column DataFrame of undirected edges.

    ``root`` is the smallest node in the component. Roots have no row of their own.
    """
    current = materialize(
        _contract_edges_per_batch(
            edges.toDF("node", "root").where("node != root").distinct()
        )
    )
    while not _is_star_forest(current):
        prev = current
        current = materialize(
            _contract_edges_per_batch(_small_star(_large_star(current)).distinct())
        )
        release(prev)
    return current


def _contract_edges_per_batch(edges: DataFrame) -> DataFrame:
    """Replace the edges in each Arrow batch with edges to the smallest node of each batch-local component."""

    def contract_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            endpoint_codes, nodes = pd.factorize(
                pd.concat([batch["node"], batch["root"]]), sort=True
            )
            left, right = endpoint_codes.reshape(2, -1)
            root = np.arange(len(nodes))
            while (root[left] != root[right]).any():
                np.minimum.at(
                    root,
                    np.maximum(root[left], root[right]),
                    np.minimum(root[left], root[right]),
                )
                while (root != root[root]).any():
                    root = root[root]
            non_roots = np.flatnonzero(root != np.arange(len(nodes)))
            yield pd.DataFrame(
                {"node": nodes[non_roots], "root": nodes[root[non_roots]]}
            )

    return edges.mapInPandas(contract_batches, edges.schema)


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (vertex, points)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg(F.expr("bool_or(points) AND count(*) > 1 AS open"))
        .where("open")
        .isEmpty()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours.

    Edges always point from the larger node to the smaller, so only outgoing edges are needed to find that minimum.
    """
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("least"))
        .withColumnRenamed("node", "root")
    )
    return lookup_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    neighbour_edges = (
        lookup_join(edges, min_neighbours, ["node"])
        .where("root != least")
        .select("root", "least")
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "root")
