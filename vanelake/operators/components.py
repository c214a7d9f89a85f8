"""Connected components by iterative graph contraction.

This follows Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020),
except that each task first computes the local components of its own edges.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vanelake.storage import materialize

# Number of Arrow batches a task holds in memory at once (one million edges by default).
_BATCHES_IN_MEMORY = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated ``node`` with a representative node of its ``component``.

    ``edges`` has string or integer columns ``a`` and ``b``. Each iteration merges every node into
    the lowest-hash node that any task found connected to it, shrinking the graph by a constant
    factor regardless of topology. The iteration count is therefore logarithmic and the total work
    linear. Representatives are chosen by aggregation, so high-degree nodes need no adjacency list.
    """
    mappings = []
    edges = _normalize_edges(edges)
    while not edges.isEmpty():
        star_edges = materialize(_contract_local_components(edges, salt=len(mappings)))
        min_hash_node = F.min_by(
            "b", F.struct(F.xxhash64(F.lit(len(mappings)), "b"), "b")
        )
        roots = star_edges.groupBy(F.col("a").alias("node")).agg(
            min_hash_node.alias("component")
        )
        mappings.append(materialize(roots))
        edges = _normalize_edges(
            _relabel(_relabel(star_edges, "a", mappings[-1]), "b", mappings[-1])
        )

    labels = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        labels = _relabel(mapping, "component", labels)
    return labels


def with_component(df: DataFrame, node_col: str, labels: DataFrame) -> DataFrame:
    """Add the ``component`` label for ``node_col``, defaulting to the node itself."""
    return _relabel(df.withColumn("component", F.col(node_col)), "component", labels)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(ordered.filter(F.col("a") != F.col("b")).distinct())


def _contract_local_components(edges: DataFrame, salt: int) -> DataFrame:
    """Link each node ``a`` to the lowest-hash node ``b`` reachable within each chunk of edges."""

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while chunk := list(islice(batches, _BATCHES_IN_MEMORY)):
            endpoints = pa.Table.from_struct_array(
                pc.list_flatten(pa.Table.from_batches(chunk)["ends"])
            )
            nodes = endpoints.sort_by("hash")["node"].unique()
            a, b = pc.index_in(endpoints["node"], nodes).to_numpy().reshape(-1, 2).T
            roots = np.arange(len(nodes))
            while (a != b).any():
                np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
                while (roots != roots[roots]).any():
                    roots = roots[roots]
                a, b = roots[a], roots[b]
            yield pa.record_batch({"a": nodes, "b": nodes.take(roots)})

    hashed = (
        F.struct(
            F.xxhash64(F.lit(salt), endpoint).alias("hash"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    )
    return edges.select(F.array(*hashed).alias("ends")).mapInArrow(
        contract, edges.schema
    )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    mapping = labels.select(
        F.col("node").alias("_from"), F.col("component").alias("_to")
    )
    joined = df.join(mapping, F.col(column) == F.col("_from"), "left")
    return joined.withColumn(column, F.coalesce("_to", column)).drop("_from", "_to")
