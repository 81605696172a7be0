"""Connected components by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration reseeds a hash and merges every node into its leader: the node with the lowest hash
among itself and its neighbours. This removes a constant fraction of the nodes, so even a long
chain needs only O(log n) iterations, each on a smaller graph. A high-degree node costs a partial
aggregate and a join that Spark can split. Once the graph falls to a size threshold, a single task
finishes it, avoiding the Spark jobs for the remaining iterations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarterbook.operators.execution import materialize
from quarterbook.operators.joins import lookup

EDGES_PER_TASK = 500_000


def connected_components(
    raw_edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each non-isolated ``node`` with a representative member of its ``component``.

    ``raw_edges`` has non-null columns ``a`` and ``b``. Direction and duplicates are ignored.
    """
    edges = _deduplicate_edges(raw_edges)
    contractions = []
    while edges.count() > edges_per_task:
        leaders = _select_leaders(edges, seed=len(contractions))
        contractions.append(leaders)
        edges = _deduplicate_edges(
            _replace_with_leaders(
                _replace_with_leaders(edges, "a", leaders), "b", leaders
            )
        )

    labels = edges.coalesce(1).mapInArrow(
        _label_components_locally, edges.toDF("node", "leader").schema
    )
    for leaders in reversed(contractions):
        labels = _replace_with_leaders(leaders, "leader", labels)
    return materialize(labels.withColumnRenamed("leader", "component"), "components")


def union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return ``roots``, each node's smallest reachable node, after adding edges ``(a, b)``."""
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edges := list(batches):
        endpoints = pa.concat_arrays(
            [batch[column] for column in "ab" for batch in edges]
        ).dictionary_encode()
        nodes = endpoints.dictionary
        roots = union_components(
            np.arange(len(nodes)), *endpoints.indices.to_numpy().reshape(2, -1)
        )
        yield pa.record_batch({"node": nodes, "leader": nodes.take(roots)})


def _deduplicate_edges(raw_edges: DataFrame) -> DataFrame:
    edges = raw_edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(edges.distinct(), "edges")


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours."""
    endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), column).alias("lot"), F.col(column).alias("id")
        )
        for column in "ab"
    ]
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(*endpoints).alias("first"),
        )
        .groupBy("node")
        .agg(F.min("first")["id"].alias("leader"))
    )


def _replace_with_leaders(df: DataFrame, column: str, leaders: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their leaders, leaving unmatched nodes unchanged."""
    mapping = leaders.select(
        F.col("node").alias(column), F.col("leader").alias("moved_to")
    )
    joined = lookup(df, mapping, [column])
    return joined.withColumn(column, F.coalesce("moved_to", column)).drop("moved_to")
