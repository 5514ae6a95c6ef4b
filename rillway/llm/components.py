"""Connected components of an edge list with 64-bit node ids."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillway.plans.lineage import materialize
from rillway.plans.skew import skew_join

EDGES_PER_TASK = 250_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` in the materialized edges ``(a, b)`` with its component's representative node as ``label``.

    The graph is contracted iteratively: each node merges into its minimum neighbour under some ordering, and
    self-loops are dropped. A pseudo-random ordering removes a constant fraction of nodes even on a long chain, so
    the iteration count is logarithmic. Once at most ``edges_per_task`` edges remain, one task runs union-find on them.
    """
    label_maps: list[DataFrame] = []
    while edges.count() > edges_per_task:
        label_maps.append(materialize(_find_min_neighbours(edges, len(label_maps))))
        edges = materialize(_contract_edges(edges, label_maps[-1]))
    labels = edges.repartition(1).mapInArrow(
        _label_components_locally, "node long, label long"
    )
    for label_map in reversed(label_maps):
        final_labels = materialize(labels).toDF("label", "final")
        labels = skew_join(label_map, final_labels, ["label"], "left").select(
            "node", F.coalesce("final", "label").alias("label")
        )
    return labels


def union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Run vectorised union-find in place. On entry and exit, ``roots`` maps each element to its set's smallest member."""
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the minimum of itself and its neighbours.

    Even iterations order by node id rather than by hash, which collapses a star around its smallest node in one pass.
    """

    def sort_key(node_col: str) -> Column:
        return (
            F.xxhash64(F.lit(iteration), node_col) if iteration % 2 else F.col(node_col)
        )

    endpoints = edges.select(F.explode(F.array("a", "b")).alias("node"), "a", "b")
    endpoints = endpoints.withColumn(
        "label", F.when(sort_key("a") < sort_key("b"), F.col("a")).otherwise(F.col("b"))
    )
    return endpoints.groupBy("node").agg(
        F.min_by("label", sort_key("label")).alias("label")
    )


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = (
            skew_join(edges, labels.toDF(endpoint, "label"), [endpoint])
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _label_components_locally(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if edge_arrays := [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]:
        nodes, node_idx = np.unique(np.hstack(edge_arrays), return_inverse=True)
        roots = np.arange(len(nodes))
        union_pairs(roots, *node_idx.reshape(2, -1))
        yield pa.record_batch({"node": nodes, "label": nodes[roots]})
