"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020).

Each pass merges every node into the neighbour with the lowest hash, which shrinks any graph, including long
chains, by a constant factor. Once the edge count is small enough, a single task labels the remaining graph.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from platepick.sources.scratch import materialize

TASK_EDGES = 100_000


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, normalise edge direction and deduplicate."""
    non_loop_edges = edges.filter(col("source") != col("target"))
    endpoints = ("source", "target")
    return materialize(
        non_loop_edges.select(
            least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
        ).distinct()
    )


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction pass, returning each node's ``label`` and the remaining edges between labels."""

    def hash_node(endpoint: str):
        return struct(
            xxhash64(lit(seed), endpoint).alias("hash"), col(endpoint).alias("label")
        )

    candidate_labels = edges.select(
        explode(array("source", "target")).alias("node"),
        least(hash_node("source"), hash_node("target")).alias("offer"),
    )
    labels = materialize(
        candidate_labels.groupBy("node").agg(F.min("offer").label.alias("label"))
    )
    for endpoint in ("source", "target"):
        edges = (
            edges.join(labels.toDF(endpoint, "label"), endpoint)
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return labels, _simplify_edges(edges)


def label_local_components(edges: np.ndarray, num_nodes: int) -> np.ndarray:
    """Label each node of a small in-memory graph with the smallest node index in its component.

    ``edges`` has shape ``(2, num_edges)`` and holds node indices in ``range(num_nodes)``.
    """
    labels = np.arange(num_nodes)
    while (edges[0] != edges[1]).any():
        np.minimum.at(labels, edges.max(axis=0), edges.min(axis=0))
        while (labels[labels] != labels).any():
            labels = labels[labels]
        edges = labels[edges]
    return labels


def _label_remaining_nodes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    batches = list(batches)
    if not batches:
        return
    endpoints = pa.concat_arrays(
        [batch[name] for name in ("source", "target") for batch in batches]
    ).dictionary_encode()
    labels = label_local_components(
        endpoints.indices.to_numpy().reshape(2, -1), len(endpoints.dictionary)
    )
    yield pa.record_batch(
        {"node": endpoints.dictionary, "label": endpoints.dictionary.take(labels)}
    )


def connected_components(
    edges: DataFrame, max_local_edges: int = TASK_EDGES
) -> DataFrame:
    """Find the connected components of a graph with ``source`` and ``target`` edge columns.

    Returns each ``node`` that is linked to another node, and its ``component``, identified by its smallest node.
    """
    edges, labels_by_pass = _simplify_edges(edges), []
    while edges.count() > max_local_edges:
        labels, edges = _contract_graph(edges, seed=len(labels_by_pass))
        labels_by_pass.append(labels)
    final_labels = materialize(
        edges.coalesce(1).mapInArrow(
            _label_remaining_nodes, edges.toDF("node", "label").schema
        )
    )
    for labels in reversed(labels_by_pass):
        joined = labels.join(final_labels.toDF("label", "final_label"), "label", "left")
        final_labels = materialize(
            joined.select("node", coalesce("final_label", "label").alias("label"))
        )
    component_ids = materialize(
        final_labels.groupBy("label").agg(F.min("node").alias("component"))
    )
    return final_labels.join(component_ids, "label").select("node", "component")
