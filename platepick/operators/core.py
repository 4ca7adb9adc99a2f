"""The k-core of a bipartite graph: the most edges such that every node keeps at least k of them.

The edges are written once. What changes from pass to pass is the far smaller table of ``degrees``, which has the
``side`` (0 or 1), ``node`` and ``degree`` of every node that is still there.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, least, lit, posexplode, zeroifnull

from platepick.sources.scratch import materialize

# Most graphs settle within this many passes. One that does not has long chains of barely supported nodes.
PLAIN_PASSES = 6
EDGES_PER_TASK = 1_000_000

_NODE_KEY = ["side", "node"]


def _with_degrees(edges: DataFrame, degrees: DataFrame, ends: list[str]) -> DataFrame:
    for side, end in enumerate(ends):
        edges = edges.join(
            degrees.filter(col("side") == side).drop("side").toDF(end, f"{end}_degree"),
            end,
        )
    return edges


def _peel_partition(
    batches: Iterator[pa.RecordBatch], ends: list[str], k: int
) -> Iterator[pa.RecordBatch]:
    """The nodes that must go even if all the edges that this task does not see were to stay."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    nodes = [edges[end].dictionary_encode().indices.to_numpy() for end in ends]
    spare = [edges[f"{end}_degree"].to_numpy() - k for end in ends]
    doomed, before = np.zeros(len(edges), bool), -1
    while doomed.sum() > before:
        failing = [
            np.bincount(node[doomed], minlength=len(edges))[node] > slack
            for node, slack in zip(nodes, spare)
        ]
        doomed, before = failing[0] | failing[1], doomed.sum()
    for side, end in enumerate(ends):
        failed = edges[end].filter(failing[side]).unique()
        yield pa.record_batch(
            {"side": np.full(len(failed), side, np.int32), "node": failed}
        )


def _with_local_peeling(
    edges: DataFrame, degrees: DataFrame, ends: list[str], k: int
) -> DataFrame:
    """Give degree 0 to the nodes that are bound to go in later passes."""
    is_fragile = least(*[f"{end}_degree" for end in ends]) < 2 * k
    fragile = materialize(
        _with_degrees(edges.select(*ends), degrees, ends).filter(is_fragile)
    )
    pieces = fragile.repartition(fragile.count() // EDGES_PER_TASK + 1, *ends)
    doomed = pieces.mapInArrow(
        partial(_peel_partition, ends=ends, k=k), degrees.select(*_NODE_KEY).schema
    )
    both = degrees.union(doomed.withColumn("degree", lit(0)))
    return materialize(both.groupBy(*_NODE_KEY).agg(F.min("degree").alias("degree")))


def bipartite_core(edges: DataFrame, ends: Sequence[str], k: int) -> DataFrame:
    """The core of edges that are unique by their two ``ends`` columns, with ``<end>_degree`` counted within it.

    Each pass drops the nodes with too few edges, and there is no limit on passes. A chain would lose one link
    per pass, so after a few passes the tasks also follow the collapse through the weakly supported nodes.
    """
    ends, edges = list(ends), materialize(edges)
    seen_from_nodes = edges.select(*ends, posexplode(array(*ends)).alias(*_NODE_KEY))
    degrees = materialize(
        seen_from_nodes.groupBy(*_NODE_KEY).agg(F.count("*").alias("degree"))
    )
    is_weak = col("degree") < k
    other_side = 1 - col("side")
    for passes in count():
        if degrees.filter(is_weak).isEmpty():
            return _with_degrees(edges, degrees, ends)
        if passes >= PLAIN_PASSES:
            degrees = _with_local_peeling(edges, degrees, ends, k)
        # Written down, the few weak nodes of a late pass are seen to be few, and the edges need no shuffle.
        weak = materialize(degrees.filter(is_weak))
        losses = (
            seen_from_nodes.join(weak, _NODE_KEY, "left_semi")
            .groupBy(other_side.alias("side"), array(*ends)[other_side].alias("node"))
            .agg(F.count("*").alias("lost"))
        )
        remaining = degrees.filter(~is_weak).join(losses, _NODE_KEY, "left")
        degrees = materialize(
            remaining.select(
                *_NODE_KEY, (col("degree") - zeroifnull("lost")).alias("degree")
            )
        )
