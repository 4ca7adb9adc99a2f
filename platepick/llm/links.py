"""Compute link counts and clusters from candidate groups without materializing all pairs in a group.

Both near-duplicate operators share this pipeline. Exact duplicates are collapsed into one *node*. Each candidate
group is split into bounded-size blocks, and each pair of blocks (a *tile*) is verified by one call to the operator's
exact similarity check. A tile emits one row per linked node with its link count and local component root.

Tiling alone is quadratic on a large group of near-duplicates, so each large group is first assigned a centre. Nodes
within half the distance threshold of that centre form a *clique*: they are all linked by the triangle inequality, so
their links are counted without pairwise comparison. They are still compared with every other node in their groups.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    mode,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from platepick.operators.components import connected_components, label_local_components
from platepick.operators.ranking import top_per_group
from platepick.sources.scratch import materialize

Pairs = tuple[np.ndarray, np.ndarray]

# Groups with more blocks than this get a centre, chosen from a sample. The choice does not affect which links exist.
_LARGE_GROUP_BLOCKS = 4
_CENTRE_SAMPLE_SIZE = 15

_TILE_KEY = ["group", "low", "high"]


class SimilarityMeasure(NamedTuple):
    """An operator's exact similarity check, applied to Arrow tables of nodes.

    ``find_links`` takes a tile and its two block slices, and returns linked row index pairs, smaller index first.
    ``near_centre`` takes nodes and a sample, and flags nodes within half the distance threshold of the sample's centre.
    """

    find_links: Callable[[pa.Table, slice, slice], Pairs]
    near_centre: Callable[[pa.Table, pa.Table], np.ndarray]


def _canonical_sort_key(tiebreaker_col: str) -> Column:
    return struct(
        col("id").isNull().alias("no_id"), "id", col(tiebreaker_col).alias("number")
    )


def assign_row_ids(items: DataFrame) -> DataFrame:
    """Materialize rows that have an ``id`` and a ``digest``, adding a ``number`` that is unique even if ids are not."""
    return materialize(items.withColumn("number", monotonically_increasing_id()))


def collapse_exact_duplicates(items: DataFrame) -> DataFrame:
    """Keep the smallest-id item per non-null digest, with its number as ``node`` and the row count as ``copies``."""
    canonical = min_by(
        struct(*items.drop("digest").columns), _canonical_sort_key("number")
    ).alias("first")
    nodes = (
        items.filter(col("digest").isNotNull())
        .groupBy("digest")
        .agg(canonical, F.count("*").alias("copies"))
    )
    return materialize(
        nodes.select("digest", "copies", "first.*").withColumnRenamed("number", "node")
    )


def mask_to_pairs(mask: np.ndarray, left: slice, right: slice) -> Pairs:
    """Convert a block-by-block boolean mask to row index pairs, excluding symmetric duplicates and self-pairs."""
    first, second = np.nonzero(mask)
    first = first + left.start
    second = second + right.start
    return first[first < second], second[first < second]


def filter_first_shared_group(group: int, groups: np.ndarray, pairs: Pairs) -> Pairs:
    """Keep pairs whose first shared group is ``group``, so a pair that shares several groups is counted once."""
    first, second = pairs
    is_first_shared = np.zeros(len(first), bool)
    for column in groups.T[::-1]:
        group_ids = column[first]
        is_first_shared = np.where(
            group_ids == column[second], group_ids == group, is_first_shared
        )
    return first[is_first_shared], second[is_first_shared]


def _block(n_blocks: Column | str) -> Column:
    return pmod(xxhash64("node"), n_blocks)


def _explode_range(count: Column) -> Column:
    return explode(F.slice(sequence(lit(0), count), 1, count.cast("int")))


def _find_cliques(
    members: DataFrame, memberships: DataFrame, measure: SimilarityMeasure
) -> DataFrame | None:
    """Return ``node``, ``copies`` and ``clique`` for nodes near a large group's centre; None if no group is large."""
    group_sizes = memberships.groupBy("group").agg(ceil(F.sum("load")).alias("blocks"))
    large_groups = materialize(group_sizes.filter(col("blocks") > _LARGE_GROUP_BLOCKS))
    if large_groups.isEmpty():
        return None
    # One set of near-duplicates spans many groups. Map each group to the most common largest group of its members.
    largest = F.max(struct("blocks", "group")).alias("largest")
    by_node = (
        memberships.join(large_groups, "group")
        .groupBy("node")
        .agg(largest, collect_list("group").alias("groups"))
    )
    by_node = materialize(by_node)
    group_mapping = by_node.select("largest", explode("groups").alias("group")).groupBy(
        "group"
    )
    group_mapping = materialize(
        group_mapping.agg(mode("largest", deterministic=True).alias("crowd"))
    )
    assignments = (
        by_node.select("node", "largest.group")
        .join(group_mapping, "group")
        .select("node", "crowd.*")
    )
    candidates = materialize(members.drop("groups").join(assignments, "node"))

    def select_clique_members(block: pa.Table) -> pa.Table:
        nodes = block.filter(block["rank"].is_null())
        sample = block.filter(block["rank"].is_valid()).sort_by("rank")
        clique_nodes = (
            nodes.filter(measure.near_centre(nodes, sample)) if len(nodes) else nodes
        )
        return clique_nodes.select(["node", "copies", "group"]).rename_columns(
            {"group": "clique"}
        )

    samples = top_per_group(
        candidates, ["group"], [xxhash64("node")], _CENTRE_SAMPLE_SIZE
    )
    samples = samples.withColumn("block", _explode_range(col("blocks")))
    blocks = candidates.withColumn("block", _block("blocks")).unionByName(
        samples, allowMissingColumns=True
    )
    schema = "node bigint, copies bigint, clique bigint"
    return materialize(
        blocks.groupBy("group", "block").applyInArrow(select_clique_members, schema)
    )


def _assign_blocks(memberships: DataFrame) -> DataFrame:
    """Return each node's ``clique`` and ``visits``: its group, block and number of blocks to compare with (``meets``).

    The last blocks of a group are reserved for its largest clique and are compared only with the blocks before them.
    """
    subgroups = memberships.groupBy("group", "clique").agg(
        F.count("*").alias("members"), F.sum("load").alias("load")
    )
    largest_clique = F.max(
        when(col("clique").isNotNull(), struct("members", "clique", "load"))
    ).alias("inner")
    groups = subgroups.groupBy("group").agg(
        largest_clique, F.sum("members").alias("members"), F.sum("load").alias("load")
    )
    other_blocks = greatest(ceil(col("load") - zeroifnull("inner.load")), lit(1))
    groups = groups.filter(col("members") > coalesce("inner.members", lit(1)))
    groups = materialize(groups.select("group", "inner", other_blocks.alias("outer")))

    in_largest_clique = col("clique") == col("inner.clique")
    clique_blocks = ceil(zeroifnull("inner.load"))
    block = when(in_largest_clique, col("outer") + _block(clique_blocks)).otherwise(
        _block("outer")
    )
    n_tiles = col("outer") + when(in_largest_clique, 0).otherwise(clique_blocks)
    assignments = collect_list(
        struct("group", block.alias("block"), n_tiles.alias("meets"))
    )
    return (
        memberships.join(groups, "group")
        .groupBy("node", "clique")
        .agg(assignments.alias("visits"))
    )


def _split_batches_by_tile(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[int], pa.RecordBatch]]:
    for batch in batches:
        tile_keys = np.column_stack([batch[name].to_numpy() for name in _TILE_KEY])
        boundaries = np.flatnonzero((tile_keys[1:] != tile_keys[:-1]).any(axis=1)) + 1
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tile_keys[start].tolist(), batch[start:end]


def _summarise_links(tile: pa.Table, pairs: np.ndarray) -> pa.RecordBatch:
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    cliques = tile["clique"].fill_null(0).to_numpy()
    in_clique = tile["clique"].is_valid().to_numpy()
    first, second = pairs = pairs[
        :, ~in_clique[pairs].all(axis=0) | (cliques[pairs[0]] != cliques[pairs[1]])
    ]
    n_links = np.bincount(first, copies[second], len(tile)) + np.bincount(
        second, copies[first], len(tile)
    )
    roots = nodes[label_local_components(pairs, len(tile))]
    return pa.record_batch(
        {"node": nodes, "n_links": n_links.astype(np.int64), "root": roots}
    ).filter(n_links > 0)


def _link_tiles(members: DataFrame, measure: SimilarityMeasure) -> DataFrame:
    # Most tiles have only a few rows, so process them as one sorted stream to avoid a UDF call per tile.
    def verify_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, low, high), parts in groupby(
            _split_batches_by_tile(batches), lambda part: part[0]
        ):
            tile = pa.Table.from_batches([batch for _, batch in parts])
            left_end, right_start = np.searchsorted(
                tile["block"].to_numpy(), [low + 1, high]
            ).tolist()
            pairs = measure.find_links(
                tile, slice(0, left_end), slice(right_start, len(tile))
            )
            if len(pairs[0]):
                yield _summarise_links(tile, np.stack(pairs))

    assignments = members.select(*members.drop("visits").columns, inline("visits"))
    replicated = assignments.withColumn("other", _explode_range(col("meets")))
    tiles = replicated.withColumns(
        {"low": least("block", "other"), "high": greatest("block", "other")}
    )
    ordered = (
        tiles.drop("other", "meets")
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY, "block", "node")
    )
    return ordered.mapInArrow(verify_tiles, "node bigint, n_links bigint, root bigint")


def find_links_in_groups(
    members: DataFrame, measure: SimilarityMeasure, extra_groups: Sequence[Column] = ()
) -> DataFrame:
    """Find all links within the groups, as partial ``node``, ``n_links`` and ``root`` rows to aggregate per node.

    ``members`` must have ``node``, ``copies``, distinct ``groups``, ``load`` (the fraction of a block the node fills)
    and any columns the measure needs. Each column in ``extra_groups`` assigns additional groups that are processed
    in a separate pass: a member is shuffled once per group, so this keeps only one pass's replicas at a time.
    """
    members = materialize(members)

    def explode_memberships(groups: Column) -> DataFrame:
        return members.select("node", "load", explode(groups).alias("group"))

    cliques = _find_cliques(members, explode_memberships(col("groups")), measure)

    def run_pass(groups: Column) -> DataFrame:
        if cliques is None:
            memberships = explode_memberships(groups).withColumn(
                "clique", lit(None).cast("bigint")
            )
        else:
            memberships = explode_memberships(groups).join(
                cliques.drop("copies"), "node", "left"
            )
        return _link_tiles(
            members.drop("groups", "load").join(_assign_blocks(memberships), "node"),
            measure,
        )

    links = run_pass(col("groups"))
    if cliques is not None:
        totals = materialize(
            cliques.groupBy("clique").agg(
                F.sum("copies").alias("all"), F.min("node").alias("root")
            )
        )
        links = links.union(
            cliques.join(totals, "clique").select(
                "node", col("all") - col("copies"), "root"
            )
        )
    return reduce(
        DataFrame.union,
        (materialize(run_pass(groups)) for groups in extra_groups),
        materialize(links),
    )


def assign_clusters(items: DataFrame, nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``n_links``, ``class_id`` (the cluster's smallest id) and ``kept`` (true for one item per cluster)."""
    components = connected_components(
        links.select(col("node").alias("source"), col("root").alias("target"))
    )
    degrees = links.groupBy("node").agg(F.sum("n_links").alias("degree"))
    linked = materialize(
        nodes.select("node", "id").join(degrees, "node").join(components, "node")
    )
    canonical_keys = materialize(
        linked.groupBy("component").agg(
            F.min(_canonical_sort_key("node")).alias("head")
        )
    )
    clustered = nodes.join(
        linked.drop("id").join(canonical_keys, "component"), "node", "left"
    ).select(
        "digest",
        (coalesce("degree", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("head", _canonical_sort_key("node")).alias("head"),
    )
    canonical_key = coalesce("head", _canonical_sort_key("number"))
    return items.join(clustered, "digest", "left").select(
        *items.drop("digest", "number").columns,
        coalesce("n_links", lit(0)).alias("n_links"),
        canonical_key["id"].alias("class_id"),
        (canonical_key["number"] == col("number")).alias("kept"),
    )
