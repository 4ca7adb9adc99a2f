"""Approximate nearest neighbour search over dense vectors, by dot product or cosine, using a tree of cells.

The first ``1 / FAN_OUT`` of the items become cell leaders, and every item is assigned to the leader with the highest
cosine similarity (Chierichetti et al., "Finding near neighbors through cluster pruning", 2007). Leaders are clustered
recursively up to a single root cell. A search descends the tree and probes only the cells of the top-scoring leaders,
so its cost is logarithmic in the number of items. The same code path is used for all input sizes.

Each task processes a *region* of many cells, so a query is shuffled once per probed region rather than once per cell.
The upper levels share one region. A leader belongs to its own cell, so one level's scores are lower bounds for the next.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    rint,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from platepick.functions.arrays import bind, l2_norm
from platepick.operators.dot_products import (
    QUERIES_PER_TILE,
    top_k_from_probes,
    to_vector_matrix,
)
from platepick.operators.ordinals import with_ordinals
from platepick.operators.ranking import top_per_group
from platepick.operators.tiles import search_tiles
from platepick.sources.scratch import materialize

FAN_OUT = 32
DEFAULT_PROBES = 24
DOT_PRODUCT_PROBES = 16
REGION_ITEMS = 1_000_000

_TOP_CELL = 256
_DECIMALS = 9
_ROUTE_BATCH_SIZE = 65_536

# A region is replicated to every tile. Tile size scales with the region so that this many items are shuffled per route.
_ITEMS_PER_ROUTE = 4

# Floating-point summation order can differ between levels for the same score.
_ROUNDING_TOLERANCE = 1e-9


class _TreeLevel(NamedTuple):
    members: DataFrame
    size: int


def _l2_normalize(vector: str) -> Column:
    def divide_by_norm(norm: Column) -> Column:
        return transform(vector, lambda x: zeroifnull(try_divide(x, norm)))

    return bind(l2_norm(vector), divide_by_norm)


def _limit_duplicate_vectors(items: DataFrame, k: int) -> DataFrame:
    """Keep the ``k`` smallest ids among duplicate vectors, since no others can appear in a top-k result."""
    rounded = transform("vector", lambda x: rint(x * 10.0**_DECIMALS))
    return materialize(top_per_group(items, [rounded], ["id"], k).drop("rank"))


def _iter_probed_cells(
    query: np.ndarray, opened: pa.Array, members: pa.Table, vectors: np.ndarray
) -> Iterator[tuple]:
    """Yield the query indices and member indices (by descending norm) of each probed cell in ``members``."""
    leaders = members["leader"].unique()
    member_cells, probed_cells = (
        pc.index_in(ids, leaders).fill_null(-1).to_numpy()
        for ids in (members["leader"], opened)
    )
    member_order = np.lexsort((-np.linalg.norm(vectors, axis=1), member_cells))
    probe_order = np.argsort(probed_cells, kind="stable")
    cell_ids = np.arange(len(leaders) + 1)
    member_offsets = np.searchsorted(member_cells[member_order], cell_ids)
    probe_offsets = np.searchsorted(probed_cells[probe_order], cell_ids)
    for cell in np.flatnonzero(np.diff(probe_offsets)):
        yield query[
            probe_order[probe_offsets[cell] : probe_offsets[cell + 1]]
        ], member_order[member_offsets[cell] : member_offsets[cell + 1]]


def _descend_tile(
    routes: pa.Table, members: pa.Table, widths: Sequence[int]
) -> pa.Table:
    """Run a beam search from each route's ``leaders``, with one beam width per ``level``."""
    levels = [
        members.filter(pc.field("level") == depth).sort_by("id")
        for depth in range(len(widths))
    ]
    results = []
    for start in range(0, len(routes), _ROUTE_BATCH_SIZE):
        batch = routes.slice(start, _ROUTE_BATCH_SIZE)
        queries = to_vector_matrix(batch)
        thresholds = batch["floor"].to_numpy()
        leaders = batch["leaders"].combine_chunks()
        query_idx = leaders.value_parent_indices().to_numpy()
        ids = leaders.flatten()
        for level, width, next_width in zip(levels, widths, [*widths[1:], 1]):
            vectors = to_vector_matrix(level)
            thresholds = thresholds - _ROUNDING_TOLERANCE * (1 + np.abs(thresholds))
            query_idx, item_idx, scores = top_k_from_probes(
                queries,
                thresholds,
                vectors,
                _iter_probed_cells(query_idx, ids, level, vectors),
                width,
            )
            ids = level["id"].take(item_idx).combine_chunks()
            offsets = np.searchsorted(query_idx, np.arange(len(batch) + 1))
            thresholds = np.full(len(batch), -np.inf)
            full_beams = np.flatnonzero(np.diff(offsets) >= next_width)
            thresholds[full_beams] = scores[offsets[full_beams] + next_width - 1]
        top_hits = pa.ListArray.from_arrays(
            offsets, pa.StructArray.from_arrays([scores, ids], ["score", "item_id"])
        )
        results.append(pa.table({"id": batch["id"], "best": top_hits}))
    return pa.concat_tables(results)


def _search_routes(
    routes: DataFrame,
    levels: Sequence[_TreeLevel],
    vector_col: str,
    widths: Sequence[int],
    regions: int,
) -> DataFrame:
    """Hash-partition the cells into ``regions`` and return each route's ``best`` items per tile."""

    def get_region(leader: Column) -> Column:
        return pmod(xxhash64(leader), lit(regions))

    region_routes = routes.withColumn(
        "region", explode(array_distinct(transform("leaders", get_region)))
    )
    region_routes = region_routes.withColumn(
        "leaders",
        F.filter("leaders", lambda leader: get_region(leader) == col("region")),
    )
    columns = [
        get_region(col("leader")).alias("region"),
        "leader",
        "id",
        col(vector_col).alias("vector"),
    ]
    members = [
        level.members.select(*columns, lit(depth).alias("level"))
        for depth, level in enumerate(levels)
    ]
    routes_per_tile = max(
        min(levels[-1].size, REGION_ITEMS) // _ITEMS_PER_ROUTE, QUERIES_PER_TILE
    )
    search = partial(_descend_tile, widths=widths)
    schema = "id string, best array<struct<score double, item_id string>>"
    return search_tiles(
        region_routes,
        reduce(DataFrame.union, members),
        ["region"],
        search,
        schema,
        routes_per_tile,
        REGION_ITEMS,
    )


def _merge_tile_results(tile_results: DataFrame, k: int) -> DataFrame:
    """Merge the per-tile results into a single top-k list for each query."""
    hits = flatten(collect_list("best"))
    sorted_hits = sort_array(
        transform(
            hits, lambda hit: struct((-hit.score).alias("order"), hit.alias("hit"))
        )
    )
    return tile_results.groupBy("id").agg(
        F.slice(sorted_hits["hit"], 1, k).alias("best")
    )


def _search_tree(
    queries: DataFrame,
    levels: Sequence[_TreeLevel],
    vector_col: str,
    k: int,
    probes: int,
) -> DataFrame:
    """Return each query's top ``k`` leaf items by dot product with their ``vector_col``."""
    widths = [max(probes, k)] * (len(levels) - 1) + [k]
    neg_inf = lit(-math.inf)
    num_upper_levels = sum(
        size <= REGION_ITEMS for size in accumulate(level.size for level in levels)
    )
    routes = queries.select(
        "id", "vector", lit([""]).alias("leaders"), neg_inf.alias("floor")
    )
    results = _search_routes(
        routes,
        levels[:num_upper_levels],
        vector_col,
        widths[:num_upper_levels],
        regions=1,
    )
    for level, width in zip(levels[num_upper_levels:], widths[num_upper_levels:]):
        threshold = coalesce(get("best.score", width - 1), neg_inf)
        top_leaders = results.select("id", "best.item_id", threshold).toDF(
            "id", "leaders", "floor"
        )
        routes = materialize(top_leaders.join(queries, "id"))
        results = _merge_tile_results(
            _search_routes(
                routes,
                [level],
                vector_col,
                [width],
                math.ceil(level.size / REGION_ITEMS),
            ),
            width,
        )
    hits = results.select(
        col("id").alias("query_id"), posexplode("best").alias("place", "hit")
    )
    return hits.select(
        "query_id", (col("place") + 1).alias("rank"), "hit.item_id", "hit.score"
    )


def _build_tree(
    items: DataFrame, leader_order: Sequence[Column | str], probes: int
) -> list[_TreeLevel]:
    """Build the tree levels from the root down, assigning each item a ``leader`` in the parent level."""
    ranked = with_ordinals(
        items.withColumn("direction", _l2_normalize("vector")), leader_order
    )
    sizes = [count := ranked.count(), math.ceil(count / FAN_OUT)]
    while sizes[-1] > _TOP_CELL:
        sizes.append(math.ceil(sizes[-1] / FAN_OUT))
    root_size = sizes.pop()
    levels = [
        _TreeLevel(
            ranked.filter(col("ordinal") <= root_size).withColumn("leader", lit("")),
            root_size,
        )
    ]
    for size in reversed(sizes):
        members = ranked.filter(col("ordinal") <= size)
        nearest = _search_tree(
            members.select("id", col("direction").alias("vector")),
            levels,
            "direction",
            1,
            probes,
        )
        assigned = members.join(
            nearest.select("query_id", "item_id").toDF("id", "leader"), "id"
        )
        # Assign each leader to its own cell so that no cell is empty and a search always returns enough items.
        is_leader = col("ordinal") <= math.ceil(size / FAN_OUT)
        leader = when(is_leader, col("id")).otherwise(col("leader"))
        levels.append(
            _TreeLevel(materialize(assigned.withColumn("leader", leader)), size)
        )
    return levels


def approx_top_k_dot_products(
    queries: DataFrame, items: DataFrame, k: int, probes: int = DOT_PRODUCT_PROBES
) -> DataFrame:
    """Return each query's approximate top ``k`` items as ``query_id``, ``rank``, ``item_id`` and ``score``.

    Both inputs have ``id`` and ``vector`` columns. The score is the exact dot product. Items with the largest norms
    are the leaders, since an item rarely scores much higher than one with a larger norm and a similar direction.
    Increasing ``probes`` improves recall.
    """
    tree = _build_tree(
        _limit_duplicate_vectors(items, k), [l2_norm("vector").desc(), "id"], probes
    )
    return _search_tree(queries, tree, "vector", k, probes)


def cosine_neighbours(
    vectors: DataFrame, k: int, probes: int = DEFAULT_PROBES
) -> DataFrame:
    """Return each vector's approximate ``k`` nearest neighbours as ``query_id``, ``rank``, ``item_id`` and ``score``.

    The input has ``id`` and ``vector`` columns. Self-matches are excluded. The score is the exact cosine similarity,
    or 0 for a zero vector. Increasing ``probes`` improves recall.
    """
    unit_vectors = materialize(
        vectors.select("id", _l2_normalize("vector").alias("vector"))
    )
    tree = _build_tree(
        _limit_duplicate_vectors(unit_vectors, k + 1), [xxhash64("id"), "id"], probes
    )
    neighbours = _search_tree(unit_vectors, tree, "vector", k + 1, probes).filter(
        col("query_id") != col("item_id")
    )
    ranked = top_per_group(neighbours, ["query_id"], [desc("score"), "item_id"], k)
    return ranked.select("query_id", "rank", "item_id", "score")
