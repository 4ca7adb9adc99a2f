"""Exact searches by dot product that never form all pairs of queries and items.

An item cannot score more than its length times the query's (Teflioudi, Gemulla and Mykytiuk, "LEMP", 2015).
So items are searched from the longest down: the first band of them gives every query a score to beat, and a
query visits a later band only if that band's longest item could still beat it. Each task prunes likewise.

Queries have a unique ``id`` and a ``vector``. Items have a string ``id`` and a ``vector``. Both may carry ``scope``
columns, and then a query sees only the items of its own scope.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    floor,
    lit,
    log2,
    struct,
)

from platepick.functions.arrays import l2_norm
from platepick.operators.ordinals import with_group_ordinals
from platepick.operators.ranking import top_per_group
from platepick.operators.tiles import search_tiles
from platepick.sources.scratch import materialize

# A task prunes its own band, so bands are as large as a task can easily hold.
ITEMS_PER_BAND = 1_000_000
QUERIES_PER_TILE = 8192

# Every tile gets its own copy of a band. Tiles grow with the band, so that this many items are sent per query.
_ITEMS_PER_QUERY = 4

# Scores that agree to this many decimals are ties, whatever order their terms were summed in.
_DECIMALS = 12
_TIE_TOLERANCE = 10.0**-_DECIMALS
_QUERY_BATCH_SIZE = 256
_PROBE_BATCH_SIZE = 1024
_INITIAL_ITEM_BATCH_SIZE = 256
_BATCHES_PER_CHUNK = 32


def ranks_before(score, item_id, target_score, target_id):
    """Whether an item ranks before a target, by score and then id. Works on columns and on NumPy arrays."""
    return (score > target_score + _TIE_TOLERANCE) | (
        (score >= target_score - _TIE_TOLERANCE) & (item_id < target_id)
    )


def _split_into_norm_bands(
    items: DataFrame, scope: list[str], band_items: int
) -> tuple[DataFrame, DataFrame | None, int]:
    """The longest items of each scope; the others, if any, in bands that double in size; and the queries per tile."""
    largest = items.groupBy(*scope).count().agg(F.max("count")).first()[0] or 0
    tile_queries = max(
        min(largest, ITEMS_PER_BAND) // _ITEMS_PER_QUERY, QUERIES_PER_TILE
    )
    if largest <= band_items:
        return items, None, tile_queries
    placed = with_group_ordinals(
        items.withColumn("length", l2_norm("vector")), scope, [desc("length"), "id"]
    )
    banded = placed.withColumn(
        "band", floor(log2((col("ordinal") - 1) / band_items + 1))
    )
    return (
        banded.filter(col("band") == 0).select(*items.columns),
        banded.filter(col("band") > 0),
        tile_queries,
    )


def _join_candidate_bands(
    queries: DataFrame, later_items: DataFrame, scope: list[str]
) -> DataFrame:
    """Each query once for every later band that could hold a score of at least its ``floor``."""
    longest = later_items.groupBy(*scope, "band").agg(F.max("length").alias("length"))
    bands = materialize(
        longest.groupBy(*scope).agg(
            collect_list(struct("band", "length")).alias("bands")
        )
    )
    informed = (
        queries.join(bands, scope)
        if scope
        else queries.withColumn("bands", bands.scalar())
    )
    reachable = F.filter(
        "bands",
        lambda band: band.length * l2_norm("vector")
        >= col("floor") - 2 * _TIE_TOLERANCE,
    )
    return informed.select(*queries.columns, explode(reachable.band).alias("band"))


def _collect_within_partitions(rows: DataFrame, name: str) -> DataFrame:
    """Gather one column into lists by the other columns. Nothing is shuffled, so a key may get several lists."""
    keys = rows.drop(name).columns

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        while some := list(islice(batches, _BATCHES_PER_CHUNK)):
            lists = (
                pa.Table.from_batches(some)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "list")])
            )
            yield from lists.select([*keys, f"{name}_list"]).rename_columns(
                [*keys, name]
            ).to_batches()

    return rows.mapInArrow(
        gather, rows.select(*keys, array(name).alias(name)).schema.toNullable()
    )


def top_k_per_tile(
    queries: DataFrame,
    items: DataFrame,
    cell: Sequence[str],
    tile_queries: int,
    carried: Sequence[str] = (),
    barred: DataFrame | None = None,
) -> DataFrame:
    """From each tile of a cell, a query's ``wanted`` best items that score at least its ``floor``.

    Items also have a ``priority`` that breaks ties. ``barred`` lists ``excluded`` item ids by cell and query ``id``.
    Returns ``query_id``, ``item_id``, ``priority``, ``score``, the ``rank`` within the tile and the items' ``carried``
    columns.
    """
    schema = "query_id string, item_id string, priority bigint, score double, rank int"
    if carried:
        schema += f", {items.select(*carried).schema.toDDL()}"
    search = partial(_top_k_in_tile, carried=carried)
    return search_tiles(
        queries, items, cell, search, schema, tile_queries, ITEMS_PER_BAND, barred
    )


def merge_top_k(found: DataFrame, k: int) -> DataFrame:
    """Merge the results of ``best_in_cells`` into each query's ``k`` best, with ``rank``."""
    return top_per_group(
        found, ["query_id"], [desc("score"), desc("priority"), "item_id"], k
    )


def top_k_dot_products(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    scope: Sequence[str] = (),
    excluded: DataFrame | None = None,
    band_items: int = ITEMS_PER_BAND,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Each query's ``k`` items with the highest dot product: ``query_id``, ``rank``, ``item_id``, ``score``.

    Ties go to the higher ``priority``, if the items have that column, and then to the smaller id.
    ``excluded`` lists pairs of ``query_id`` and ``item_id`` that must not be returned.
    The items' ``carried`` columns are returned too, which saves shuffling all results to join them.
    """
    scope = list(scope)
    priority = col("priority") if "priority" in items.columns else lit(0)
    items = items.select(
        *scope, "id", "vector", priority.cast("bigint").alias("priority"), *carried
    )
    queries = queries.select(
        *scope, "id", "vector", lit(k).cast("bigint").alias("wanted")
    )
    longest, later, tile_queries = _split_into_norm_bands(items, scope, band_items)

    def search(asking: DataFrame, among: DataFrame, band: list[str]) -> DataFrame:
        cell, barred = [*scope, *band], None
        if excluded is not None:
            barred = excluded.select("query_id", "item_id").toDF("id", "excluded")
            if cell:
                barred = barred.join(asking.select("id", *cell), "id")
            if later is not None:
                # A query takes along only the excluded items of the band that it visits.
                members = among.select(col("id").alias("excluded"), *band)
                barred = barred.join(members, members.columns, "left_semi")
            barred = _collect_within_partitions(barred, "excluded")
        return top_k_per_tile(asking, among, cell, tile_queries, carried, barred)

    best = search(queries.withColumn("floor", lit(-np.inf)), longest, [])
    # A band that fits into one tile comes out ranked.
    if band_items > ITEMS_PER_BAND:
        best = merge_top_k(best, k)
    if later is not None:
        best = materialize(best)
        floors = best.filter(col("rank") == k).select(
            col("query_id").alias("id"), col("score").alias("floor")
        )
        onward = materialize(
            _join_candidate_bands(
                queries.join(floors, "id", "left").fillna(-np.inf, "floor"),
                later,
                scope,
            )
        )
        best = merge_top_k(best.unionByName(search(onward, later, ["band"])), k)
    return best.select("query_id", "rank", "item_id", "score", *carried)


def count_higher_ranked(
    queries: DataFrame, items: DataFrame, band_items: int = ITEMS_PER_BAND
) -> DataFrame:
    """For each query ``id``, how many items rank ``ahead`` of its ``target_id``, which scores ``floor``.

    The count is exact while it is below the query's ``enough``; once there, counting may stop.
    """
    longest, later, tile_queries = _split_into_norm_bands(items, [], band_items)

    def count(asking: DataFrame, among: DataFrame, cell: list[str]) -> DataFrame:
        return search_tiles(
            asking,
            among,
            cell,
            _count_higher_ranked_in_tile,
            "id string, ahead bigint",
            tile_queries,
            ITEMS_PER_BAND,
        )

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy("id").agg(F.sum("ahead").alias("ahead"))

    counted = total(count(queries, longest, []))
    if later is None:
        return counted
    counted = materialize(counted)
    still_open = (
        queries.join(counted, "id")
        .withColumn("enough", col("enough") - col("ahead"))
        .drop("ahead")
    )
    onward = materialize(
        _join_candidate_bands(still_open.filter(col("enough") > 0), later, [])
    )
    return total(counted.union(count(onward, later, ["band"])))


def to_vector_matrix(table: pa.Table) -> np.ndarray:
    """The column ``vector`` of a table that has rows."""
    return table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)


def _sort_by_norm_desc(items: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """The items' row numbers and vectors, from the longest vector down."""
    vectors = to_vector_matrix(items)
    rows = np.argsort(-np.linalg.norm(vectors, axis=1))
    return rows, vectors[rows]


def _iter_score_blocks(
    queries: np.ndarray, floors: np.ndarray, items: np.ndarray
) -> Iterator[tuple]:
    """Score ever shorter items for the queries that could still reach their floors, which may rise meanwhile.

    Yields the numbers of those queries, the slice of the items, and the scores.
    """
    lengths = np.linalg.norm(queries, axis=1)
    start = 0
    while start < len(items):
        active = np.flatnonzero(
            lengths * np.linalg.norm(items[start]) >= floors - 2 * _TIE_TOLERANCE
        )
        if not len(active):
            return
        slab = slice(
            start,
            start
            + min(max(start, _INITIAL_ITEM_BATCH_SIZE), 4 * _INITIAL_ITEM_BATCH_SIZE),
        )
        yield active, slab, queries[active] @ items[slab].T
        start = slab.stop


def _find_candidates(
    queries: np.ndarray,
    floors: np.ndarray,
    wanted: np.ndarray,
    items: np.ndarray,
    excluded: np.ndarray,
) -> list[np.ndarray]:
    """Query number, item number and score of every pair that was among its query's best when it was scored.

    ``excluded`` has a row of query number and item number for each pair that does not count.
    """
    barred_queries, barred_items = np.ascontiguousarray(
        excluded[np.argsort(excluded[:, 1])].T
    )
    most = wanted.max()
    best = np.full((len(queries), most), -np.inf)
    hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for active, slab, scores in _iter_score_blocks(queries, floors, items):
        barred = np.arange(*np.searchsorted(barred_items, [slab.start, slab.stop]))
        rows = np.searchsorted(active[:-1], barred_queries[barred])
        is_active = active[rows] == barred_queries[barred]
        scores[rows[is_active], barred_items[barred[is_active]] - slab.start] = -np.inf
        improves = scores.max(axis=1) >= floors[active] - _TIE_TOLERANCE
        active = active[improves]
        scores = scores[improves]
        best[active] = np.sort(
            np.partition(np.hstack([best[active], scores]), -most)[:, -most:]
        )
        floors[active] = np.maximum(floors[active], best[active, -wanted[active]])
        lowest = np.maximum(
            floors[active, None] - _TIE_TOLERANCE, np.finfo(np.float64).min
        )
        row, column = np.divmod(np.flatnonzero(scores >= lowest), scores.shape[1])
        hits.append(
            (active[row], slab.start + column, scores[row, column].round(_DECIMALS))
        )
    return [np.concatenate(parts) for parts in zip(*hits)]


def _top_k_hits(
    hits: list[tuple], floors: np.ndarray, wanted: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    query, item, score = (np.concatenate(parts) for parts in zip(*hits))
    order = np.flatnonzero(score >= floors[query] - 2 * _TIE_TOLERANCE)
    order = order[np.lexsort((item[order], -score[order], query[order]))]
    kept = order[
        np.arange(len(order)) - np.searchsorted(query[order], query[order]) < wanted
    ]
    return query[kept], item[kept], score[kept]


def top_k_from_probes(
    queries: np.ndarray,
    floors: np.ndarray,
    items: np.ndarray,
    visits: Iterable[tuple],
    wanted: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Within a task: query number, item number and score of each query's ``wanted`` best that reach its floor.

    A visit holds the numbers of some queries and of the items that they see, longest first. The result is in the
    order of query and rank; ties go to the smaller item number.
    """
    best = np.full((len(queries), wanted), -np.inf)
    floors = floors.copy()
    hits = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    held = 0
    for visitors, seen in visits:
        vectors = items[seen]
        for start in range(0, len(visitors), _PROBE_BATCH_SIZE):
            some = visitors[start : start + _PROBE_BATCH_SIZE]
            rising = floors[some]
            for active, slab, scores in _iter_score_blocks(
                queries[some], rising, vectors
            ):
                improves = scores.max(axis=1) >= rising[active] - _TIE_TOLERANCE
                active = active[improves]
                scores = scores[improves]
                query = some[active]
                best[query] = np.sort(np.hstack([best[query], scores]))[:, -wanted:]
                floors[query] = rising[active] = np.maximum(
                    rising[active], best[query, 0]
                )
                row, column = np.nonzero(
                    scores >= rising[active, None] - _TIE_TOLERANCE
                )
                hits.append(
                    (
                        query[row],
                        seen[slab][column],
                        scores[row, column].round(_DECIMALS),
                    )
                )
                if (held := held + len(row)) > 3 * best.size:
                    hits = [_top_k_hits(hits, floors, wanted)]
                    held = 0
    return _top_k_hits(hits, floors, wanted)


def _excluded_pairs(
    barred: pa.Table, query_ids: pa.ChunkedArray, item_ids: pa.ChunkedArray
) -> np.ndarray:
    """A row of query number and item number for each ``barred`` pair that is there, in the order of the queries."""
    if not len(barred):
        return np.empty((0, 2), np.int64)
    lists = barred["excluded"].combine_chunks()
    queries = pc.index_in(barred["id"], query_ids).take(lists.value_parent_indices())
    found = (
        pa.table({"query": queries, "item": pc.index_in(lists.flatten(), item_ids)})
        .drop_null()
        .sort_by("query")
    )
    return np.column_stack([found["query"].to_numpy(), found["item"].to_numpy()])


def _top_k_in_tile(
    queries: pa.Table, items: pa.Table, carried: Sequence[str] = ()
) -> pa.Table:
    is_query = pc.is_valid(queries["wanted"])
    queries, barred_pairs = queries.filter(is_query).sort_by("wanted"), queries.filter(
        pc.invert(is_query)
    )
    if not len(queries):
        return pa.table({})
    items = items.sort_by([("priority", "descending"), ("id", "ascending")])
    item_rows, item_vectors = _sort_by_norm_desc(items)
    excluded = _excluded_pairs(barred_pairs, queries["id"], items["id"].take(item_rows))
    found = []
    starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    for start, barred in zip(
        starts, np.split(excluded, np.searchsorted(excluded[:, 0], starts[1:]))
    ):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        floors = batch["floor"].to_numpy().copy()
        wanted = np.minimum(batch["wanted"].to_numpy(), len(items))
        query, by_length, score = _find_candidates(
            to_vector_matrix(batch), floors, wanted, item_vectors, barred - [start, 0]
        )
        item = item_rows[by_length]
        order = np.lexsort((item, -score, query))
        place = np.arange(len(order)) - np.searchsorted(query[order], query[order])
        is_wanted = place < wanted[query[order]]
        kept, rank = order[is_wanted], (place[is_wanted] + 1).astype(np.int32)
        columns = [
            batch["id"].take(query[kept]),
            *items.select(["id", "priority"]).take(item[kept]),
            score[kept],
        ]
        columns += [rank, *(items[name].take(item[kept]) for name in carried)]
        found.append(
            pa.table(
                columns,
                names=["query_id", "item_id", "priority", "score", "rank", *carried],
            )
        )
    return pa.concat_tables(found)


def _count_higher_ranked_in_tile(queries: pa.Table, items: pa.Table) -> pa.Table:
    items = items.sort_by("id")
    item_rows, item_vectors = _sort_by_norm_desc(items)
    target_rows = np.searchsorted(
        items["id"].to_numpy(), queries["target_id"].to_numpy()
    )
    vectors = to_vector_matrix(queries)
    floors = queries["floor"].to_numpy().copy()
    enough = queries["enough"].to_numpy()
    ahead = np.zeros(len(queries), np.int64)
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(start, start + _QUERY_BATCH_SIZE)
        for active, slab, scores in _iter_score_blocks(
            vectors[batch], floors[batch], item_vectors
        ):
            query = start + active
            ahead[query] += ranks_before(
                scores, item_rows[slab], floors[query, None], target_rows[query, None]
            ).sum(1)
            floors[query[ahead[query] >= enough[query]]] = np.inf
    return pa.table({"id": queries["id"], "ahead": ahead})
