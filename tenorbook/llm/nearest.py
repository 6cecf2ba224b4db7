"""Exact top-k maximum inner product search, implemented as a Voronoi k-nearest-neighbour join.

Vectors are mapped onto a unit sphere, where a higher inner product means a shorter distance (Bachrach et al., 2014).
Pivots then partition the queries and data into Voronoi cells. Per-cell distance statistics bound the search radius of
each cell's queries, and each group of cells receives only the data within its bounds (Lu et al., "Efficient processing
of k nearest neighbor joins using MapReduce", 2012). Pruning is effective when the vectors are clustered; otherwise,
all data is replicated to every group, in blocks. The result is exact either way.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    desc,
    explode,
    floor,
    forall,
    lit,
    row_number,
    size,
    sqrt,
    transform,
    xxhash64,
)

from tenorbook.llm.arrays import (
    mix64,
    counts_to_run_ids,
    concat_ranges,
    counts_to_offsets,
)
from tenorbook.llm.batches import flatten_list_array, to_list_array
from tenorbook.llm.corpus import store

BLOCK_ROWS = 4096
MAX_PIVOTS = 2048

# Rounding error in unit-sphere distances is far below this tolerance, so a padded bound never prunes a true neighbour.
_SLACK = 1e-5
_ROWS_AT_ONCE = 512
_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each `embedding` as floor(scale * x), returning `vec_id` and the integer `vector`.

    Null vectors and vectors with a null or non-finite component are dropped. Components saturate at 64 bits.
    """
    components = col("embedding").cast("array<double>")
    valid_rows = embeddings.filter(forall(components, lambda x: F.abs(x) < math.inf))
    return valid_rows.select(
        "vec_id", transform(components, lambda x: floor(x * scale)).alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    values, counts = flatten_list_array(vectors)
    matrix = np.zeros((len(counts), dim), np.int64)
    matrix[counts_to_run_ids(counts), concat_ranges(0, counts)] = values
    return matrix


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_AT_ONCE)
        for batch in batches
        for start in range(0, len(batch), _ROWS_AT_ONCE)
    )


@dataclass(frozen=True)
class _SphereTransform:
    """Maps vectors of up to `width` dimensions onto the unit sphere. Data norms must not exceed `max_norm`."""

    width: int
    max_norm: float

    def lift(self, vectors: pa.Array, are_queries: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.width + 1).astype(float)
        if are_queries:
            return points / np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1)
        points /= max(self.max_norm, 1)
        points[:, -1] = np.sqrt(np.maximum(1 - (points**2).sum(axis=1), 0))
        return points


@dataclass(frozen=True)
class _RoutingPlan:
    """Routes vectors to tasks. Each group of query cells is a grid of tiles: query blocks by data blocks.

    `cells` lists the cells that contain queries, ordered by group. `reach` is each cell's search radius: an upper bound
    on the distance from its pivot to a neighbour of any of its queries. The other fields have one entry per group.
    """

    cells: np.ndarray
    reach: np.ndarray
    cell_counts: np.ndarray
    query_blocks: np.ndarray
    data_blocks: np.ndarray

    def of_queries(self, ids: np.ndarray, cells: np.ndarray) -> pa.Array:
        cell_to_group = np.zeros(self.cells.max() + 1, np.int64)
        cell_to_group[self.cells] = counts_to_run_ids(self.cell_counts)
        group_ids = cell_to_group[cells]
        n_data_blocks = self.data_blocks[group_ids]
        start_tiles = (
            self._first_tiles()[group_ids]
            + self._block(ids, self.query_blocks[group_ids]) * n_data_blocks
        )
        return to_list_array(concat_ranges(start_tiles, n_data_blocks), n_data_blocks)

    def of_data(self, ids: np.ndarray, pivot_distances: np.ndarray) -> pa.Array:
        within_radius = pivot_distances[:, self.cells] <= self.reach
        group_mask = np.logical_or.reduceat(
            within_radius, counts_to_offsets(self.cell_counts), axis=1
        )
        row_indices, group_ids = np.nonzero(group_mask)
        n_query_blocks = self.query_blocks[group_ids]
        n_data_blocks = self.data_blocks[group_ids]
        start_tiles = self._first_tiles()[group_ids] + self._block(
            ids[row_indices], n_data_blocks
        )
        tiles = np.repeat(start_tiles, n_query_blocks) + concat_ranges(
            0, n_query_blocks
        ) * np.repeat(n_data_blocks, n_query_blocks)
        return to_list_array(tiles, group_mask @ self.query_blocks)

    def _first_tiles(self) -> np.ndarray:
        return counts_to_offsets(self.query_blocks * self.data_blocks)

    @staticmethod
    def _block(ids: np.ndarray, n_blocks: np.ndarray) -> np.ndarray:
        return mix64(ids).view(np.int64) % n_blocks


def _dedupe_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_rows = typed.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )
    return store(
        valid_rows.groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors"
    )


def _assign_cells(
    vectors: DataFrame, sphere: _SphereTransform, pivots: np.ndarray, are_queries: bool
) -> DataFrame:
    """Add the `cell` of each vector's nearest pivot and the `distance` to that pivot."""

    def assign_nearest_pivot(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            distances = _distances(sphere.lift(batch["vector"], are_queries), pivots)
            with_cells = batch.append_column("cell", pa.array(distances.argmin(axis=1)))
            yield with_cells.append_column("distance", pa.array(distances.min(axis=1)))

    return vectors.mapInArrow(
        assign_nearest_pivot,
        "vec_id long, vector array<long>, cell long, distance double",
    )


def _collect_cell_stats(cell_assignments: DataFrame) -> list[np.ndarray]:
    """Collect the ids, row counts and radii of the non-empty cells."""
    stats = (
        cell_assignments.groupBy("cell")
        .agg(count("*"), F.max("distance"))
        .toArrow()
        .sort_by("cell")
    )
    return [column.to_numpy() for column in stats.columns]


def _group_cells(
    pivot_distances: np.ndarray, queries: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Greedily group nearby cells until each group holds about `block_rows` queries."""
    groups, unassigned = [], np.arange(len(queries))
    while len(unassigned):
        sorted_cells = unassigned[
            np.argsort(pivot_distances[unassigned[-1], unassigned], kind="stable")
        ]
        group_size = max(
            1,
            np.searchsorted(np.cumsum(queries[sorted_cells]), block_rows, side="right"),
        )
        groups.append(sorted_cells[:group_size])
        unassigned = sorted_cells[group_size:]
    return groups


def _plan_routes(
    queries: DataFrame, data: DataFrame, pivots: np.ndarray, k: int, block_rows: int
) -> _RoutingPlan:
    """Build the routing plan and its pruning bounds from cell statistics, collecting at most k + 3 rows per pivot."""
    query_cells, query_counts, query_radii = _collect_cell_stats(queries)
    data_cells, data_counts, data_radii = _collect_cell_stats(data)
    # Keep k + 1 rows per cell, because one of them may be the query itself.
    distance_rank = row_number().over(Window.partitionBy("cell").orderBy("distance"))
    nearest_rows = (
        data.select("cell", "distance", distance_rank.alias("rank"))
        .filter(col("rank") <= k + 1)
        .toArrow()
    )
    nearest_row_cells = nearest_rows["cell"].to_numpy()
    nearest_row_distances = nearest_rows["distance"].to_numpy()

    def compute_knn_bound(distances_to_pivots: np.ndarray) -> float:
        upper_bounds = distances_to_pivots[nearest_row_cells] + nearest_row_distances
        return np.partition(upper_bounds, k)[k] if len(upper_bounds) > k else math.inf

    pivot_distances = _distances(pivots[query_cells], pivots)
    knn_bounds = query_radii + [
        compute_knn_bound(distances_to_pivots)
        for distances_to_pivots in pivot_distances
    ]
    search_radii = knn_bounds + query_radii + _SLACK
    candidate_mask = (
        pivot_distances[:, data_cells] - data_radii <= search_radii[:, None]
    )
    groups = _group_cells(pivot_distances[:, query_cells], query_counts, block_rows)
    order = np.concatenate(groups)
    return _RoutingPlan(
        query_cells[order],
        search_radii[order],
        np.array([len(group) for group in groups]),
        np.array(
            [math.ceil(query_counts[group].sum() / block_rows) for group in groups]
        ),
        np.array(
            [
                math.ceil(
                    data_counts[candidate_mask[group].any(axis=0)].sum() / block_rows
                )
                for group in groups
            ]
        ),
    )


def _dealt_to_tiles(
    queries: DataFrame,
    data: DataFrame,
    sphere: _SphereTransform,
    cells: int,
    k: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate each query and data row to every `tile` that needs it."""
    sample = data.orderBy(xxhash64("vec_id")).limit(cells).toArrow()
    pivots = np.unique(sphere.lift(sample["vector"], are_queries=False), axis=0)
    queries = store(
        _assign_cells(queries, sphere, pivots, are_queries=True), "query-cells"
    )
    data_cells = store(
        _assign_cells(data, sphere, pivots, are_queries=False).select(
            "cell", "distance"
        ),
        "data-cells",
    )
    routing_plan = _plan_routes(queries, data_cells, pivots, k, block_rows)

    def route_queries(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            tiles = routing_plan.of_queries(
                batch["vec_id"].to_numpy(), batch["cell"].to_numpy()
            )
            yield batch.select(["vec_id", "vector"]).append_column("tile", tiles)

    def route_data(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            distances = _distances(
                sphere.lift(batch["vector"], are_queries=False), pivots
            )
            yield batch.append_column(
                "tile", routing_plan.of_data(batch["vec_id"].to_numpy(), distances)
            )

    schema = "vec_id long, vector array<long>, tile array<long>"
    routed = queries.mapInArrow(route_queries, schema), data.mapInArrow(
        route_data, schema
    )
    return tuple(df.withColumn("tile", explode("tile")) for df in routed)


def _inner_products(queries: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Compute exact inner products, using floats if every partial sum is representable and Python ints otherwise."""
    left = queries.astype(float)
    right = data.astype(float)
    if np.linalg.norm(left, axis=1).max() * np.linalg.norm(right, axis=1).max() < 2**52:
        return left @ right.T
    return np.clip(queries.astype(object) @ data.astype(object).T, _LONG.min, _LONG.max)


def _top_k_in_tile(queries: pa.Table, data: pa.Table, dim: int, k: int) -> pa.Table:
    data = data.sort_by("vec_id")
    ids = data["vec_id"].to_numpy()
    vectors = _to_matrix(data["vector"], dim)
    results = [np.empty((3, 0), np.int64)]
    for batch in _slice_batches(queries.to_batches() if len(data) else []):
        query_ids = batch["vec_id"].to_numpy()
        row_indices = np.arange(len(batch))
        scores = _inner_products(_to_matrix(batch["vector"], dim), vectors)
        scores[query_ids[:, None] == ids] = -math.inf
        for _ in range(min(k, len(ids))):
            best_indices = scores.argmax(axis=1)
            has_candidate = scores[row_indices, best_indices] > -math.inf
            best_scores = scores[row_indices, best_indices][has_candidate].astype(
                np.int64
            )
            results.append(
                np.stack(
                    [
                        query_ids[has_candidate],
                        ids[best_indices[has_candidate]],
                        best_scores,
                    ]
                )
            )
            scores[row_indices, best_indices] = -math.inf
    return pa.table(
        list(np.concatenate(results, axis=1)), names=["query_id", "vec_id", "score"]
    )


def top_inner_products(
    queries: DataFrame, data: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return up to `k` rows of `data` with the highest inner product for each query.

    The result has `query_id`, `rank` (1-based), `vec_id` and `score`. Both inputs need a `vec_id` and an integer
    `vector`; other columns are ignored. A query never matches its own id, and ties are broken by the smaller id. Rows
    with a null id, vector or component are dropped, and duplicate ids keep only their lexicographically smallest
    vector. Shorter vectors are zero-padded, and scores saturate at 64 bits. If either input is empty, so is the
    result. Each task compares about `block_rows` queries with as many data rows, regardless of skew in cell sizes.
    """
    queries = _dedupe_vectors(queries)
    data = _dedupe_vectors(data)
    norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + F.pow(x, 2)))
    n_rows, data_dim, max_norm = data.agg(
        count("*"), F.max(size("vector")), F.max(norm)
    ).first()
    query_dim = queries.agg(F.max(size("vector"))).first()[0]
    if not n_rows or query_dim is None:
        return data.sparkSession.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    sphere = _SphereTransform(max(data_dim, query_dim), max_norm)
    queries, data = _dealt_to_tiles(
        queries, data, sphere, min(math.isqrt(n_rows), MAX_PIVOTS), k, block_rows
    )
    tiles = queries.groupBy("tile").cogroup(data.groupBy("tile"))
    candidates = tiles.applyInArrow(
        lambda left, right: _top_k_in_tile(left, right, sphere.width, k),
        "query_id long, vec_id long, score long",
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        col("rank") <= k
    )
