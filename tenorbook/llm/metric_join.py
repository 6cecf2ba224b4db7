"""An exact set similarity self-join under the Jaccard distance, using recursive Voronoi partitioning.

Pivots are compared with every set in a region and then removed from it. Each remaining set is assigned to the cell of
its nearest pivot (its home cell) and replicated to cells whose pivots are at most twice the join radius further away.
By the triangle inequality, no other set can be within the radius of a cell's home sets. Each cell becomes a new region
(Jacox and Samet, "Metric space similarity joins", 2008). Large regions are split across Spark tasks, and small ones
are partitioned the same way within a single task.

Each region must find all edges with at least one endpoint among its home sets. If only connected components are needed,
a region first collapses its densest cluster (the `settle` step): sets that match its central pivots are treated as
replicas and are not compared with each other.
"""

import functools
import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    inline,
    lit,
    pmod,
    row_number,
    sequence,
    when,
    xxhash64,
)

from tenorbook.llm.arrays import mix64, lookup_sorted, concat_ranges, counts_to_offsets
from tenorbook.llm.batches import to_list_array, unpack_binary_array
from tenorbook.llm.corpus import skew_safe_join, store

# Target total weight per task. A set's weight is its size plus a fixed overhead, which also bounds the row count.
TASK_WEIGHT = 2**20

_SET_WEIGHT = 512
_MAX_PIVOTS = 16
_PIVOTS_PER_TASK = 4
_LAST_PIVOTS = 48
_EPSILON = 1e-9

_EDGE_SCHEMA = "left long, right long, jaccard double"
_SPLIT_REGION_SCHEMA = (
    "node long, commonness double, size long, shingles binary, parent_parts long, "
    "regions array<long>, home_region long, links array<struct<right long, jaccard double>>"
)


class _ShingleSets:
    """The shingle sets of a task's rows. Each set is sorted and non-empty."""

    def __init__(self, rows: pa.Table):
        self._elements, self.sizes = unpack_binary_array(rows["shingles"], np.uint64)
        self._starts = counts_to_offsets(self.sizes)
        self.nodes = rows["node"].to_numpy()
        self.commonness = rows["commonness"].to_numpy()

    def intersections(self, rows: np.ndarray, pivots: np.ndarray) -> np.ndarray:
        """Return the intersection size of each row with each pivot."""
        vocabulary, pivot_codes = np.unique(
            self._elements_of(pivots), return_inverse=True
        )
        row_codes = lookup_sorted(vocabulary, self._elements_of(rows))
        starts = counts_to_offsets(self.sizes[rows])
        intersection_sizes = np.empty((len(rows), len(pivots)), np.int64)
        for pivot_index, codes in enumerate(
            np.split(pivot_codes, np.cumsum(self.sizes[pivots])[:-1])
        ):
            in_pivot = np.zeros(len(vocabulary) + 1, np.int32)
            in_pivot[codes] = 1
            intersection_sizes[:, pivot_index] = np.add.reduceat(
                in_pivot[row_codes], starts, dtype=np.int32
            )
        return intersection_sizes

    def _elements_of(self, rows: np.ndarray) -> np.ndarray:
        return self._elements[concat_ranges(self._starts[rows], self.sizes[rows])]


def _local_connected_components(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node with the minimum node index in its connected component."""
    root = np.arange(num_nodes)
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


@dataclass(frozen=True)
class _VoronoiPartitioner:
    """The partitioning and join steps that run on executors."""

    threshold: Fraction
    classes_only: bool

    def step(
        self,
        sets: _ShingleSets,
        rows: np.ndarray,
        is_home: np.ndarray,
        pivots: np.ndarray,
        settle: bool,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Compare rows with the pivots and assign them to cells. `pivots` holds indices into `rows`.

        Return the Jaccard similarity of each row and pivot (0 if below the threshold), the cell membership mask, and
        each row's home cell (-1 for a replica). With `settle`, the rows stay in a single cell.
        """
        intersection = sets.intersections(rows, rows[pivots])
        union = sets.sizes[rows, None] + sets.sizes[rows[pivots]] - intersection
        is_match = (
            intersection * self.threshold.denominator
            >= union * self.threshold.numerator
        )
        if settle:
            in_cluster = is_match[:, is_match[pivots[0]]].any(axis=1)
            nearest = 0
            is_home = is_home & ~in_cluster
            cells = np.ones((len(rows), 1), bool)
        else:
            # Break ties with hash-based jitter, well below the tolerance, to spread rows across equidistant pivots.
            tie_break = (
                mix64(
                    mix64(sets.nodes[rows, None])
                    + sets.nodes[rows[pivots]].view(np.uint64)
                )
                / 2.0**64
            )
            distances = 1 - intersection / union + tie_break * _EPSILON / 8
            nearest = distances.argmin(axis=1)
            cells = (
                distances - distances.min(axis=1, keepdims=True)
                <= 2 * float(1 - self.threshold) + _EPSILON
            )
            # A pair of home rows only needs one comparison, so replicate them only to lower-numbered cells.
            cells &= ~is_home[:, None] | (np.arange(len(pivots)) <= nearest[:, None])
        cells[pivots] = False
        return (
            np.where(is_match, intersection / union, 0),
            cells,
            np.where(is_home, nearest, -1),
        )

    def divide(self, rows: pa.Table, settle: bool) -> pa.Table:
        """Run one step on a partition of a large region. `rows` includes the region's pivots, numbered in `pivot`."""
        rows = rows.sort_by("pivot")
        sets = _ShingleSets(rows)
        pivots = np.arange(len(rows) - rows["pivot"].null_count)
        jaccard, cells, home_cells = self.step(
            sets, np.arange(len(rows)), rows["at_home"].to_numpy(), pivots, settle
        )
        cells[np.isin(sets.nodes, sets.nodes[pivots])] = False
        region_ids = mix64(
            mix64(sets.nodes[pivots]) + rows["region"].to_numpy()[:1].view(np.uint64)
        ).view(np.int64)
        edges = pa.record_batch(
            {
                "right": sets.nodes[np.nonzero(jaccard)[1]],
                "jaccard": jaccard[jaccard > 0],
            }
        )
        columns = {
            **{name: rows[name] for name in ("node", "commonness", "size", "shingles")},
            "parent_parts": (
                pa.nulls(len(rows), pa.int64()) if settle else rows["home_parts"]
            ),
            "regions": to_list_array(
                region_ids[np.nonzero(cells)[1]], cells.sum(axis=1)
            ),
            "home_region": pa.array(region_ids[home_cells], mask=home_cells < 0),
            "links": to_list_array(edges.to_struct_array(), (jaccard > 0).sum(axis=1)),
        }
        return pa.table(columns).take(np.arange(len(pivots), len(rows)))

    def join(self, rows: pa.Table) -> pa.Table:
        """Return the similarity edges of a region that fits in a single task."""
        rows = rows.sort_by("node")
        sets = _ShingleSets(rows)
        edge_batches = [
            (np.empty(0, int), np.empty(0, int), np.empty(0)),
            *self._links(sets, rows["at_home"].to_numpy()),
        ]
        left, right, jaccard = map(np.concatenate, zip(*edge_batches))
        if self.classes_only:
            left, right = np.arange(len(rows)), _local_connected_components(
                len(rows), left, right
            )
            jaccard = np.full(len(rows), np.nan)
        not_self_loop = left != right
        return pa.table(
            {
                "left": sets.nodes[left[not_self_loop]],
                "right": sets.nodes[right[not_self_loop]],
                "jaccard": jaccard[not_self_loop],
            }
        )

    def _links(
        self, sets: _ShingleSets, is_home: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        regions = [
            (np.arange(len(is_home)), is_home, self.classes_only and is_home.all())
        ]
        while regions:
            rows, is_home, settle = regions.pop()
            home_indices = np.flatnonzero(is_home)
            if len(rows) < 2 or not len(home_indices):
                continue
            sort_keys = (
                -sets.commonness[rows[home_indices]]
                if settle
                else mix64(sets.nodes[rows[home_indices]])
            )
            is_leaf = len(home_indices) <= _LAST_PIVOTS and not settle
            pivots = (
                home_indices
                if is_leaf
                else home_indices[np.argsort(sort_keys)[:_PIVOTS_PER_TASK]]
            )
            jaccard, cells, home_cells = self.step(sets, rows, is_home, pivots, settle)
            row, pivot = np.nonzero(jaccard)
            yield rows[row], rows[pivots[pivot]], jaccard[row, pivot]
            if len(pivots) < len(home_indices):
                regions += [
                    (rows[in_cell], home_cells[in_cell] == cell, False)
                    for cell, in_cell in enumerate(cells.T)
                ]


def _compute_region_stats(regions: DataFrame, task_weight: int) -> DataFrame:
    """Compute partition counts (all sets and home sets) and a `divide` flag for each region that can contain an edge.

    Splitting stops when the home sets fit in one task, or when the previous split failed to halve them.
    """
    weight = (col("size") + _SET_WEIGHT) / task_weight
    stats = regions.groupBy("region").agg(
        ceil(F.sum(when(col("at_home"), weight))).alias("home_parts"),
        ceil(F.sum(weight)).alias("parts"),
        count("*").alias("sets"),
        F.max("parent_parts").alias("parent_parts"),
    )
    is_halved = coalesce(col("home_parts") * 2 <= col("parent_parts"), lit(True))
    candidates = stats.filter((col("sets") > 1) & col("home_parts").isNotNull())
    should_split = (col("home_parts") > 1) & is_halved
    return store(
        candidates.select(
            "region", "home_parts", "parts", should_split.alias("divide")
        ),
        "region-sizes",
    )


def _split_regions(
    regions: DataFrame, partitioner: _VoronoiPartitioner, settle: bool
) -> DataFrame:
    """Hash-partition large regions, replicate each region's pivots to all its partitions, and run one Voronoi step."""
    sort_keys = [desc("commonness"), "node"] if settle else [xxhash64("node", "region")]
    rank = row_number().over(Window.partitionBy("region").orderBy(*sort_keys))
    pivots = (
        regions.filter("at_home")
        .withColumn("pivot", rank)
        .filter(col("pivot") <= _MAX_PIVOTS)
    )
    if not settle:
        pivots = pivots.filter(col("pivot") <= 2 * col("home_parts"))
    replicated_pivots = pivots.withColumn(
        "part", explode(sequence(lit(0), col("parts") - 1))
    )
    partitioned = regions.withColumn("part", pmod(xxhash64("node"), "parts"))
    grouped = partitioned.unionByName(
        replicated_pivots, allowMissingColumns=True
    ).groupBy("region", "part")
    return store(
        grouped.applyInArrow(
            lambda rows: partitioner.divide(rows, settle), _SPLIT_REGION_SCHEMA
        ),
        "cells",
    )


def _assign_tiles(regions: DataFrame) -> DataFrame:
    """Split leaf regions into task-sized tiles. A large region is a grid of home-set partitions by all-set partitions."""
    node_hash = xxhash64("node")
    num_parts = col("parts")
    row_start = pmod(node_hash, "home_parts") * num_parts
    grid_column = pmod(node_hash, num_parts)
    home_tiles = when(
        col("at_home"), sequence(row_start, row_start + num_parts - 1)
    ).otherwise(array())
    replica_tiles = sequence(grid_column, col("home_parts") * num_parts - 1, num_parts)
    tiles = regions.withColumn("tile", explode(array_union(home_tiles, replica_tiles)))
    is_home = col("at_home") & col("tile").between(row_start, row_start + num_parts - 1)
    return tiles.select(
        "region", "tile", "node", "commonness", "shingles", is_home.alias("at_home")
    )


def similarity_join_blocks(
    sets: DataFrame,
    threshold: Fraction,
    components_only: bool,
    task_weight: int = TASK_WEIGHT,
) -> DataFrame:
    """Return edges (`left`, `right`, `jaccard`) between sets that share a block and meet the Jaccard `threshold`.

    `sets` has a `node` id, packed `shingles`, their `size`, the set's `blocks`, and its `commonness`, which is highest
    at the centre of a cluster. Edges may be duplicated and appear in either direction. With `components_only`, the
    output only preserves the connected components of the full edge set, and `jaccard` is not meaningful.
    """
    partitioner = _VoronoiPartitioner(threshold, components_only)
    edge_dfs = []
    tile_dfs = []
    regions = sets.withColumn("region", explode("blocks")).drop("blocks")
    regions = regions.withColumns(
        {"at_home": lit(True), "parent_parts": lit(None).cast("long")}
    )
    for depth in itertools.count():
        stats = _compute_region_stats(regions, task_weight)
        regions_with_stats = skew_safe_join(regions, stats, "region", "inner")
        tile_dfs.append(_assign_tiles(regions_with_stats.filter(~col("divide"))))
        if stats.filter("divide").isEmpty():
            break
        cells = _split_regions(
            regions_with_stats.filter("divide"),
            partitioner,
            settle=components_only and depth == 0,
        )
        edge_dfs.append(cells.select(col("node").alias("left"), inline("links")))
        regions = cells.withColumn("region", explode("regions"))
        regions = regions.withColumn(
            "at_home", col("region").eqNullSafe(col("home_region"))
        )
        regions = regions.drop("regions", "home_region", "links")
    tiles = functools.reduce(DataFrame.unionByName, tile_dfs).groupBy("region", "tile")
    edge_dfs.append(
        tiles.applyInArrow(lambda rows: partitioner.join(rows), _EDGE_SCHEMA)
    )
    return functools.reduce(DataFrame.unionByName, edge_dfs)
