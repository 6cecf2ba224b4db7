"""Change the number or sizes of a corpus's shards with minimal data movement.

A layout lists the Parquet files of each shard. Given the existing file sizes and the new capacities, a minimum-cost
flow determines how many bytes each file sends to each shard. Small blocks of rows are assigned to these transfers, and
only files that lose rows are rewritten. No file is modified or deleted: the new layout references old and new files.
"""

import itertools
import posixpath
import uuid
from collections import Counter, deque
from collections.abc import Sequence
from fractions import Fraction
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    lit,
    min_by,
    octet_length,
    pmod,
    raise_error,
    regexp_replace,
    replace,
    sort_array,
    struct,
    url_decode,
    when,
    xxhash64,
)

from tenorbook.llm.corpus import (
    skew_safe_join,
    broadcast_if_small,
    store,
    unique_column_name,
)
from tenorbook.llm.flow import FlowNetwork
from tenorbook.workspace import find_paths

BLOCKS_PER_FILE = 4096

Layout = Sequence[Sequence[str]]

# Duplicate groups above this fraction of the mean shard size are assigned individually; the threshold keeps them few.
_LARGE_GROUP_FRACTION = Fraction(1, 256)
_ROWS_PER_CHUNK = 4096


def document_size(text: Column | str = "text") -> Column:
    """Return a document's size in a shard: the UTF-8 byte length of its text (0 if null) plus one separator byte."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def one_shard_per_file(spark: SparkSession, path: str) -> list[list[str]]:
    """Return a layout with one shard per Parquet file at `path` (a file or directory), sorted by name."""
    return [
        find_paths(spark, unquote(file_uri))
        for file_uri in sorted(spark.read.parquet(path).inputFiles())
    ]


def _resolve_layout_files(
    spark: SparkSession, layout: Layout
) -> tuple[list[str], list[int]]:
    """Return the full paths of a layout's files and the shard of each file."""
    paths, file_shards = [], []
    for shard, patterns in enumerate(layout):
        for pattern in patterns:
            matched_paths = sorted(find_paths(spark, pattern))
            if not matched_paths:
                raise FileNotFoundError(f"Shard {shard} has no file at {pattern}.")
            paths += matched_paths
            file_shards += [shard] * len(matched_paths)
    return paths, file_shards


def _read_indexed_rows(spark: SparkSession, paths: dict[int, str]) -> DataFrame:
    """Read each row as a `document` struct, with its `file` id and its `row` index within that file."""
    scan = spark.read.option("recursiveFileLookup", "true").parquet(*paths.values())
    metadata = scan.metadataColumn("_metadata")
    path = regexp_replace(
        url_decode(replace(metadata.file_path, lit("+"), lit("%2B"))),
        r"^(\w+):///",
        "$1:/",
    )
    rows = scan.select(
        path.alias("path"),
        metadata.row_index.alias("row"),
        struct("*").alias("document"),
    )
    file_ids = spark.createDataFrame(
        pa.table({"file": list(paths), "path": list(paths.values())})
    )
    unlisted_error = raise_error(
        concat(lit("A layout must name files, not the folder of "), "path")
    )
    return (
        rows.join(broadcast(file_ids), "path", "left")
        .withColumn("file", coalesce("file", unlisted_error))
        .drop("path")
    )


def read_shards(spark: SparkSession, layout: Layout) -> DataFrame:
    """Read a layout's rows, adding or replacing `shard` and `slot` (a contiguous, zero-based index per shard)."""
    paths, file_shards = _resolve_layout_files(spark, layout)
    rows = _read_indexed_rows(spark, dict(enumerate(paths)))
    rows_per_file = dict(rows.groupBy("file").count().collect())
    rows_per_shard = Counter()
    first_slots = []
    for file_id, shard in enumerate(file_shards):
        first_slots.append(rows_per_shard[shard])
        rows_per_shard[shard] += rows_per_file.get(file_id, 0)
    file_offsets = spark.createDataFrame(
        pa.table(
            {"file": range(len(paths)), "shard": file_shards, "first_slot": first_slots}
        )
    )
    data_columns = [
        name
        for name in rows.select("document.*").columns
        if name.lower() not in ("shard", "slot")
    ]
    return rows.join(broadcast(file_offsets), "file").select(
        *(col("document")[name].alias(name) for name in data_columns),
        col("shard").cast("int"),
        (col("first_slot") + col("row")).alias("slot"),
    )


def shard_quotas(total_bytes: int, capacities: Sequence[float]) -> list[int]:
    """Split `total_bytes` into per-shard quotas proportional to `capacities`."""
    if min(capacities, default=-1) < 0 or not any(capacities):
        raise ValueError(
            f"Capacities must not be negative, and one must be positive: {list(capacities)}"
        )
    bounds = list(itertools.accumulate(map(Fraction, capacities), initial=0))
    return [
        total_bytes * high // bounds[-1] - total_bytes * low // bounds[-1]
        for low, high in itertools.pairwise(bounds)
    ]


def plan_transfers(
    file_sizes: Sequence[int], file_shards: Sequence[int], quotas: Sequence[int]
) -> list[dict[int, int]]:
    """Return the bytes each file sends to each target shard, given the files' sizes and current shards.

    Keeping a byte in its shard costs 0, and moving it costs 1. Since all moves cost the same, they share one transit
    node, so the network needs a few arcs per file and per shard rather than one per file-shard pair.
    """
    network = FlowNetwork()
    local_arcs = []
    outgoing_arcs = []
    for file_id, (size, shard) in enumerate(zip(file_sizes, file_shards, strict=True)):
        network.add_arc("old", ("file", file_id), size)
        local_arcs.append(network.add_arc(("file", file_id), ("shard", shard), size))
        outgoing_arcs.append(
            network.add_arc(("file", file_id), "transit", size, cost=1)
        )
    incoming_arcs = [
        network.add_arc("transit", ("shard", shard), quota)
        for shard, quota in enumerate(quotas)
    ]
    for shard, quota in enumerate(quotas):
        network.add_arc(("shard", shard), "new", quota)
    network.solve("old", "new")

    transfers = [
        Counter({shard: network.flow(arc)})
        for shard, arc in zip(file_shards, local_arcs)
    ]
    demands = deque(
        (shard, network.flow(arc)) for shard, arc in enumerate(incoming_arcs)
    )
    for transfer, arc in zip(transfers, outgoing_arcs):
        remaining_bytes = network.flow(arc)
        while remaining_bytes:
            shard, demand = demands.popleft()
            allocated_bytes = min(demand, remaining_bytes)
            transfer[shard] += allocated_bytes
            remaining_bytes -= allocated_bytes
            if allocated_bytes < demand:
                demands.appendleft((shard, demand - allocated_bytes))
    return [dict(+transfer) for transfer in transfers]


def _colocate_duplicates(
    rows: DataFrame, file_shards: Sequence[int], quotas: Sequence[int]
) -> tuple[DataFrame, list[int]]:
    """Put each group of identical texts in one block of a member's file. Return the rows and the remaining quotas.

    A large group could overshoot a planned transfer, so it is assigned a `shard` up front, preferring its file's shard
    if that has enough quota left. A group that fits in no shard is not colocated.
    """
    home_file = min_by("file", xxhash64("file", "row")).alias("home")
    groups = rows.groupBy("content").agg(
        F.sum("size").alias("bytes"), count("*").alias("copies"), home_file
    )
    groups = store(groups.filter(col("copies") > 1).drop("copies"), "copy-groups")
    is_large = col("bytes") > int(sum(quotas) * _LARGE_GROUP_FRACTION / len(quotas))
    remaining_quotas, assignments = list(quotas), []
    for group in sorted(
        groups.filter(is_large).collect(),
        key=lambda group: (-group.bytes, group.content),
    ):
        candidates = (
            file_shards[group.home],
            remaining_quotas.index(max(remaining_quotas)),
        )
        shard = next(
            (
                shard
                for shard in candidates
                if shard < len(remaining_quotas)
                and remaining_quotas[shard] >= group.bytes
            ),
            None,
        )
        if shard is not None:
            remaining_quotas[shard] -= group.bytes
            assignments.append((group.content, shard))
    assignments_df = broadcast(
        rows.sparkSession.createDataFrame(assignments, "content long, shard long")
    )
    colocated_groups = groups.join(assignments_df, "content", "left").filter(
        ~is_large | col("shard").isNotNull()
    )
    joined = skew_safe_join(
        rows.drop("shard"),
        store(colocated_groups.drop("bytes"), "gathered-groups"),
        "content",
    )
    block = when(col("home").isNull(), col("block")).otherwise(
        pmod("content", lit(BLOCKS_PER_FILE))
    )
    return (
        joined.withColumns({"block": block, "giver": coalesce("home", "giver")}),
        remaining_quotas,
    )


def _assign_blocks(
    rows: DataFrame, file_shards: Sequence[int], quotas: Sequence[int]
) -> DataFrame:
    """Assign a `target` shard to each block of each source file (`giver`).

    Blocks are assigned greedily, largest first, to the transfer with the most bytes remaining.
    """
    file_sizes = dict(rows.groupBy("giver").sum("size").collect())
    transfers = plan_transfers(
        [file_sizes.get(file_id, 0) for file_id in range(len(file_shards))],
        file_shards,
        quotas,
    )
    transfers_bc = rows.sparkSession.sparkContext.broadcast(transfers)

    def assign_targets(blocks: pa.Table) -> pa.Table:
        blocks = blocks.sort_by([("size", "descending"), ("block", "ascending")])
        remaining_bytes = dict(transfers_bc.value[blocks["giver"][0].as_py()])
        targets = []
        for size in blocks["size"].to_pylist():
            targets.append(max(remaining_bytes, key=remaining_bytes.get))
            remaining_bytes[targets[-1]] -= size
        return blocks.select(["giver", "block"]).append_column(
            "target", pa.array(targets)
        )

    blocks = rows.groupBy("giver", "block").agg(F.sum("size").alias("size"))
    return blocks.groupBy("giver").applyInArrow(
        assign_targets, "giver long, block long, target long"
    )


def _write_shards(
    spark: SparkSession, paths: dict[int, str], placement: DataFrame, output_dir: str
) -> list[tuple[int, str]]:
    """Write the rows of the given files into their new shards, and return the shard and path of each new file.

    Shard assignments are joined on chunks of consecutive rows, so each task writes to only a few shards.
    """
    chunk = floor(col("row") / _ROWS_PER_CHUNK).alias("chunk")
    shards_by_row = sort_array(collect_list(struct("row", "shard")))["shard"].alias(
        "shards"
    )
    chunks = store(
        placement.groupBy("file", chunk).agg(shards_by_row), "shards-by-chunk"
    )
    rows = (
        _read_indexed_rows(spark, paths)
        .select("*", chunk)
        .join(broadcast_if_small(chunks), ["file", "chunk"])
    )
    partition_col = unique_column_name(rows.select("document.*"), "shard")
    shard = col("shards")[(col("row") % _ROWS_PER_CHUNK).cast("int")]
    rows.select("document.*", shard.alias(partition_col)).write.partitionBy(
        partition_col
    ).parquet(output_dir)
    output_paths = sorted(
        find_paths(spark, posixpath.join(output_dir, f"{partition_col}=*", "part-*"))
    )
    return [
        (int(posixpath.dirname(path).rpartition("=")[2]), path) for path in output_paths
    ]


def reshard(
    spark: SparkSession,
    layout: Layout,
    capacities: Sequence[float],
    output_dir: str,
    copies_together: bool = False,
) -> list[list[str]]:
    """Redistribute rows so that shard sizes in bytes are proportional to `capacities`, and return the new layout.

    Shards keep their indices, and existing shards with no entry in `capacities` are drained. A shard deviates from its
    quota by about one block per file it shares with other shards. New files go in a new subdirectory of `output_dir`.
    With `copies_together`, identical texts are colocated unless no shard can fit them, which moves more data.

    Rows are identified by file and row index, so null and duplicate ids, null texts (size 1) and all other columns
    pass through unchanged. Empty files stay in their shard, or are dropped from the layout if that shard is removed.
    """
    paths, file_shards = _resolve_layout_files(spark, layout)
    row_sizes = _read_indexed_rows(spark, dict(enumerate(paths))).select(
        "file",
        "row",
        document_size("document.text").alias("size"),
        xxhash64("document.text").alias("content"),
    )
    rows = store(row_sizes, "row-sizes").withColumns(
        {
            "giver": col("file"),
            "block": col("row") % BLOCKS_PER_FILE,
            "shard": lit(None).cast("long"),
        }
    )
    quotas = shard_quotas(rows.agg(F.sum("size")).first()[0] or 0, capacities)
    if copies_together:
        rows, quotas = _colocate_duplicates(rows, file_shards, quotas)
    block_rows = rows.filter(col("shard").isNull()).drop("shard")
    block_rows = block_rows.join(
        _assign_blocks(block_rows, file_shards, quotas), ["giver", "block"]
    )
    preassigned_rows = rows.filter(col("shard").isNotNull()).select(
        "file", "row", "shard"
    )
    placement = store(
        preassigned_rows.union(block_rows.select("file", "row", "target")), "placement"
    )

    shard_ranges = (
        placement.groupBy("file").agg(F.min("shard"), F.max("shard")).collect()
    )
    files_to_rewrite = {
        file_id: paths[file_id]
        for file_id, min_shard, max_shard in shard_ranges
        if not min_shard == max_shard == file_shards[file_id]
    }
    files = [
        (shard, path)
        for file_id, (shard, path) in enumerate(zip(file_shards, paths))
        if file_id not in files_to_rewrite
    ]
    if files_to_rewrite:
        files += _write_shards(
            spark,
            files_to_rewrite,
            placement,
            posixpath.join(output_dir, uuid.uuid4().hex),
        )
    new_layout = [[] for _ in capacities]
    for shard, path in files:
        if shard < len(new_layout):
            new_layout[shard].append(path)
    return new_layout
