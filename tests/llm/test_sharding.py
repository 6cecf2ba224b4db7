"""Test that resharding minimises data movement, preserves rows and reuses unchanged files."""

import itertools
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from tenorbook.llm.flow import FlowNetwork
from tenorbook.llm.sharding import (
    document_size,
    one_shard_per_file,
    plan_transfers,
    read_shards,
    reshard,
    shard_quotas,
)
from tests.llm.corpora import (
    CLASHING_NAMES,
    assert_extra_columns_kept,
    sort_rows,
    edge_case_rows,
    random_text,
)


def write_files(directory: Path, *rows_per_file: list) -> str:
    directory.mkdir()
    for file_index, rows in enumerate(rows_per_file):
        columns = {
            "doc_id": pa.array([doc_id for doc_id, _ in rows], pa.int64()),
            "text": pa.array([text for _, text in rows], pa.string()),
            **{
                name: pa.array(["extra"] * len(rows), pa.string())
                for name in CLASHING_NAMES
            },
        }
        pq.write_table(
            pa.table(columns), directory / f"{file_index}.parquet", row_group_size=50
        )
    return str(directory)


def make_documents(ids: range) -> list:
    return [(doc_id, random_text(doc_id, 1 + doc_id % 20)) for doc_id in ids]


def check_layout(spark, layout, expected_rows: list):
    """Assert that the layout contains the expected rows in contiguous slots, and return them with their sizes."""
    size_col = document_size().alias("size")
    stored_rows = (
        read_shards(spark, layout)
        .select("doc_id", "text", "shard", "slot", size_col)
        .collect()
    )
    assert sort_rows(row[:2] for row in stored_rows) == sort_rows(expected_rows)
    counts = Counter(row.shard for row in stored_rows)
    assert sorted(row[2:4] for row in stored_rows) == [
        (shard, n) for shard in sorted(counts) for n in range(counts[shard])
    ]
    return stored_rows


def shard_bytes(rows, num_shards: int) -> list[int]:
    return [
        sum(row.size for row in rows if row.shard == shard)
        for shard in range(num_shards)
    ]


@given(st.lists(st.integers(0, 20), min_size=16, max_size=16))
def test_min_cost_flow_matches_brute_force_assignment(costs):
    network = FlowNetwork()
    arcs = [
        network.add_arc(("from", n // 4), ("to", n % 4), 1, cost)
        for n, cost in enumerate(costs)
    ]
    for n in range(4):
        network.add_arc("source", ("from", n), 1)
        network.add_arc(("to", n), "sink", 1)
    network.solve("source", "sink")
    min_cost = min(
        sum(costs[4 * n + dst] for n, dst in enumerate(perm))
        for perm in itertools.permutations(range(4))
    )
    assert sum(map(network.flow, arcs)) == 4
    assert sum(network.flow(arc) * cost for arc, cost in zip(arcs, costs)) == min_cost


@given(
    st.lists(st.tuples(st.integers(0, 10**12), st.integers(0, 6)), min_size=1),
    st.lists(st.integers(0, 9), min_size=1, max_size=6).filter(any),
)
def test_transfers_fill_quotas_with_minimal_data_movement(files, capacities):
    sizes, shards = zip(*files)
    quotas = shard_quotas(sum(sizes), capacities)
    transfers = plan_transfers(sizes, shards, quotas)
    assert [sum(transfer.values()) for transfer in transfers] == list(sizes)
    assert [
        sum(transfer.get(shard, 0) for transfer in transfers)
        for shard in range(len(quotas))
    ] == quotas
    max_retained_bytes = sum(
        min(quota, sum(size for size, src in files if src == shard))
        for shard, quota in enumerate(quotas)
    )
    assert (
        sum(transfer.get(shard, 0) for transfer, shard in zip(transfers, shards))
        == max_retained_bytes
    )


def test_rewrites_only_files_in_over_quota_shards(spark, tmp_path):
    rows_per_file = [
        make_documents(range(100)),
        make_documents(range(100, 900)),
        make_documents(range(900, 1000)),
    ]
    old_layout = one_shard_per_file(
        spark, write_files(tmp_path / "odd name+1%", *rows_per_file)
    )
    new_layout = reshard(spark, old_layout, [1, 1, 1, 2], str(tmp_path / "new"))
    stored_rows = check_layout(spark, new_layout, sum(rows_per_file, []))
    sizes = shard_bytes(stored_rows, 4)
    assert sizes == pytest.approx(shard_quotas(sum(sizes), [1, 1, 1, 2]), abs=20)
    assert [
        old_files[0] == new_files[0]
        for old_files, new_files in zip(old_layout, new_layout)
    ] == [True, False, True]
    assert all(100 <= row.doc_id < 900 for row in stored_rows if row.shard == 1)
    assert reshard(spark, new_layout, sizes, str(tmp_path / "new")) == new_layout


def test_colocates_duplicates_unless_they_exceed_shard_capacity(spark, tmp_path):
    duplicate_texts = [
        random_text(n % 7 if n % 5 == 0 else n % 700, 9) for n in range(1500)
    ]
    rows = [
        (n, text if n % 3 else "a third of all rows " * 3)
        for n, text in enumerate(duplicate_texts)
    ]
    old_layout = one_shard_per_file(
        spark, write_files(tmp_path / "old", *(rows[n::11] for n in range(11)))
    )
    stored_rows = check_layout(
        spark,
        reshard(
            spark, old_layout, [1] * 8, str(tmp_path / "new"), copies_together=True
        ),
        rows,
    )
    sizes = shard_bytes(stored_rows, 8)
    assert max(sizes) - min(sizes) < 0.02 * max(sizes)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in stored_rows}
    )
    assert [text for text in shards_per_text if shards_per_text[text] > 1] == [
        rows[0][1]
    ]


@pytest.mark.parametrize("rows", [edge_case_rows("repeated"), []])
def test_handles_edge_case_rows_and_empty_files(spark, tmp_path, rows):
    old_layout = one_shard_per_file(
        spark, write_files(tmp_path / "old", [], [], [], rows)
    )
    new_layout = reshard(
        spark, old_layout, [1, 1], str(tmp_path / "new"), copies_together=True
    )
    if check_layout(spark, new_layout, rows):
        assert_extra_columns_kept(read_shards(spark, new_layout), "shard", "slot")


def test_rejects_layout_with_directory_paths(spark, tmp_path):
    with pytest.raises(PySparkException, match="must name files"):
        reshard(
            spark,
            [[write_files(tmp_path / "old", make_documents(range(3)))]],
            [1],
            str(tmp_path / "new"),
        )
