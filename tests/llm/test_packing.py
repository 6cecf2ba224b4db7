"""Tests for tokenization, chunking and sequence packing against direct tokenizer output and naive bin packing."""

import math
import os
import random
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tenorbook.llm.packing import (
    BestFitPacker,
    assemble_sequences,
    pack_pieces,
    tokenize_pieces,
)
from tests.llm.corpora import (
    assert_extra_columns_kept,
    make_documents_df,
    sort_rows,
    edge_case_rows,
    random_text,
)

EDGE_CASE_TEXT = "It's  İSTANBUL's ΟΔΟΣ J\u030c e\u0301 \u0301a\xa0b\u2003c\x1cd\x85e <|endoftext|>x 12,5...\r\n\v\fend "


@given(st.lists(st.integers(1, 20), max_size=200), st.integers(1, 6))
def test_bitset_best_fit_matches_linear_scan(lengths, max_open_bins):
    packer = BestFitPacker(20, max_open_bins)
    open_bin_fills = {}
    used_bins = set()
    for length in lengths:
        bin_id, offset = packer.place(length)
        assert offset == max(
            (fill for fill in open_bin_fills.values() if fill + length <= 20), default=0
        )
        assert (bin_id in used_bins) == (offset > 0)
        if offset:
            # Bins with the same fill level are interchangeable.
            del open_bin_fills[
                next(key for key, fill in open_bin_fills.items() if fill == offset)
            ]
        used_bins.add(bin_id)
        if offset + length < 20:
            open_bin_fills[object()] = offset + length
        if len(open_bin_fills) > max_open_bins:
            del open_bin_fills[max(open_bin_fills, key=open_bin_fills.get)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_packed_token_ids_match_tokenizer_output(spark, name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    rows = [
        *edge_case_rows(EDGE_CASE_TEXT),
        *((n, "a " * n) for n in (62, 63, 64, 127, 128)),
    ]
    tokenizer = Tokenizer.from_file(path)
    expected = []
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected += [
            (doc_id, start // 64, start, ids[start : start + 64])
            for start in range(0, len(ids), 64)
        ]

    packed = pack_pieces(
        tokenize_pieces(make_documents_df(spark, rows), path, sequence_length=64),
        64,
        open_bins=4,
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed).collect()
    }
    unpacked = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length].tolist(),
        )
        for row in packed.collect()
    ]
    assert sort_rows(unpacked) == sort_rows(expected)
    assert max(map(len, sequences.values())) == 64


def test_parallel_packing_is_dense_and_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [min(4096, math.ceil(rng.lognormvariate(6.5, 1))) for _ in range(20_000)]
    pieces = spark.createDataFrame(
        [(n, 0, length) for n, length in enumerate(lengths)],
        ["doc_id", "piece", "length"],
    )
    packed = (
        pack_pieces(pieces)
        .toPandas()
        .sort_values(["sequence_id", "offset"], ignore_index=True)
    )
    end_offsets = packed.groupby("sequence_id").length.cumsum()
    assert (
        end_offsets - packed.length == packed.offset
    ).all() and end_offsets.max() <= 4096
    assert packed.sequence_id.nunique() <= 1.005 * sum(lengths) / 4096
    assert sort_rows(pack_pieces(pieces.repartition(5)).collect()) == sort_rows(
        packed.values.tolist()
    )


def test_packing_preserves_extra_columns_and_rejects_oversized_pieces(spark):
    pieces = make_documents_df(spark, [(1, random_text(0, 3))]).selectExpr(
        "*", "0 AS piece", "9 AS length"
    )
    assert_extra_columns_kept(pack_pieces(pieces), "offset")
    with pytest.raises(ValueError, match="9 tokens"):
        pack_pieces(pieces, sequence_length=8)


def test_handles_empty_input(spark):
    assert pack_pieces(tokenize_pieces(make_documents_df(spark, []))).collect() == []
