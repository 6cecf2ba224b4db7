"""Vectorised word tokenisation of text batches, using UTF-8 byte offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenorbook.llm.arrays import mix64, concat_ranges, counts_to_offsets

WHITE_SPACE = b" \t\n\v\f\r"

_CHUNK_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * count) - 1 for count in range(_CHUNK_BYTES + 1)], np.uint64
)


class Words:
    """Word offsets for a batch of non-null texts, split on `separators`, which must include the space character.

    `data` holds the concatenated texts, each followed by a space, with offsets in `text_starts` and `text_ends`. Words
    are indexed across the batch: word i is `data[starts[i]:ends[i]]`, and text t has `counts[t]` words starting at
    index `firsts[t]`.
    """

    def __init__(self, texts: pa.Array, separators: bytes = WHITE_SPACE):
        byte_lengths = pc.binary_length(texts).to_numpy().astype(np.int64)
        self.data = b" ".join(
            [*texts.cast(pa.large_binary()).to_pylist(), b" " * _CHUNK_BYTES]
        )
        self.text_starts = counts_to_offsets(byte_lengths + 1)
        self.text_ends = self.text_starts + byte_lengths
        in_word = np.frombuffer(
            self.data.translate(bytes(byte not in separators for byte in range(256))),
            bool,
        )
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.firsts = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.firsts, append=len(self.starts))

    def heads(self) -> np.ndarray:
        """Return the first eight bytes of each word as a little-endian integer."""
        return self._chunks(self.starts, self.ends - self.starts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lengths = self.ends - self.starts
        hashes = mix64(self.heads()) + lengths.astype(np.uint64)
        long_words = np.flatnonzero(lengths > _CHUNK_BYTES)
        n_extra_chunks = (lengths[long_words] - 1) // _CHUNK_BYTES
        word_idx = np.repeat(long_words, n_extra_chunks)
        offsets = concat_ranges(1, n_extra_chunks) * _CHUNK_BYTES
        chunks = self._chunks(
            self.starts[word_idx] + offsets, lengths[word_idx] - offsets
        )
        hashes[long_words] += np.add.reduceat(
            mix64(chunks + mix64(offsets)), counts_to_offsets(n_extra_chunks)
        )
        return hashes

    def _chunks(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        sliding_view = np.ndarray(
            len(self.data) - _CHUNK_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        return sliding_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, _CHUNK_BYTES)]
