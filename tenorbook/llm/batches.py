"""Helpers for processing Arrow batches with NumPy in chunks of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8, struct
from pyspark.sql.types import StructType

from tenorbook.llm.arrays import find_run_starts

MAX_CHUNK_BYTES = 2 * 2**20


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with at most `max_bytes` of `text`, not counting each chunk's first row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        starts = find_run_starts(np.cumsum(sizes, dtype=np.int64) // max_bytes)
        for start, length in zip(starts, np.diff(starts, append=len(batch))):
            yield batch.slice(start, length)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Realign batches so that no group spans two of them. The input must be sorted by the integer `keys`."""
    pending = []
    for batch in batches:
        if len(batch):
            combined = pa.concat_batches([*pending, batch])
            last_group_start = find_run_starts(
                *(combined[key].to_numpy() for key in keys)
            )[-1]
            pending = [combined.slice(last_group_start)]
            if last_group_start:
                yield combined.slice(0, last_group_start)
    yield from pending


def map_rows(
    df: DataFrame,
    transform: Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    """Apply `transform` with `mapInArrow`, wrapping rows in a struct to support column names that contain dots."""

    def unwrap_and_transform(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return transform(
            pa.RecordBatch.from_struct_array(batch["row"]) for batch in batches
        )

    return df.select(struct("*").alias("row")).mapInArrow(unwrap_and_transform, schema)


def with_text_columns(
    documents: DataFrame, compute: Callable[[pa.Array], Sequence[pa.Array]], schema: str
) -> DataFrame:
    """Add the columns in `schema` by calling `compute` on each chunk of texts, with nulls passed as empty strings.

    Existing columns with the same names are replaced. Invalid UTF-8 bytes in the text become U+FFFD.
    """
    added_schema = StructType.fromDDL(schema)
    input_df = documents.drop(*added_schema.names).withColumn(
        "text", make_valid_utf8(col("text").cast("string"))
    )
    output_schema = StructType([*input_df.schema, *added_schema])

    def append_columns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches):
            yield pa.record_batch(
                [*chunk.columns, *compute(chunk["text"].fill_null(""))],
                names=output_schema.names,
            )

    return map_rows(input_df, append_columns, output_schema)


def to_list_array(values: np.ndarray | pa.Array, counts: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat `values` and the list lengths in `counts`."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)).astype(np.int32), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values and the length of each list. Inverse of `to_list_array`."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).fill_null(
        0
    ).to_numpy().astype(np.int64)


def pack_binary_array(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Like `to_list_array`, but pack each list into a binary value so that Spark moves it as opaque bytes."""
    offsets = (np.append(0, np.cumsum(counts)) * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def unpack_binary_array(
    packed: pa.Array | pa.ChunkedArray, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Return the unpacked values and the length of each list. Inverse of `pack_binary_array`."""
    values = np.frombuffer(b"".join(packed.to_pylist()), dtype)
    return (
        values,
        pc.binary_length(packed).to_numpy().astype(np.int64) // values.itemsize,
    )
