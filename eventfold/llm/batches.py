"""Helpers for processing Arrow record batches in Spark tasks."""

import pickle
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

Batches = Iterable[pa.RecordBatch]

CHUNK_BYTES = 8 << 20
# Fixed per-row overhead, which keeps chunks bounded even when every text is empty.
_ROW_BYTES = 64


def chunks(
    batches: Batches, column: str, target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into non-empty chunks holding roughly `target_bytes` of `column` each."""
    pending_slices, remaining_bytes = [], target_bytes
    for batch in batches:
        byte_offsets = offsets(pc.binary_length(batch[column]).to_numpy() + _ROW_BYTES)
        start = 0
        while start < batch.num_rows:
            end = min(
                int(
                    np.searchsorted(byte_offsets, byte_offsets[start] + remaining_bytes)
                ),
                batch.num_rows,
            )
            pending_slices.append(batch[start:end])
            remaining_bytes -= byte_offsets[end] - byte_offsets[start]
            start = end
            if remaining_bytes <= 0:
                yield pa.concat_batches(pending_slices)
                pending_slices, remaining_bytes = [], target_bytes
    if pending_slices:
        yield pa.concat_batches(pending_slices)


def offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the prefix sums of `lengths`: each segment's start offset, then the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges `[start, start + length)` into one array."""
    range_offsets = offsets(lengths)
    return np.arange(range_offsets[-1]) + np.repeat(
        starts - range_offsets[:-1], lengths
    )


def to_binary(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Pack `values` into an Arrow binary array with `lengths[i]` elements in row `i`."""
    buffers = [
        None,
        pa.py_buffer(offsets(lengths) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def from_binary(
    column: pa.Array | pa.ChunkedArray, dtype: str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary or string column into a flat `dtype` array and per-row element counts."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary())
    _, byte_offsets, data = column.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int64, len(column) + 1, 8 * column.offset
    )
    values = np.frombuffer(data or b"", np.uint8)[
        byte_offsets[0] : byte_offsets[-1]
    ].view(dtype)
    return values, np.diff(byte_offsets) // values.itemsize


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: the vocabulary, each word's index in it, and per-text word counts."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word `values` for each text."""
        return np.bincount(self.owners(), values, len(self.lengths)).astype(np.float64)


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts on ASCII whitespace."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    words = word_lists.flatten()
    # Splitting a blank text yields one empty token, which must not count as a word.
    is_word = pc.binary_length(words).to_numpy() > 0
    lengths = word_lists.value_lengths().to_numpy().astype(np.int64)
    lengths -= ~is_word[offsets(lengths)[:-1]]
    encoded = (words if is_word.all() else words.filter(is_word)).dictionary_encode()
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), lengths)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a fully qualified Spark URI to a PyArrow filesystem and path for use in a task."""
    scheme, _, location = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + location.lstrip("/")
    return fs.FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{location}")


class _PickledByValue:
    def __init__(self, value: object) -> None:
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class definition. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(value))
