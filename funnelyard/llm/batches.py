"""Helpers for processing Arrow batches with NumPy in Spark tasks."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE_BYTE = ord(" ")
WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))
# Byte lookup table that lowercases A-Z and maps non-alphanumeric ASCII characters to a space.
NORMALIZATION_TABLE = np.frombuffer(
    bytes(byte if byte in WORD_BYTES else SPACE_BYTE for byte in range(256)).lower(),
    np.uint8,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded tokens in input order: each token's `text` index and its `entry` index into `vocabulary`."""

    text: np.ndarray
    entry: np.ndarray
    vocabulary: pa.Array


def iter_chunk_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return index ranges of consecutive items that total at most `max_size`, excluding each range's last item."""
    return pairwise(
        [
            *find_run_starts(sizes_to_offsets(sizes)[:-1] // max_size).tolist(),
            len(sizes),
        ]
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of a non-null column, which bounds task memory better than a row limit."""
    for batch in batches:
        for start, end in iter_chunk_bounds(
            pc.binary_length(batch[column]).to_numpy(), max_bytes
        ):
            yield batch[start:end]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges `[start, start + size)` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def subdivide_offsets(offsets: np.ndarray, chunk_size: int) -> np.ndarray:
    """Split each item delimited by `offsets` into chunks of up to `chunk_size`, and return their start offsets."""
    chunk_counts = -(-np.diff(offsets) // chunk_size)
    return (
        np.repeat(offsets[:-1], chunk_counts)
        + concat_ranges(0, chunk_counts) * chunk_size
    )


def unpack_column(
    column: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a non-null string or binary column into a flat array of values and its row offsets."""
    column = column.cast(pa.large_binary())
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_column(
    values: np.ndarray, offsets: np.ndarray, arrow_type: pa.DataType = pa.binary()
) -> pa.Array:
    """Invert `unpack_column`. Spark transfers each packed row as one block of bytes, not element by element."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    return pa.Array.from_buffers(
        arrow_type,
        len(byte_offsets) - 1,
        [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)],
    )


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def compute_prefix_hashes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of every byte prefix of each string, and the string offsets. Strings must be non-empty."""
    data, offsets = unpack_column(strings)
    sizes = np.diff(offsets)
    byte_hashes = splitmix64((concat_ranges(1, sizes) << 8 | data).view(np.uint64))
    prefix_sums = np.cumsum(byte_hashes)
    return (
        prefix_sums
        - np.repeat(prefix_sums[offsets[:-1]] - byte_hashes[offsets[:-1]], sizes),
        offsets,
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """Lowercase A-Z and replace non-alphanumeric ASCII characters with spaces."""
    data, offsets = unpack_column(texts)
    return pack_column(NORMALIZATION_TABLE[data], offsets, pa.string())


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    return TokenizedTexts(
        pc.list_parent_indices(token_lists).filter(non_empty).to_numpy(),
        encoded.indices.to_numpy(),
        encoded.dictionary,
    )
