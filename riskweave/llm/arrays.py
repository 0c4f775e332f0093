"""Small NumPy and Arrow helpers for the work inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard

# The odd multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers, one to one."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def uniform(hashes: np.ndarray) -> np.ndarray:
    """Hashes as numbers strictly between 0 and 1. Unlike a generator's, they are the same when a task runs again."""
    return ((hashes >> 12).view(np.int64) + 0.5) * 2.0**-52


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size says, laid end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal values begins."""
    return np.flatnonzero(
        np.concatenate([[True], values[1:] != values[:-1]])[: len(values)]
    )


def slice_batches_by_bytes(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """The rows in slices with about ``max_bytes`` of text, which bounds a task's arrays. Texts stay whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        # Rows count too, so that a slice of tiny texts stays small.
        starts = run_starts(sizes_to_offsets(sizes + 256)[:-1] // max_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts laid end to end, and the offsets of the texts in them."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The bytes of the values between each two offsets, without a copy."""
    buffers = [
        None,
        pa.py_buffer(np.asarray(offsets, np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def hash_binary_values(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


class WordSpans(NamedTuple):
    """The words of several texts, as ranges of ``data``. Text ``i`` has those from ``offsets[i]`` to the next."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def values(self) -> pa.Array:
        """The words themselves."""
        return binary_array(
            self.data[~is_space(self.data)], sizes_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        coded = self.values().dictionary_encode()
        return hash_binary_values(coded.dictionary)[coded.indices.to_numpy()]


def is_space(data: np.ndarray) -> np.ndarray:
    """Which bytes are ASCII white space."""
    return (data == 32) | (data - np.uint8(9) < 5)


def split_words(texts: pa.Array, lower: bool = False) -> WordSpans:
    """Split texts at ASCII white space; with ``lower``, after lower-casing A to Z."""
    data, bounds = get_bytes_and_offsets(pc.ascii_lower(texts) if lower else texts)
    inside = ~is_space(data)
    joined = np.zeros(len(data) + 1, bool)
    joined[1:-1] = inside[1:] & inside[:-1]
    joined[bounds] = False
    starts = np.flatnonzero(inside & ~joined[:-1])
    return WordSpans(
        data,
        starts,
        np.flatnonzero(inside & ~joined[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` consecutive hashes, in a number of steps that is logarithmic in the size."""
    if size == 1 or len(hashes) < size:
        return hashes[: max(0, len(hashes) - size + 1)]
    if size % 2:
        return mix64(
            ngram_hashes(hashes, size - 1)[:-1] * GOLDEN_RATIO_64 + hashes[size - 1 :]
        )
    halves = ngram_hashes(hashes, size // 2)
    return mix64(halves[: -(size // 2)] * GOLDEN_RATIO_64 + halves[size // 2 :])


def compress_ints(numbers: np.ndarray) -> bytes:
    """Compress integers. Their bytes are grouped by significance first, since the high ones are mostly zero."""
    return zstandard.compress(
        np.ascontiguousarray(numbers)
        .view(np.uint8)
        .reshape(-1, numbers.itemsize)
        .T.tobytes(),
        1,
    )


def decompress_ints(data: bytes, dtype: type) -> np.ndarray:
    """The inverse of ``squeeze``."""
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return planes.T.reshape(-1).view(dtype)
