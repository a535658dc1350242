"""NumPy and Arrow helpers for the work inside one task."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

Batches = Iterator[pa.RecordBatch]

# The text that a task works on at once. Its arrays take about twenty times as much memory.
BLOCK_BYTES = 4 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive pieces starts, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ragged_range(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges ``start .. start + length``, one after another."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def is_run_start(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before it. The first row does."""
    starts = np.zeros(len(columns[0]), bool)
    starts[:1] = True
    for column in columns:
        starts[1:] |= column[1:] != column[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The different values, ascending."""
    ordered = np.sort(values)
    return ordered[is_run_start(ordered)]


def find_sorted_indices(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(values), -1)
    at = np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)
    return np.where(ordered[at] == values, at, -1)


def mix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection on 64-bit words that spreads every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def numbers(column: pa.Array) -> np.ndarray:
    """An Arrow column of numbers or booleans, without nulls, as a NumPy array."""
    return column.to_numpy(zero_copy_only=False)


def blocks(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = BLOCK_BYTES
) -> Batches:
    """Cut batches between rows so that each holds about ``limit`` bytes in a column."""
    for batch in batches:
        for part in bounded_slices(numbers(pc.binary_length(batch[column])), limit):
            yield batch[part]


def unpack_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column, end to end, and the offsets of its values."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column whose values are the memory of consecutive pieces of an array."""
    ends = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(ends), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, buffers).cast(
        pa.binary()
    )


def unpack_lists(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The elements of a column of number lists, end to end, and the offsets of its lists."""
    return numbers(column.flatten()), lengths_to_offsets(
        numbers(column.value_lengths())
    )


def pack_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """A list column whose lists are consecutive pieces of an array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def group_batches_by_key(batches: Batches, *keys: str) -> Iterator[Batches]:
    """For batches sorted by numeric keys, the pieces of each key's rows, without gathering them."""

    def pieces():
        for batch in batches:
            columns = [numbers(batch[key]) for key in keys]
            for start, stop in pairwise(
                [*np.flatnonzero(is_run_start(*columns)), len(batch)]
            ):
                yield [column[start] for column in columns], batch.slice(
                    start, stop - start
                )

    for _, group in groupby(pieces(), itemgetter(0)):
        yield map(itemgetter(1), group)
