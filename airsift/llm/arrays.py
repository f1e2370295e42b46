"""NumPy helpers for ragged arrays: many short sequences stored contiguously in one flat array."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_INCREMENT = 0x9E3779B97F4A7C15
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def splitmix64(seeds: np.ndarray, draw_index: int = 0) -> np.ndarray:
    """Return the SplitMix64 output at ``draw_index`` for each 64-bit seed. Distinct seeds never collide."""
    mixed = seeds.view(np.uint64) + np.uint64((draw_index + 1) * _INCREMENT % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each sequence, or zero for an empty one."""
    totals = np.zeros(
        len(offsets) - 1, np.int64 if values.dtype == bool else values.dtype
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[non_empty], dtype=totals.dtype
    )
    return totals


def slices_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``limit``. An oversized element gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row in any column. The first row is always true."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def duplicate_masks(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: all duplicated rows, and one occurrence of each distinct row."""
    order = np.argsort(columns[0]) if len(columns) == 1 else np.lexsort(columns)
    is_group_start = change_mask(*(column[order] for column in columns))
    is_duplicate = np.empty_like(is_group_start)
    is_representative = np.empty_like(is_group_start)
    is_duplicate[order], is_representative[order] = (
        ~(is_group_start & np.roll(is_group_start, -1)),
        is_group_start,
    )
    return is_duplicate, is_representative


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans. The input must be sorted by start."""
    running_max_end = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > running_max_end[:-1]
    return starts[is_new_span], running_max_end[np.roll(is_new_span, -1)]


def pack_sequences(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each sequence into one binary value, so Spark can transfer it without per-element processing."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def unpack_sequences(
    column: pa.Array | pa.ChunkedArray, dtype: type | str
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into flat values and offsets; the inverse of :func:`pack_sequences`."""
    column = column.cast(pa.large_binary())
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    if not len(column):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    values = np.frombuffer(data[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list. Ten times as fast as ``to_pylist``, which creates Arrow scalars."""
    return values.to_numpy(zero_copy_only=False).tolist()


class TimeMajorLayout:
    """Time-major layout for vectorising a recurrence across sequences: all first elements, then all second, and so on.

    Sequences are sorted by descending length, so those active at a step are a prefix of those at the previous step.
    """

    def __init__(self, lengths: np.ndarray):
        ranks = np.empty(len(lengths), np.int64)
        ranks[np.argsort(-lengths, kind="stable")] = np.arange(len(lengths))
        self.widths = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
        offsets = lengths_to_offsets(self.widths)
        self.steps = [slice(start, stop) for start, stop in pairwise(offsets.tolist())]
        self.places = offsets[concat_ranges(0, lengths)] + np.repeat(ranks, lengths)

    def arrange(self, values: np.ndarray) -> np.ndarray:
        """Reorder values from sequence-major to time-major. Indexing with ``places`` restores the original order."""
        time_major = np.empty_like(values)
        time_major[self.places] = values
        return time_major
