"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each element assigns the ranks 0 to m - 1 to the m slots using its own random permutation, and adds a random fraction
to each. A slot keeps its minimum value. As in MinHash, two sets match in a slot with probability equal to their Jaccard
similarity, but an element that is the minimum in one slot is less likely to be so in another, which lowers variance.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from airsift.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    segment_ids,
    slices_by_size,
    concat_ranges,
    splitmix64,
    segment_sums,
)
from airsift.llm.text import split_words

_UNSET = np.iinfo(np.uint64).max
_PERMUTATION_CELLS = 4 << 20


def hash_shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles of ``words`` words, and per-text offsets.

    ASCII letters are lowercased. A text with fewer words produces a single shingle containing all of them.
    """
    hashes, counts = split_words(texts, fold_case=True).windows(words, pad=True)
    offsets = lengths_to_offsets(counts)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = change_mask(hashes, segment_ids(counts))
    return hashes[is_first], lengths_to_offsets(segment_sums(is_first, offsets))


def compute_signatures(
    elements: np.ndarray, offsets: np.ndarray, num_slots: int
) -> np.ndarray:
    """Return ``num_slots`` values per set, each with the rank in the high 32 bits and the fraction in the low 32 bits.

    Ranks are assigned in ascending order, for a batch of sets at a time. A set is complete once all its slots are
    filled, since later ranks cannot lower a minimum. A set of n elements thus takes about n + m log m steps, not n * m.
    """
    sizes = np.diff(offsets)
    signatures = np.empty((len(sizes), num_slots), np.uint64)
    size_order = np.argsort(sizes)
    for batch_slice in slices_by_size(
        sizes[size_order], _PERMUTATION_CELLS // num_slots
    ):
        set_ids = size_order[batch_slice]
        signatures[set_ids] = _assign_ranks(
            elements[concat_ranges(offsets[set_ids], sizes[set_ids])],
            sizes[set_ids],
            num_slots,
        )
    return signatures


def _assign_ranks(
    elements: np.ndarray, sizes: np.ndarray, num_slots: int
) -> np.ndarray:
    signatures = np.full((len(sizes), num_slots), _UNSET, np.uint64)
    set_ids = segment_ids(sizes)
    permutations = None
    row_offsets = None
    for rank in range(num_slots):
        # One step of a Fisher-Yates shuffle: assign this rank to the entries at ``swap_indices``.
        random_bits = splitmix64(elements, rank)
        swap_indices = rank + (
            (random_bits >> 32) * np.uint64(num_slots - rank) >> 32
        ).view(np.int64)
        slot_indices = (
            permutations[row_offsets + swap_indices] if rank else swap_indices
        )
        np.minimum.at(
            signatures.reshape(-1),
            set_ids * num_slots + slot_indices,
            random_bits & 0xFFFFFFFF | rank << 32,
        )

        active = np.flatnonzero((signatures.max(axis=1) == _UNSET)[set_ids])
        if not len(active):
            break
        elements = elements[active]
        set_ids = set_ids[active]
        swap_indices = swap_indices[active]
        if not rank:
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(active)
            )
        row_offsets = (
            row_offsets[active] if rank else np.arange(len(active)) * num_slots
        )
        permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
    return signatures
