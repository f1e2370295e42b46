"""Vectorized word splitting and hashing for blocks of texts, without allocating a Python object per word."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airsift.llm.arrays import (
    lengths_to_offsets,
    slices_by_size,
    concat_ranges,
    splitmix64,
    segment_sums,
    unpack_sequences,
)

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 4 << 20

# Memory overhead per row or cached word, excluding its own bytes.
_OVERHEAD_BYTES = 150
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WIDE_SPACE_LEADS = b"\xc2\xe1\xe2\xe3"
_LAST_LATIN = "\u024f"
_LOW_BYTES = np.array([256**count - 1 for count in range(9)], np.uint64)


def text_blocks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield row slices and their binary texts in blocks of about ``BLOCK_BYTES``, without splitting any text.

    Null text is treated as empty.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    for row_slice in slices_by_size(
        pc.binary_length(texts).to_numpy() + _OVERHEAD_BYTES, BLOCK_BYTES
    ):
        yield row_slice, texts[row_slice]


def byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``members``."""
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def is_latin(text: str) -> bool:
    """Return whether all characters are Latin, and so already in NFC with classes stable across Unicode versions."""
    return text.isascii() or max(text) <= _LAST_LATIN


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words ``bounds[t]:bounds[t + 1]``."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def to_arrow(self) -> pa.Array:
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(offsets) - 1, 2))

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's dictionary index."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading it in eight-byte chunks."""
        uint64_view = np.ndarray(
            len(self.data), "<u8", self.data + bytes(8), strides=(1,)
        )
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTES[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        long_word_indices = np.flatnonzero(lengths > 8)
        chunk_counts = (lengths[long_word_indices] - 1) // 8
        chunk_offsets = 8 * concat_ranges(1, chunk_counts)
        word_indices = np.repeat(long_word_indices, chunk_counts)
        tail_chunks = (
            uint64_view[self.starts[word_indices] + chunk_offsets]
            & _LOW_BYTES[np.minimum(lengths[word_indices] - chunk_offsets, 8)]
        )
        hashes[long_word_indices] += segment_sums(
            splitmix64(tail_chunks ^ splitmix64(chunk_offsets)),
            lengths_to_offsets(chunk_counts),
        )
        return splitmix64(hashes)

    def windows(self, length: int, pad: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every sliding window of ``length`` words, and the window count for each text.

        With ``pad``, a text with at least one word but fewer than ``length`` is padded to a single window.
        """
        counts = self.counts
        padded_offsets = lengths_to_offsets(counts + length - 1)
        padded_hashes = np.zeros(padded_offsets[-1] + length, np.uint64)
        padded_hashes[concat_ranges(padded_offsets[:-1], counts)] = self.hashes()
        weighted_sums = np.zeros(padded_offsets[-1], np.uint64)
        for position, weight in enumerate(splitmix64(np.arange(length)) | 1):
            weighted_sums += (
                padded_hashes[position : position + len(weighted_sums)] * weight
            )
        window_counts = np.maximum(counts - length + 1, pad & (counts > 0))
        return (
            splitmix64(
                weighted_sums[concat_ranges(padded_offsets[:-1], window_counts)]
            ),
            window_counts,
        )


def split_words(
    texts: pa.Array, separators: bytes = WHITE_SPACE, fold_case: bool = False
) -> Words:
    """Split texts on ASCII ``separators``, which must include newline. ``fold_case`` lowercases ASCII letters."""
    data = b"\n".join([b"", *texts.to_pylist(), b""])
    data = data.lower() if fold_case else data
    is_separator = byte_membership_mask(data, separators)
    starts, ends = (
        (np.flatnonzero(is_separator[1:] != is_separator[:-1]) + 1)
        .reshape(-1, 2)
        .T.copy()
    )
    return Words(
        data,
        starts,
        ends,
        np.searchsorted(
            starts, lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)
        ),
    )


def split_before_spaces(texts: pa.Array, unless_next: bytes = b"") -> Words:
    """Split before the whitespace character preceding each word, unless the word starts with a byte in ``unless_next``.

    Common pre-tokenizer patterns never match across these boundaries, so the parts can be tokenized independently.
    """
    values, offsets = unpack_sequences(texts, np.uint8)
    data = values.tobytes()
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        byte_membership_mask(data, WHITE_SPACE)[:-1]
        & ~byte_membership_mask(data, WHITE_SPACE + _WIDE_SPACE_LEADS + unless_next)[1:]
    )
    is_boundary[offsets - 1] = False
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Words(
        data, boundaries[:-1], boundaries[1:], np.searchsorted(boundaries, offsets)
    )


class BoundedWordCache:
    """Caches the per-word results of a batch function. All entries are evicted once the size exceeds ``max_bytes``."""

    def __init__(self, max_bytes: int = 80 << 20):
        self._max_bytes = max_bytes
        self._bytes = 0
        self._known = {}

    def lookup(
        self, words: list[bytes], compute: Callable[[list[bytes]], Iterable]
    ) -> list:
        if self._bytes > self._max_bytes:
            self._bytes, self._known = 0, {}
        cache = self._known
        if misses := list(dict.fromkeys(word for word in words if word not in cache)):
            cache.update(zip(misses, compute(misses), strict=True))
            self._bytes += 3 * sum(map(len, misses)) + _OVERHEAD_BYTES * len(misses)
        return [cache[word] for word in words]


def expand_token_ids(
    token_ids: list[bytes], word_indices: np.ndarray, text_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the packed 32-bit token ids of distinct words to all words, returning the ids and per-text offsets."""
    ids, word_offsets = unpack_sequences(
        pa.array(token_ids, pa.large_binary()).take(word_indices), "<u4"
    )
    return ids, word_offsets[text_offsets]
