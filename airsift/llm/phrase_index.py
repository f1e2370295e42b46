"""A positional inverted index with phrase and proximity search.

The index is partitioned by document: each row is a segment holding the postings for a few megabytes of text. Posting
lists are bounded by the segment size regardless of term frequency, and neither indexing nor searching needs a shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from airsift.llm.arrays import (
    lengths_to_offsets,
    change_mask,
    merge_spans,
    segment_ids,
    pack_sequences,
    slices_by_size,
    concat_ranges,
)
from airsift.llm.frames import (
    arrow_schema,
    to_record_batch,
    select_id_and_text,
    arrow_batch_limit,
    stored,
)
from airsift.llm.text import Words, split_words, text_blocks

SEGMENT_TEXT_BYTES = 2 << 20
ROW_GROUP_BYTES = 8 << 20
QUERY_BLOCK_BYTES = 4 << 20

# A word is a sequence of ASCII letters, digits and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not bytes([byte]).isalnum())

_CANDIDATES_PER_BATCH = 500_000
_ITEM_BYTES = 32
_SENTINEL_POSITION = 2**32 - 1
_SEGMENT_SCHEMA = "doc_ids array<long>, doc_words array<long>, terms array<binary>, frequencies array<int>, positions binary"
_MATCH_SCHEMA = "segment long, row_no int, doc_id long, item_id string, exact boolean, start long, end long"

# Writers and readers buffer a whole row group. By default, Parquet first checks the row group size after 100 rows,
# which would be hundreds of megabytes here.
_INDEX_WRITE_OPTIONS = {
    "parquet.block.size": ROW_GROUP_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    # With statistics enabled, the writer retains each row group's full min and max values until the file is closed.
    "parquet.column.statistics.enabled#positions": False,
    # Terms are unique within a segment, so every row group would build a dictionary only to discard it.
    "parquet.enable.dictionary": False,
}


def build_index(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Index all words, ASCII-lowercased, and write the postings as Parquet to a new ``path`` or to scratch storage.

    Each ``segment`` stores its document ids and word counts, its terms and their frequencies, and each term's
    ascending positions as 32-bit integers. Every input row is a separate document, and null text has no words.

    Row groups are about ``ROW_GROUP_BYTES`` in size, so a task that writes or searches the index holds only a few
    segments in memory at a time, regardless of partition size.
    """
    segments = select_id_and_text(docs).mapInArrow(
        partial(_build_segments, schema=arrow_schema(_SEGMENT_SCHEMA)), _SEGMENT_SCHEMA
    )
    with arrow_batch_limit(docs.sparkSession, SEGMENT_TEXT_BYTES):
        return stored(
            segments.withColumn("segment", monotonically_increasing_id()),
            path,
            _INDEX_WRITE_OPTIONS,
        )


def find_phrases(
    index: DataFrame,
    items: DataFrame,
    window: int,
    slop: int = 0,
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Search the index for every ``window``-word phrase in ``items`` (``item_id``, ``text``).

    An item shorter than ``window`` is a single phrase. A match contains the phrase's words in order, with at most
    ``slop`` intervening words, and contains no shorter match. It is ``exact`` if there are no intervening words. Each
    result row is a span of words from ``start`` (inclusive) to ``end`` (exclusive), covered by either the exact or the
    inexact matches of one item. ``segment`` and ``row_no`` identify the document's row.

    Items are sent to the executors in blocks of about ``block_bytes``, and each block requires one scan of the index.
    """
    items = (
        items.select(col("item_id").cast("string"), col("text").cast("string"))
        .dropna(subset="text")
        .distinct()
    )
    num_blocks = (
        1
        + (items.agg(F.sum(octet_length("text") + _ITEM_BYTES)).first()[0] or 0)
        // block_bytes
    )
    results = []
    for block_id in range(num_blocks):
        block = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        ).toArrow()
        search_fn = partial(
            _search_segments,
            items=block,
            window=window,
            slop=slop,
            schema=arrow_schema(_MATCH_SCHEMA),
        )
        with arrow_batch_limit(index.sparkSession, SEGMENT_TEXT_BYTES):
            results.append(stored(index.mapInArrow(search_fn, _MATCH_SCHEMA)))
    return reduce(DataFrame.union, results)


class Postings:
    """The postings of one segment, stored as a sorted array of ``term_id << 32 | position`` keys."""

    def __init__(self, frequencies: np.ndarray, positions: np.ndarray):
        self.frequencies = frequencies
        self._firsts = lengths_to_offsets(frequencies)
        self._positions = positions
        self._keys = np.concatenate(
            [[-1], segment_ids(frequencies) << 32 | positions, [np.iinfo(np.int64).max]]
        )

    def all_of(self, term_ids: np.ndarray) -> np.ndarray:
        return self._positions[
            concat_ranges(self._firsts[term_ids], self.frequencies[term_ids])
        ].astype(np.int64)

    def next(self, term_ids: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Return each term's first position at or after ``start``, or ``_SENTINEL_POSITION`` if there is none."""
        keys = self._keys[
            np.searchsorted(
                self._keys, (term_ids << 32) + start.clip(0, _SENTINEL_POSITION)
            )
        ]
        return np.minimum(keys - (term_ids << 32), _SENTINEL_POSITION)

    def previous(self, term_ids: np.ndarray, stop: np.ndarray) -> np.ndarray:
        """Return each term's last position before ``stop``, or -1 if there is none."""
        keys = self._keys[
            np.searchsorted(self._keys, (term_ids << 32) + stop.clip(0)) - 1
        ]
        return np.maximum(keys - (term_ids << 32), -1)

    def matches(
        self, phrases: np.ndarray, slop: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the phrase index, first position and last position of each match, given equal-length term id rows."""
        by_frequency = np.argsort(self.frequencies[phrases], axis=1, kind="stable")
        rarest_terms = phrases[np.arange(len(phrases)), by_frequency[:, 0]]
        for chunk in slices_by_size(
            self.frequencies[rarest_terms], _CANDIDATES_PER_BATCH
        ):
            phrase_idx = chunk.start + segment_ids(
                self.frequencies[rarest_terms[chunk]]
            )
            positions = self.all_of(rarest_terms[chunk])
            for word_idx in by_frequency.T[1:]:
                offset = word_idx[phrase_idx] - by_frequency[phrase_idx, 0]
                min_positions = positions + offset - slop * (offset < 0)
                within_slop = (
                    self.next(phrases[phrase_idx, word_idx[phrase_idx]], min_positions)
                    <= min_positions + slop
                )
                phrase_idx = phrase_idx[within_slop]
                positions = positions[within_slop]
            first_pos, last_pos = self._tightest(
                phrases[phrase_idx], by_frequency[phrase_idx, 0], positions
            )
            within_slop = (first_pos >= 0) & (
                last_pos - first_pos < phrases.shape[1] + slop
            )
            yield phrase_idx[within_slop], first_pos[within_slop], last_pos[within_slop]

    def _tightest(
        self, phrases: np.ndarray, anchor_idx: np.ndarray, positions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first and last positions of each candidate's minimal matching span.

        Scans backward from the anchor to the first word, forward to the earliest last word, then backward again.
        """
        length = phrases.shape[1]
        for word_idx in reversed(range(length - 1)):
            positions = np.where(
                word_idx < anchor_idx,
                self.previous(phrases[:, word_idx], positions),
                positions,
            )
        for word_idx in range(1, length):
            positions = self.next(phrases[:, word_idx], positions + 1)
        last_pos = positions
        for word_idx in reversed(range(length - 1)):
            positions = self.previous(phrases[:, word_idx], positions)
        return positions, last_pos


@dataclass(frozen=True)
class _Phrases:
    """Equal-length phrases: ``words`` has a row of query vocabulary ids per phrase, ``items`` its source item index."""

    words: np.ndarray
    items: np.ndarray


def _split(texts: pa.Array) -> Words:
    return split_words(texts, SEPARATORS, fold_case=True)


def _build_segments(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, block in text_blocks(batch["text"]):
            words = _split(block)
            terms, term_ids = words.distinct()
            positions = np.sort(
                term_ids.astype(np.int64) << 32 | np.arange(len(term_ids))
            ).astype("<u4")
            list_columns = {
                "doc_ids": batch["doc_id"][rows],
                "doc_words": words.counts,
                "terms": terms,
            }
            list_columns["frequencies"] = np.bincount(term_ids)
            segment = {
                name: pa.ListArray.from_arrays([0, len(values)], values)
                for name, values in list_columns.items()
            }
            yield to_record_batch(
                segment
                | {
                    "positions": pack_sequences(
                        positions, np.array([0, len(positions)])
                    )
                },
                schema,
            )


def _extract_phrases(texts: pa.Array, window: int) -> tuple[pa.Array, list[_Phrases]]:
    words = _split(texts)
    vocabulary, word_ids = words.distinct()
    lengths = np.minimum(words.counts, window)
    groups = []
    for length in np.unique(lengths[lengths > 0]):
        phrase_counts = np.where(lengths == length, words.counts - length + 1, 0)
        groups.append(
            _Phrases(
                word_ids[
                    concat_ranges(words.bounds[:-1], phrase_counts)[:, None]
                    + np.arange(length)
                ],
                segment_ids(phrase_counts),
            )
        )
    return vocabulary, groups


def _search_segments(
    batches: Iterator[pa.RecordBatch],
    items: pa.Table,
    window: int,
    slop: int,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    vocabulary, groups = _extract_phrases(
        items["text"].cast(pa.large_binary()).combine_chunks(), window
    )
    item_ids = items["item_id"].combine_chunks()
    for segment in (
        segment for batch in batches for segment in batch.to_struct_array()
    ):
        positions = np.frombuffer(segment["positions"].as_buffer(), "<u4")
        postings = Postings(segment["frequencies"].values.to_numpy(), positions)
        term_ids = (
            pc.index_in(vocabulary, segment["terms"].values)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        doc_offsets = lengths_to_offsets(segment["doc_words"].values.to_numpy())
        for group in groups:
            phrases = term_ids[group.words]
            has_all_terms = phrases.min(axis=1) >= 0
            for phrase_idx, first_pos, last_pos in postings.matches(
                phrases[has_all_terms], slop
            ):
                spans = _merge_match_spans(
                    group.items[has_all_terms][phrase_idx],
                    first_pos,
                    last_pos,
                    phrases.shape[1],
                    doc_offsets,
                )
                spans["segment"] = pa.repeat(segment["segment"], len(spans["item"]))
                spans["doc_id"] = segment["doc_ids"].values.take(spans["row_no"])
                yield to_record_batch(
                    spans | {"item_id": item_ids.take(spans["item"])}, schema
                )


def _merge_match_spans(
    item_idx: np.ndarray,
    first_pos: np.ndarray,
    last_pos: np.ndarray,
    length: int,
    doc_offsets: np.ndarray,
) -> dict[str, np.ndarray]:
    """Drop matches that cross a document boundary, then merge overlapping ones by document, item and ``exact``."""
    doc_idx = np.searchsorted(doc_offsets, first_pos, "right") - 1
    group_keys = {
        "row_no": doc_idx,
        "item": item_idx,
        "exact": last_pos - first_pos + 1 == length,
    }
    order = np.lexsort([first_pos, *group_keys.values()])
    order = order[(last_pos < doc_offsets[doc_idx + 1])[order]]
    is_group_start = change_mask(*(key[order] for key in group_keys.values()))
    shift = (np.cumsum(is_group_start) - 1 << 32) - doc_offsets[doc_idx[order]]
    starts, ends = merge_spans(first_pos[order] + shift, last_pos[order] + 1 + shift)
    group_first_idx = order[is_group_start][starts >> 32]
    return {name: key[group_first_idx] for name, key in group_keys.items()} | {
        "start": starts & _SENTINEL_POSITION,
        "end": ends & _SENTINEL_POSITION,
    }
