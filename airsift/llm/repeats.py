"""Repeated passage detection by window doubling (based on Karp, Miller and Rosenberg, 1972).

A window can only repeat if both its halves do. The first level therefore counts all windows of a few words, and each
later level counts only those whose halves were repeated at the previous level. A window's hash is computed from the
hashes of its halves, without rereading the text.

Windows are packed into one row per text block and bucket for the shuffle, and the bucket count scales with the input
to keep buckets small. To avoid skew from frequent passages, a block sends only one occurrence of a window to that
window's hash bucket. The other occurrences are already known to be duplicates and are bucketed by document instead.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, octet_length

from airsift.llm.arrays import (
    change_mask,
    merge_spans,
    segment_ids,
    pack_sequences,
    concat_ranges,
    duplicate_masks,
    splitmix64,
    unpack_sequences,
)
from airsift.llm.frames import (
    RollingCheckpoint,
    arrow_schema,
    to_record_batch,
    select_id_and_text,
    stored,
    workspace,
)
from airsift.llm.text import split_words, text_blocks

SEED_WORDS = 12
BUCKET_TEXT_BYTES = 4 << 20

# ``doc``, ``version`` and ``start`` locate a window; ``version`` distinguishes texts that share an id. ``name`` is the
# window's hash, ``half`` is the hash of its second half, and ``known`` flags known duplicates. ``half`` extends the key
# to 128 bits at levels that determine the result; at other levels, a hash collision only keeps extra candidates.
_FIELD_DTYPES = {
    "doc": "<i8",
    "version": "<i4",
    "start": "<i4",
    "name": "<u8",
    "half": "<u8",
    "known": "?",
}
_PACKED_WINDOWS_SCHEMA = ", ".join(
    ["bucket long", *(f"{field} binary" for field in _FIELD_DTYPES)]
)
_SPANS_SCHEMA = "spans array<struct<start: int, end: int>>"

Windows = dict[str, np.ndarray]


def remove_repeats(
    docs: DataFrame, window: int = 50, keep_spacing: bool = True, passes: int = 2
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that occurs more than once in the corpus.

    Returns each row's ``doc_id``, remaining ``text``, ``n_words``, ``n_removed`` and removed ``spans`` as word offsets.
    Words are split on ASCII whitespace. If ``keep_spacing`` is false, the remaining words are joined by single spaces.
    To reduce disk usage, the first level scans the texts ``passes`` times and shuffles a subset of windows per pass.

    All occurrences are removed, including those in duplicate rows. Null text is treated as empty, and long texts are
    not truncated. Rows with null or duplicate ids are processed normally. Empty input returns no rows, and other
    columns are ignored.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    lengths = [window]
    while lengths[0] > SEED_WORDS or lengths[0] == window > 1:
        lengths.insert(0, (lengths[0] + 1) // 2)

    texts = _with_document_keys(docs)
    with workspace(docs.sparkSession) as persist_result:
        *_, (_, repeated_df) = _iter_repeated_windows(
            texts, lengths, passes, decisive=window
        )
        spans_df = persist_result(_covered_spans(repeated_df, window))

    joined_df = texts.join(
        spans_df.hint("shuffle_hash"), ["doc", "version"], "left"
    ).select("doc_id", "text", "spans")
    output_schema = (
        f"doc_id long, text string, n_words long, n_removed long, {_SPANS_SCHEMA}"
    )
    return joined_df.mapInArrow(
        partial(
            _remove_spans_from_batches,
            keep_spacing=keep_spacing,
            schema=arrow_schema(output_schema),
        ),
        output_schema,
    )


def repeat_lengths(docs: DataFrame, min_length: int = 8, passes: int = 2) -> DataFrame:
    """Estimate repeat lengths by doubling the window from ``min_length`` words until no window repeats.

    Returns each row's ``doc_id`` and ``repeat_length``: the largest tested length with a repeated window, or 0. The
    row's longest repeat is less than twice that length. Edge cases are handled as in :func:`remove_repeats`.
    """
    texts = _with_document_keys(docs)
    with workspace(docs.sparkSession) as persist_result:
        level_dfs = [
            stored(
                _covered_spans(repeated_df, length).select(
                    "doc", "version", lit(length).alias("length")
                )
            )
            for length, repeated_df in _iter_repeated_windows(
                texts, (min_length << level for level in count()), passes
            )
        ]
        max_lengths_df = persist_result(
            reduce(DataFrame.union, level_dfs)
            .groupBy("doc", "version")
            .agg(F.max("length").alias("length"))
        )
    return texts.join(max_lengths_df, ["doc", "version"], "left").selectExpr(
        "doc_id", "coalesce(length, 0) AS repeat_length"
    )


def _with_document_keys(docs: DataFrame) -> DataFrame:
    return select_id_and_text(docs).selectExpr(
        "*", "coalesce(doc_id, 0) AS doc", "hash(text) AS version"
    )


def _iter_repeated_windows(
    texts: DataFrame, lengths: Iterable[int], passes: int, decisive: int = 0
) -> Iterator[tuple[int, DataFrame]]:
    """Yield each length with its repeated windows, packed and bucketed by document.

    Each DataFrame is valid only until the next level is requested. Iteration stops after the first empty level.
    Lengths of at least ``decisive`` determine the result, so windows extended to those lengths use 128-bit keys.
    """
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        text_bytes // BUCKET_TEXT_BYTES,
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    filter_repeated = partial(_keep_repeated, buckets=buckets)

    lengths = iter(lengths)
    length = next(lengths)
    generate_seeds = partial(
        _seed_windows, length=length, passes=passes, buckets=buckets
    )
    # A window's bucket depends on its block, so sort to keep block boundaries deterministic across task retries.
    sorted_df = texts.drop("doc_id").sortWithinPartitions("doc", "version")
    seed_dfs = [
        sorted_df.mapInArrow(
            partial(generate_seeds, share=pass_index), _PACKED_WINDOWS_SCHEMA
        )
        for pass_index in range(passes)
    ]
    checkpoint = RollingCheckpoint(texts.sparkSession)
    repeated_df = checkpoint.store(
        *(_apply_per_bucket(seed_df, filter_repeated) for seed_df in seed_dfs)
    )
    yield length, repeated_df
    for next_length in lengths:
        if repeated_df.isEmpty():
            return
        extend = partial(
            _extend_windows,
            step=next_length - length,
            with_half=next_length >= decisive,
            buckets=buckets,
        )
        candidates_df = checkpoint.store(_apply_per_bucket(repeated_df, extend))
        length = next_length
        repeated_df = checkpoint.store(
            _apply_per_bucket(candidates_df, filter_repeated)
        )
        yield length, repeated_df


def _covered_spans(repeated_df: DataFrame, length: int) -> DataFrame:
    output_schema = f"doc long, version int, {_SPANS_SCHEMA}"
    return _apply_per_bucket(
        repeated_df,
        partial(_merge_window_spans, length=length, schema=arrow_schema(output_schema)),
        output_schema,
    )


def _apply_per_bucket(
    packed_df: DataFrame, func: partial, output_schema: str = _PACKED_WINDOWS_SCHEMA
) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        columns = {
            field: unpack_sequences(bucket[field], dtype)[0]
            for field, dtype in _FIELD_DTYPES.items()
        }
        return pa.table(
            func({field: values for field, values in columns.items() if len(values)})
        )

    return packed_df.groupBy("bucket").applyInArrow(process_bucket, output_schema)


def _seed_windows(
    batches: Iterator[pa.RecordBatch],
    length: int,
    share: int,
    passes: int,
    buckets: int,
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, block in text_blocks(batch["text"]):
            hashes, counts = split_words(block).windows(length)
            selected = np.flatnonzero(
                (hashes >> 48).astype(np.uint16) % passes == share
            )
            row_indices = segment_ids(counts)[selected]
            doc_keys = {
                field: batch[field][row_slice].to_numpy()[row_indices]
                for field in ("doc", "version")
            }
            yield _pack_by_window_hash(
                doc_keys
                | {
                    "start": concat_ranges(0, counts)[selected],
                    "name": hashes[selected],
                },
                buckets,
            )


def _extend_windows(
    windows: Windows, step: int, with_half: bool, buckets: int
) -> pa.RecordBatch:
    """Combine each window with the one starting ``step`` words later, if that window is also repeated."""
    windows, positions = _sort_by_position(windows)
    right_indices = np.minimum(
        np.searchsorted(positions, positions + step), len(positions) - 1
    )
    left_indices = np.flatnonzero(positions[right_indices] == positions + step)
    extended = _take(windows, left_indices)
    right_hashes = windows["name"][right_indices[left_indices]]
    extended["name"] = splitmix64(splitmix64(extended["name"]) + right_hashes)
    return _pack_by_window_hash(
        extended | {"half": right_hashes} if with_half else extended, buckets
    )


def _keep_repeated(windows: Windows, buckets: int) -> pa.RecordBatch:
    is_repeated, _ = _window_duplicate_masks(windows)
    columns = {field: windows[field] for field in ("doc", "version", "start", "name")}
    repeated_windows = _take(columns, np.flatnonzero(is_repeated | windows["known"]))
    return _pack_into_buckets(
        repeated_windows, _document_hashes(repeated_windows), buckets
    )


def _merge_window_spans(
    windows: Windows, length: int, schema: pa.Schema
) -> pa.RecordBatch:
    windows, positions = _sort_by_position(windows)
    starts, ends = merge_spans(positions, positions + length)
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    offsets = np.append(np.flatnonzero(change_mask(starts >> 32)), len(starts))
    documents = _take(windows, np.flatnonzero(change_mask(positions >> 32)))
    return to_record_batch(
        documents | {"spans": pa.ListArray.from_arrays(offsets, spans)}, schema
    )


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch], keep_spacing: bool, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice, block in text_blocks(batch["text"]):
            spans = [
                doc_spans or [] for doc_spans in batch["spans"][row_slice].to_pylist()
            ]
            texts = [
                _remove_word_spans(text, doc_spans)
                for text, doc_spans in zip(block.to_pylist(), spans)
            ]
            normalized_texts = [b" ".join(text.split()) for text in texts]
            n_removed = np.array(
                [
                    sum(span["end"] - span["start"] for span in doc_spans)
                    for doc_spans in spans
                ]
            )
            counts = {
                "n_words": n_removed
                + [text.count(b" ") + bool(text) for text in normalized_texts],
                "n_removed": n_removed,
            }
            columns = {
                "doc_id": batch["doc_id"][row_slice],
                "text": texts if keep_spacing else normalized_texts,
                "spans": spans,
            }
            yield to_record_batch(columns | counts, schema)


def _remove_word_spans(text: bytes, spans: list[dict[str, int]]) -> bytes:
    """Remove the words in ``spans`` from the text, along with their trailing whitespace."""
    if not spans:
        return text
    starts = np.append(split_words(pa.array([text])).starts - 1, len(text))
    boundaries = [
        0,
        *(
            starts[word_index]
            for span in spans
            for word_index in (span["start"], span["end"])
        ),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


def _pack_by_window_hash(windows: Windows, buckets: int) -> pa.RecordBatch:
    is_repeated, is_representative = _window_duplicate_masks(windows)
    return _pack_into_buckets(
        windows | {"known": is_repeated},
        np.where(is_representative, windows["name"], _document_hashes(windows)),
        buckets,
    )


def _pack_into_buckets(
    windows: Windows, hashes: np.ndarray, buckets: int
) -> pa.RecordBatch:
    bucket_ids = (hashes % buckets).astype(np.min_scalar_type(buckets))
    order = np.argsort(bucket_ids, kind="stable")
    offsets = np.append(np.flatnonzero(change_mask(bucket_ids[order])), len(order))
    empty_column = pack_sequences(np.empty(0, np.uint8), np.zeros_like(offsets))
    columns = {
        field: (
            pack_sequences(windows[field].astype(dtype, copy=False)[order], offsets)
            if field in windows
            else empty_column
        )
        for field, dtype in _FIELD_DTYPES.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[offsets[:-1]]].astype(np.int64), **columns}
    )


def _sort_by_position(windows: Windows) -> tuple[Windows, np.ndarray]:
    """Return the windows sorted by document and start, with positions encoded as ``document_index << 32 | start``."""
    windows = _take(
        windows, np.lexsort([windows["start"], windows["version"], windows["doc"]])
    )
    return (
        windows,
        np.cumsum(change_mask(windows["doc"], windows["version"])) << 32
        | windows["start"],
    )


def _window_duplicate_masks(windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    return duplicate_masks(
        *(windows[field] for field in ("half", "name") if field in windows)
    )


def _document_hashes(windows: Windows) -> np.ndarray:
    return splitmix64(windows["doc"] + windows["version"])


def _take(windows: Windows, indices: np.ndarray) -> Windows:
    return {field: values[indices] for field, values in windows.items()}
