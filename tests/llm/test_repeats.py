"""Test repeated passage removal against a pure Python reference that counts every n-gram."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from airsift.llm.repeats import _seed_windows, remove_repeats, repeat_lengths
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows


def reference_remove_repeats(ids: list, texts: list, window: int) -> list[dict]:
    documents = [split_words(text) for text in texts]
    ngrams_per_doc = [
        [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]
        for words in documents
    ]
    ngram_counts = Counter(ngram for ngrams in ngrams_per_doc for ngram in ngrams)
    rows = []
    for doc_id, words, ngrams in zip(ids, documents, ngrams_per_doc):
        removed_positions = {
            i + offset
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(window)
        }
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        rows.append(
            {
                "doc_id": doc_id,
                "text": remaining_text,
                "n_words": len(words),
                "n_removed": len(removed_positions),
            }
        )
    return rows


@pytest.mark.parametrize("window", [1, 7, 35])
def test_removal_matches_reference_on_edge_case_input(spark, window):
    passage = generate_text(1, window)
    too_short = generate_text(2, window - 1)
    texts = [
        *(generate_text(seed, 150, vocabulary=2 + seed % 2) for seed in range(30)),
        *(
            f"{generate_text(seed, 20)} {shared}\n{generate_text(-seed, 9)}"
            for shared in (passage, too_short)
            for seed in (11, 12)
        ),
        *EDGE_CASE_TEXTS,
        "a " * window,
        "b " * (window + 1),
        f"{generate_text(3, 40_000)} {passage} {generate_text(3, 100)}",
    ]
    ids = [*range(len(texts)), 0, None, None, -5, -5, 2**63 - 1]
    texts += [
        generate_text(4, 50),
        generate_text(5, 50),
        passage,
        generate_text(6, 50),
        generate_text(6, 50),
        passage,
    ]
    docs = add_conflicting_columns(
        table(spark, texts, ids), "doc version spans bucket n_words"
    )
    assert_same_rows(
        remove_repeats(docs, window, keep_spacing=False).drop("spans"),
        reference_remove_repeats(ids, texts, window),
    )


def test_keeps_window_whose_halves_only_repeat_separately(spark):
    words = generate_text(1, 35).split()
    texts = [" ".join(words), " ".join(words[:34]), " ".join(words[1:])]
    assert collect_column(
        remove_repeats(table(spark, texts), 35, passes=1), "n_removed"
    ) == [0, 0, 0]


def test_preserves_whitespace_in_remaining_text(spark):
    result = collect_by_id(
        remove_repeats(
            table(spark, [" one\n\na b  c\ttwo  three\n", "a b c"]), 3, passes=3
        )
    )
    assert (result[0]["text"], result[0]["spans"]) == (
        " one\n\ntwo  three\n",
        [{"start": 1, "end": 4}],
    )
    assert result[1]["text"] == ""


def test_window_length_doubles_until_no_repeats_remain(spark):
    texts = [
        f"{generate_text(seed, length)} end{copy}"
        for seed, length in enumerate([7, 15, 33])
        for copy in range(2)
    ]
    assert collect_column(
        repeat_lengths(table(spark, [*texts, None]), passes=1), "repeat_length"
    ) == [0, 0, 8, 8, 32, 32, 0]


def test_window_shared_by_all_documents_does_not_skew_buckets():
    batch = pa.record_batch(
        {
            "doc": np.arange(2000),
            "version": np.zeros(2000, np.int32),
            "text": ["a a a a"] * 2000,
        }
    )
    [bucketed_windows] = _seed_windows([batch], length=3, share=0, passes=1, buckets=20)
    bucket_sizes = [len(flags) for flags in bucketed_windows["known"].to_pylist()]
    assert sum(bucket_sizes) == 4000 and max(bucket_sizes) < 300


def test_handles_empty_input(spark):
    assert remove_repeats(table(spark, [])).collect() == []
