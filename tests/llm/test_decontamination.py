"""Test phrase and proximity search on the positional index against a pure Python reference scan."""

import re

import pyarrow.parquet as pq
import pytest

from airsift.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    summarise_matches,
)
from airsift.llm.phrase_index import build_index, find_phrases
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    generate_text,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows


def terms_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def holds(words: list[str], phrase: list[str]) -> bool:
    remaining = iter(words)
    return all(word in remaining for word in phrase)


def reference_contamination_report(
    text: str | None, items: list[str], window: int, slop: int
) -> dict:
    words = terms_of(text)
    covered = {True: set(), False: set()}
    matched_item_ids = set()
    for item_id, item in enumerate(map(terms_of, items)):
        length = min(window, len(item))
        for phrase in (
            item[i : i + length] for i in range(len(item) - length + 1) if item
        ):
            for start in (i for i, word in enumerate(words) if word == phrase[0]):
                for end in range(
                    start + length, min(start + length + slop, len(words)) + 1
                ):
                    span = words[start:end]
                    if (
                        holds(span, phrase)
                        and not holds(span[1:], phrase)
                        and not holds(span[:-1], phrase)
                    ):
                        covered[span == phrase].update(range(start, end))
                        matched_item_ids.update(
                            [str(item_id)] if span == phrase else []
                        )
    counts = {
        "n_words": len(words),
        "n_hit": len(covered[True]),
        "n_near": len(covered[False]),
    }
    return counts | {"item_ids": sorted(matched_item_ids)}


@pytest.mark.parametrize("window, slop, block_bytes", [(10, 0, 10_000), (4, 2, 500)])
def test_phrase_search_matches_reference(spark, tmp_path, window, slop, block_bytes):
    items = [
        *(generate_text(seed, 2 + seed, vocabulary=3) for seed in range(12)),
        "Word",
        "they're WE",
        None,
        "",
        "?",
        "É",
    ]
    texts = [
        *(generate_text(seed, 70, vocabulary=3) for seed in range(5, 45)),
        *EDGE_CASE_TEXTS,
        "É é",
        generate_text(0, 20_000) + " word",
    ]
    index = build_index(table(spark, texts), str(tmp_path / "index"))
    matches = find_phrases(
        index, table(spark, items, key="item_id"), window, slop, block_bytes
    )
    expected = [
        {"doc_id": doc_id, **reference_contamination_report(text, items, window, slop)}
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        summarise_matches(spark.read.parquet(str(tmp_path / "index")), matches),
        expected,
    )


def test_matches_report_positions_and_do_not_cross_document_boundaries(spark):
    texts = ["x A, b; c. d", "a b x c", "a b", "c d", "c b a", "a x x b c"]
    index = build_index(table(spark, texts).orderBy("doc_id").coalesce(1))
    matches = find_phrases(
        index, table(spark, ["a b c d"], key="item_id"), window=3, slop=1
    )
    assert sorted(matches.select("doc_id", "exact", "start", "end").collect()) == [
        (0, True, 1, 5),
        (1, False, 0, 4),
    ]


def test_large_partition_writes_segments_in_small_row_groups(spark, tmp_path):
    docs = spark.range(400, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat('a b ', 12500) || 'w' || id AS text"
    )
    index = build_index(docs, str(tmp_path / "index"))
    (metadata,) = map(pq.read_metadata, (tmp_path / "index").glob("*.parquet"))
    assert (
        max(
            metadata.row_group(i).total_byte_size
            for i in range(metadata.num_row_groups)
        )
        < 16 << 20
    )
    matches = find_phrases(
        index, table(spark, [f"b w{i}" for i in range(400)], key="item_id"), window=2
    )
    expected = [
        {"doc_id": i, "n_words": 25_001, "n_hit": 2, "item_ids": [str(i)], "n_near": 0}
        for i in range(400)
    ]
    assert_same_rows(summarise_matches(index, matches), expected)


def test_handles_nulls_duplicate_ids_and_conflicting_columns(spark):
    docs = table(spark, ["a b", "a b", "c", "d", None, "e"], [1, 1, 2, None, 3, 4])
    docs = add_conflicting_columns(docs, "segment row_no item_id start end exact")
    items = add_conflicting_columns(
        table(spark, ["a", "b", "a", "d"], [7, 7, 7, None], "item_id"), "doc_id segment"
    )
    actual = sorted(
        map(
            tuple,
            measure_contamination(docs, items)
            .select("doc_id", "n_hit", "item_ids")
            .collect(),
        ),
        key=str,
    )
    assert actual == [
        (1, 2, ["7"]),
        (1, 2, ["7"]),
        (2, 0, []),
        (3, 0, []),
        (4, 0, []),
        (None, 1, []),
    ]
    assert_same_rows(drop_contaminated(docs, items), docs.filter("doc_id > 1"))


def test_keeps_clean_rows_that_share_an_id_with_contaminated_rows(spark):
    docs = table(
        spark,
        ["a b", "a b", "clean", None, "x a b", "clean", None],
        [1, 1, 1, 1, None, None, None],
    )
    clean_docs = drop_contaminated(docs, table(spark, ["a b"], key="item_id"))
    assert_same_rows(clean_docs, docs.filter("text = 'clean' OR text IS NULL"))


def test_handles_empty_input(spark):
    assert (
        measure_contamination(
            table(spark, []), table(spark, ["a"], key="item_id")
        ).collect()
        == []
    )
    assert (
        measure_contamination(
            table(spark, ["a", None]), table(spark, [], key="item_id")
        )
        .filter("n_hit = 0")
        .count()
        == 2
    )
