"""Test SuperMinHash signatures, union-find and near-duplicate grouping against pure Python references."""

import random
from dataclasses import replace
from itertools import combinations

import numpy as np
import pytest

from airsift.llm.arrays import lengths_to_offsets, splitmix64
from airsift.llm.near_duplicates import (
    SimilarityConfig,
    _count_exclusive_shingles,
    _build_tiles,
    drop_near_duplicates,
    group_near_duplicates,
)
from airsift.llm.superminhash import compute_signatures
from airsift.llm.union_find import find_roots
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    lowercase_ascii,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows, get_physical_plan, session_setting


def reference_signature(elements: np.ndarray, num_slots: int) -> list[int]:
    """Compute a SuperMinHash signature from each element's full permutation, without early termination."""
    signature = [2**64 - 1] * num_slots
    for hashes in np.column_stack(
        [splitmix64(elements, rank) for rank in range(num_slots)]
    ).tolist():
        permutation = list(range(num_slots))
        for rank, hash_value in enumerate(hashes):
            swap_index = rank + ((hash_value >> 32) * (num_slots - rank) >> 32)
            permutation[rank], permutation[swap_index] = (
                permutation[swap_index],
                permutation[rank],
            )
            signature[permutation[rank]] = min(
                signature[permutation[rank]], rank << 32 | hash_value % 2**32
            )
    return signature


def reference_duplicate_groups(texts: list, length: int) -> list[dict]:
    documents = [split_words(lowercase_ascii(text)) for text in texts]
    shingle_sets = [
        {
            tuple(words[i : i + length])
            for i in range(max(len(words) - length, 0) + bool(words))
        }
        for words in documents
    ]
    components = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            low, high = sorted([components[a], components[b]])
            components = [
                low if component == high else component for component in components
            ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component,
            "kept": doc_id == component,
        }
        for doc_id, component in enumerate(components)
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"new{rng.random()}"
    return " ".join(words)


def test_early_termination_does_not_change_signatures():
    sizes = np.array([0, 1, 2, 7, 60, 3000, 0])
    elements = splitmix64(np.arange(sizes.sum()))
    offsets = lengths_to_offsets(sizes)
    expected = [
        reference_signature(members, 30)
        for members in np.split(elements, offsets[1:-1])
    ]
    assert compute_signatures(elements, offsets, 30).tolist() == expected


def test_jaccard_estimates_are_unbiased_with_lower_variance_than_minhash():
    unions = splitmix64(np.arange(1500 * 30)).reshape(1500, 30)
    left, right = (
        compute_signatures(part.reshape(-1), np.arange(1501) * 20, 128)
        for part in (unions[:, :20], unions[:, 10:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(1 / 3, abs=0.004)
    assert estimates.var() < 0.7 * (1 / 3) * (2 / 3) / 128


@pytest.mark.alone
def test_long_chain_across_partitions_resolves_to_one_root(spark):
    nodes = random.Random(0).sample(range(400), 400)
    edges = spark.createDataFrame(
        [*zip(nodes, nodes[1:]), (500, 501), (502, 502)], "a long, b long"
    )
    with session_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        assert dict(find_roots(edges).collect()) == {
            **dict.fromkeys(range(1, 400), 0),
            501: 500,
        }


@pytest.mark.parametrize("length, edits, tile_members", [(2, 4, 7), (5, 2, 500)])
def test_groups_match_reference_near_similarity_threshold(
    spark, length, edits, tile_members
):
    rng = random.Random(length)
    borderline = [
        apply_random_edits(generate_text(seed % 3, 120), edits + seed % 2, rng)
        for seed in range(150)
    ]
    chain = [generate_text(9, 100)]
    for _ in range(15):
        chain.append(apply_random_edits(chain[-1], 2, rng))
    at_threshold = [
        generate_text(7, length + 3),
        generate_text(7, length + 4),
        generate_text(8, length + 2),
        generate_text(8, length + 3),
    ]
    long_texts = [
        generate_text(5, 20_000),
        apply_random_edits(generate_text(5, 20_000), 50, rng),
    ]
    texts = [
        *borderline,
        *chain,
        *at_threshold,
        *long_texts,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "WORD",
        "É",
        "é",
        *[generate_text(6, 30)] * 40,
    ]
    texts += [
        f"{generate_text(10, 80)} {generate_text(seed, suffix_length)}"
        for seed, suffix_length in enumerate([0, *range(14, 24), *[15] * 30], 100)
    ]
    rng.shuffle(texts)
    config = replace(
        SimilarityConfig(), shingle_words=length, tile_members=tile_members
    )
    assert_same_rows(
        group_near_duplicates(table(spark, texts), config),
        reference_duplicate_groups(texts, length),
    )


def test_templated_pages_are_compared_only_with_base_template(spark):
    exclusive_shingles_sql = "IF(id = 0, array(), sequence(id * 100, id * 100 + 11))"
    shingle_sets = spark.range(300).selectExpr(
        "id AS doc_id",
        f"concat(sequence(0L, 79L), {exclusive_shingles_sql}) AS shingles",
    )
    members = _count_exclusive_shingles(shingle_sets).selectExpr(
        "*", "0L AS bucket", "doc_id AS component_id"
    )
    tile_assignments = _build_tiles(
        members, shingle_sets, SimilarityConfig(tile_members=10)
    )
    assert dict(tile_assignments.groupBy("asks").count().collect()) == {
        False: 300,
        True: 30,
    }


def test_keeps_one_full_row_per_group_on_edge_case_input(spark):
    text = generate_text(1, 100)
    docs = table(
        spark, [text, text, text + " more", None, None, text], [1, 1, 2, 3, 4, None]
    )
    docs = add_conflicting_columns(
        docs, "place kept component_id size signature"
    ).select("place", "text", "doc_id", "kept")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(deduplicated, docs.filter("NOT doc_id <=> 2").distinct())


def test_preserves_columns_of_any_name_and_type(spark):
    docs = add_conflicting_columns(
        table(spark, ["a b", "a b", "a b"], [1, 1, 2]), "row count _word _place a.b a`b"
    )
    docs = docs.selectExpr("*", "map('key', doc_id) AS tags")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert deduplicated.collect() == [docs.filter("doc_id = 1").first()]


@pytest.mark.alone
def test_skewed_ids_are_partially_deduplicated_before_shuffle(spark):
    docs = table(spark, ["b", "a", "c"] * 100, [7, 7, None] * 100)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        deduplicated = drop_near_duplicates(docs)
        assert sorted(deduplicated.collect(), key=str) == [
            (7, "a"),
            *[(None, "c")] * 100,
        ]
    assert "row_number(), 1, Partial" in get_physical_plan(deduplicated)


def test_handles_empty_input(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []
