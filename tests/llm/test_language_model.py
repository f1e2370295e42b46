"""Test document scoring, and check the hidden Markov model against brute-force enumeration of state paths."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest

from airsift.llm.hmm import HiddenMarkovModel
from airsift.llm.language_model import (
    END,
    FIRST_WORD,
    RARE,
    score_documents,
    train_language_model,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    lowercase_ascii,
    generate_text,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

SEQUENCES = [[2], [0, 3, 1, 1, 2], [1, 0], [3, 3]]
SYMBOLS = np.concatenate(SEQUENCES)
LENGTHS = np.array([len(sequence) for sequence in SEQUENCES])


def make_random_model() -> HiddenMarkovModel:
    dirichlet = np.random.default_rng(0).dirichlet
    return HiddenMarkovModel(
        dirichlet(np.ones(3)), dirichlet(np.ones(3), 3), dirichlet(np.ones(4), 3).T
    )


def compute_path_probabilities(
    model: HiddenMarkovModel, symbols: list[int]
) -> dict[tuple, float]:
    return {
        path: model.initial[path[0]]
        * math.prod(model.transitions[transition] for transition in zip(path, path[1:]))
        * math.prod(model.emissions[emission] for emission in zip(symbols, path))
        for path in product(range(len(model.initial)), repeat=len(symbols))
    }


def test_likelihoods_match_brute_force():
    model = make_random_model()
    expected = [
        math.log10(sum(compute_path_probabilities(model, sequence).values()))
        for sequence in SEQUENCES
    ]
    assert model.log10_likelihoods(SYMBOLS, LENGTHS) == pytest.approx(
        expected, rel=1e-12
    )


def test_expected_counts_match_brute_force():
    model = make_random_model()
    expected = np.zeros((1 + 3 + 4, 3))
    for sequence in SEQUENCES:
        path_probabilities = compute_path_probabilities(model, sequence)
        for path, probability in path_probabilities.items():
            transition_rows = [0, *(1 + state for state in path[:-1])]
            for row_indices in (transition_rows, [4 + symbol for symbol in sequence]):
                np.add.at(
                    expected,
                    (row_indices, path),
                    probability / sum(path_probabilities.values()),
                )
    assert model.expected_counts(SYMBOLS, LENGTHS) == pytest.approx(expected, rel=1e-10)


def test_long_sequence_does_not_underflow():
    model = HiddenMarkovModel(
        np.array([0.5, 0.5]), np.array([[0.9, 0.1], [0.2, 0.8]]), np.full((10, 2), 0.1)
    )
    assert model.log10_likelihoods(
        np.zeros(20_000, int), np.array([20_000])
    ) == pytest.approx([-20_000])


def test_scores_match_reference_on_edge_case_input(spark):
    training_texts = [
        *(generate_text(seed, 80, vocabulary=40) for seed in range(10)),
        *EDGE_CASE_TEXTS,
        "x" * 5000,
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "W1 w1 unseen",
        generate_text(3, 20_000, vocabulary=60),
        "w2",
        "w2",
        "w3 w4",
    ]
    ids = [*range(len(texts) - 3), 0, 0, None]
    model = train_language_model(
        table(spark, training_texts), states=2, iterations=1, frequent_words=10
    )
    counts = Counter(
        token
        for text in training_texts
        for token in [*split_words(lowercase_ascii(text)), None]
    )
    symbols = {None: END} | {
        word.decode(): symbol
        for symbol, word in enumerate(model.frequent_words.to_pylist(), FIRST_WORD)
    }
    rare_mass = 1 + sum(
        count + 1 for token, count in counts.items() if token not in symbols
    )

    def reference_scores(text: str | None) -> dict:
        tokens = [*split_words(lowercase_ascii(text)), None]
        sequence = np.array([symbols.get(token, RARE) for token in tokens])
        rare_word_log_prob = sum(
            math.log10((counts[token] + 1) / rare_mass)
            for token in tokens
            if token not in symbols
        )
        return {
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "base_score": sum(
                math.log10((counts[token] + 1) / (counts.total() + len(counts) + 1))
                for token in tokens
            ),
            "score": float(
                model.chain.log10_likelihoods(sequence, np.array([len(tokens)]))[0]
                + rare_word_log_prob
            ),
        }

    docs = add_conflicting_columns(
        table(spark, texts, ids), "row rare word count score"
    )
    expected = [
        {"doc_id": doc_id, **reference_scores(text)} for doc_id, text in zip(ids, texts)
    ]
    assert_same_rows(score_documents(docs, model), expected)


def test_hmm_learns_topics_and_outperforms_unigram_model_on_held_out_text(spark):
    texts = [
        generate_text(seed, 100, vocabulary=20).replace("w", "abc"[seed % 3])
        for seed in range(153)
    ]
    model = train_language_model(table(spark, texts[3:]))
    words = " ".join(texts[:3]).split()
    scores = collect_by_id(
        score_documents(
            table(spark, [*texts[:3], " ".join(random.Random(0).sample(words, 100))]),
            model,
        )
    )
    assert all(
        scores[doc_id]["score"] > scores[doc_id]["base_score"] + 30
        for doc_id in range(3)
    )
    assert scores[3]["score"] < scores[3]["base_score"]


def test_handles_empty_input(spark):
    model = train_language_model(table(spark, []), iterations=1)
    [row] = score_documents(table(spark, ["a b"]), model).collect()
    assert (row.n_tokens, row.n_known, row.base_score, row.score) == (
        3,
        0,
        0.0,
        pytest.approx(3 * math.log10(0.5)),
    )
    assert score_documents(table(spark, []), model).collect() == []
