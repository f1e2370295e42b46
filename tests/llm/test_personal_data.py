"""Test PII patterns, the CRF tagger and redaction. All names, numbers and secrets here are synthetic."""

import random
import re
from functools import cache
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from airsift.llm.arrays import TimeMajorLayout
from airsift.llm.crf import SpanTagger, marginals, viterbi
from airsift.llm.personal_data import detect_pii, redact, train_pii_tagger
from airsift.llm.personal_examples import generate_training_sentences
from airsift.llm.personal_patterns import pattern_spans
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    generate_text,
    read_sample_texts,
    table,
    add_conflicting_columns,
)
from tests.support import assert_same_rows

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@cache
def starter_tagger(spark: SparkSession) -> SpanTagger:
    return train_pii_tagger(generate_training_sentences(spark))


def collect_pii_matches(
    spark: SparkSession, texts: list[str]
) -> list[list[tuple[str, str]]]:
    predicted_spans = starter_tagger(spark).tag(
        pa.array([text.encode() for text in texts])
    )
    return [
        [(kind, text[start:end]) for kind, start, end in spans]
        for text, spans in zip(texts, predicted_spans)
    ]


def is_valid(kind: str, match: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", match)]
    luhn_sum = sum(
        digit if i % 2 == 0 else 2 * digit - 9 * (digit > 4)
        for i, digit in enumerate(reversed(digits))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    return {
        "email": True,
        "card": 14 <= len(digits) <= 19 and luhn_sum % 10 == 0,
        "phone": 10 <= len(digits) <= 15,
    }[kind]


def test_patterns_match_reference_regexes():
    rng, seen_kinds = random.Random(0), set()
    fragments = [
        *"a@.-_+ ()é\n٣",
        "1.",
        "0",
        "255.",
        "256",
        "4111",
        "1111 ",
        "+49 ",
        "a@b.c",
        "1.2.3.4",
        "00000",
    ]
    for text in (
        "".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(20_000)
    ):
        matches = [
            (kind, match)
            for kind, pattern in REFERENCE_PATTERNS.items()
            for match in re.finditer(pattern, text)
        ]
        expected = [
            (kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
        ]
        assert pattern_spans(text) == sorted(expected, key=lambda span: span[1])
        seen_kinds.update(kind for kind, _, _ in expected)
    assert seen_kinds == set(REFERENCE_PATTERNS)


def test_patterns_take_linear_time_on_long_runs():
    text = f"{'a' * 500_000}@b {'1' * 500_000} +1{' ' * 500_000}x {'0' * 10_000}.1.2.3"
    assert [span.kind for span in pattern_spans(text)] == ["ip"]


def test_viterbi_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 1, 5, 3])
    emissions = rng.normal(size=(3, 12))
    transitions = rng.normal(size=(3, 3))
    layout = TimeMajorLayout(lengths)
    best_labels = []
    posterior = np.zeros((3, 12))
    transition_counts = np.zeros((3, 3))
    for positions in np.split(np.arange(12), np.cumsum(lengths)[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        scores = [
            emissions[path, positions].sum() + transitions[(0, *path), (*path, 0)].sum()
            for path in paths
        ]
        weights = np.exp(scores)
        best_labels += paths[weights.argmax()]
        for path, probability in zip(paths, weights / weights.sum()):
            posterior[path, positions] += probability
            np.add.at(transition_counts, ((0, *path), (*path, 0)), probability)

    time_major_emissions = emissions[:, layout.arrange(np.arange(12))]
    actual_posterior, actual_transition_counts = marginals(
        time_major_emissions, transitions, layout
    )
    assert actual_posterior[:, layout.places] == pytest.approx(
        posterior
    ) and actual_transition_counts == pytest.approx(transition_counts)
    assert (
        viterbi(time_major_emissions, transitions, layout)[layout.places].tolist()
        == best_labels
    )


def test_tagger_is_accurate_on_held_out_sentences(spark):
    rows = generate_training_sentences(spark, 1000, seed=1).collect()
    expected = {
        (i, kind, row.text[start:end])
        for i, row in enumerate(rows)
        for kind, start, end in row.spans
    }
    predicted = {
        (i, *span)
        for i, spans in enumerate(
            collect_pii_matches(spark, [row.text for row in rows])
        )
        for span in spans
    }
    assert len(predicted & expected) >= 0.97 * max(len(predicted), len(expected))


def test_tagger_generalises_to_handwritten_examples(spark):
    cases = {
        "Café für Frau Özlem Müller, bitte.": [("person", "Özlem Müller")],
        "Send it to 221 Elm Street or call (555) 010-4477.": [
            ("address", "221 Elm Street"),
            ("telephone", "(555) 010-4477"),
        ],
        'Use password="9f3b7c1d2e8a4f60b5" for now.': [
            ("secret", "9f3b7c1d2e8a4f60b5")
        ],
        "The key point is that New York had 12 inches of snow on 2024-01-15.": [],
        "Licensed under the Apache License, Version 2.0.": [],
    }
    assert collect_pii_matches(spark, list(cases)) == list(cases.values())


def test_no_false_positives_on_prose_without_digits(spark, sample_dir):
    texts = [
        text for text in read_sample_texts(sample_dir) if not re.search("[0-9]", text)
    ]
    assert (
        len(texts) > 500
        and [spans for spans in collect_pii_matches(spark, texts) if spans] == []
    )


def test_detects_and_redacts_pii_on_edge_case_input(spark):
    line = "é🙂 a@b.example or Dr. Ada Quill on +1 (555) 010-4477 at 10.0.0.1@c.example"
    filler = generate_text(1, 20_000)
    redacted = "é🙂 [EMAIL] or Dr. [PERSON] on [PHONE] at [EMAIL]"
    ids = [1, 1, None, *range(2, 2 + len(EDGE_CASE_TEXTS))]
    conflicting_columns = "found spans pattern_spans"
    docs = add_conflicting_columns(
        table(spark, [line, line, f"{filler} {line}", *EDGE_CASE_TEXTS], ids),
        conflicting_columns,
    )
    expected = add_conflicting_columns(
        table(
            spark, [redacted, redacted, f"{filler} {redacted}", *EDGE_CASE_TEXTS], ids
        ),
        conflicting_columns,
    )
    assert_same_rows(redact(docs, starter_tagger(spark)), expected)

    detections = collect_by_id(detect_pii(docs.distinct(), starter_tagger(spark)))
    expected_spans = [
        ("email", 3, 14),
        ("person", 22, 31),
        ("phone", 35, 52),
        ("email", 56, 74),
        ("ip", 56, 64),
    ]
    assert [tuple(span.values()) for span in detections[1]["spans"]] == expected_spans
    assert len(detections[1]["pattern_spans"]) == 4 and detections[2]["spans"] == []


def test_handles_empty_input(spark):
    untrained_tagger = train_pii_tagger(generate_training_sentences(spark, 0))
    assert (
        len(
            detect_pii(table(spark, ["Dr. Ada a@b.example"]), untrained_tagger)
            .first()
            .spans
        )
        == 1
    )
    assert detect_pii(table(spark, []), untrained_tagger).collect() == []
