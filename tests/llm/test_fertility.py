"""Test quality metrics against a pure Python reference, and quality filtering on good and bad texts."""

import base64
import math
import random
from collections import Counter

from pyspark.sql.functions import expr, length, lit
from sentencepiece import SentencePieceProcessor

from airsift.llm.fertility import QualityThresholds, evaluate_quality, filter_by_quality
from airsift.llm.jobs import FERTILITY_VOCABULARY, quality_verdicts
from airsift.llm.vocabularies import vocabulary_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    collect_column,
    generate_text,
    read_sample_rows,
    table,
    add_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

MODEL_PATH = vocabulary_path(FERTILITY_VOCABULARY)

ENGLISH = (
    "The committee met on Tuesday to discuss the proposed changes to the regional transport network, and its members "
    "agreed that further consultation was necessary before any decision could be taken."
)
RUSSIAN = "Комитет собрался во вторник, чтобы обсудить предлагаемые изменения в региональной транспортной сети."
KOREAN = "위원회는 화요일에 모여 지역 교통망의 변경안을 논의했으며 추가 협의가 필요하다는 데 동의했다"


def reference_text_metrics(model: SentencePieceProcessor, text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    ids = [token for word in words for token in model.encode(word)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
        "n_tokens": len(ids),
        "chars_per_token": sum(map(len, words)) / max(len(ids), 1),
        "fallback_share": sum(map(model.is_byte, ids)) / max(len(ids), 1),
        "token_entropy": math.fsum(
            n / len(ids) * math.log2(len(ids) / n) for n in Counter(ids).values()
        ),
    }


def test_metrics_match_reference(spark):
    model = SentencePieceProcessor(model_file=MODEL_PATH)
    repetitive = [generate_text(seed, 60, vocabulary=3) for seed in range(20)]
    texts = [
        *EDGE_CASE_TEXTS,
        *repetitive,
        "a\n\n \n \na\na \na\r\n#a|\n#a|",
        "a a a a a",
        "a a a a a a",
        generate_text(0, 30_000),
    ]
    expected = [
        {"doc_id": doc_id, **reference_text_metrics(model, text)}
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        evaluate_quality(table(spark, texts), MODEL_PATH).select(*expected[0]), expected
    )


def test_applies_script_specific_thresholds(spark):
    rng = random.Random(0)
    # Synthetic low-quality text: base64 data, prose with rare symbols, and random text from a twelve-word list.
    base64_text = " ".join(
        base64.b64encode(rng.randbytes(30)).decode() for _ in range(40)
    )
    rare_symbol_text = " ".join(
        f"{word}{chr(0x1F700 + i)}" for i, word in enumerate(ENGLISH.split())
    )
    low_entropy_text = " ".join(rng.choices(ENGLISH.split()[:12], k=500))
    docs = table(
        spark,
        [
            ENGLISH,
            RUSSIAN,
            KOREAN,
            base64_text,
            rare_symbol_text,
            low_entropy_text,
            "too short",
            "a b c d e f " * 5,
            None,
        ],
    )
    result = evaluate_quality(docs.withColumn("lang", lit("en")), MODEL_PATH)
    assert collect_column(result, "script") == [
        "LATIN",
        "CYRILLIC",
        "HANGUL",
        *["LATIN"] * 5,
        None,
    ]
    assert collect_column(result, "reason") == [
        *[None] * 3,
        *[
            "chars_per_token",
            "fallback_share",
            "token_entropy",
            "few_words",
            "repeated_words",
            "few_words",
        ],
    ]


def test_language_specific_thresholds_skip_other_and_null_languages(spark):
    docs = table(spark, [ENGLISH] * 3).withColumn(
        "lang", expr("get(array('en', 'fi'), int(doc_id))")
    )
    strict_thresholds = QualityThresholds(
        ("LATIN",), ("fi",), (1.0, 2.0), 1.0, (0.0, 20.0)
    )
    assert collect_column(
        evaluate_quality(docs, MODEL_PATH, [strict_thresholds]), "kept"
    ) == [True, False, True]


def test_thresholds_keep_good_documents_and_reject_bad_ones_missed_by_base_rules(
    spark, sample_dir
):
    verdicts = collect_by_id(quality_verdicts(spark, sample_dir))
    labels = [
        row
        for row in read_sample_rows(sample_dir, "labels")
        if not verdicts[row["doc_id"]]["base_failed"]
    ]
    good_kept, bad_kept = (
        [verdicts[row["doc_id"]]["kept"] for row in labels if row["quality"] == label]
        for label in (1, 0)
    )
    assert sum(good_kept) >= 0.99 * len(good_kept)
    assert sum(bad_kept) <= 0.7 * len(bad_kept)


def test_filter_preserves_full_rows_on_edge_case_input(spark):
    docs = table(spark, [ENGLISH, ENGLISH, ENGLISH, "", None], [1, 1, None, 2, 3])
    docs = add_conflicting_columns(docs, "measures _measures kept n_words")
    assert_same_rows(
        filter_by_quality(docs, MODEL_PATH), docs.filter(length("text") > 0)
    )
    assert evaluate_quality(docs, MODEL_PATH).filter("kept").count() == 3
    assert filter_by_quality(table(spark, []), MODEL_PATH).collect() == []
