"""Quality filters based on tokenizer fertility: how efficiently a vocabulary trained on clean text encodes a document.

All-caps text, tables, encoded data and mojibake split into short tokens or fallback bytes, and repetitive text has few
distinct tokens. Expected ranges vary by script and language, so each has its own thresholds.
"""

import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, least, lit, log2, when
from sentencepiece import SentencePieceProcessor

from airsift.llm.arrays import (
    as_list,
    lengths_to_offsets,
    merge_spans,
    segment_ids,
    pack_sequences,
    concat_ranges,
    duplicate_masks,
    splitmix64,
)
from airsift.llm.frames import apply_text_udf, unique_column_name
from airsift.llm.text import (
    WHITE_SPACE,
    BoundedWordCache,
    Words,
    expand_token_ids,
    split_words,
)
from airsift.llm.vocabularies import read_vocabulary

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20

# Minimum token count at which thresholds apply unscaled. Shorter texts have higher variance and get wider ranges.
ENTROPY_SATURATION_TOKENS = 512

_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_ASCII = bytes(range(0x80))
_NOT_ASCII_LETTERS = bytes(byte for byte in range(256) if not bytes([byte]).isalpha())
_METRICS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    script string, n_tokens long, chars_per_token double, fallback_share double, token_entropy double"""


@dataclass(frozen=True)
class QualityThresholds:
    """Accepted metric ranges for texts matching both ``scripts`` and ``languages``. An empty tuple matches any value.

    A script is identified by the first word of its letters' Unicode names. Entropy is in bits.
    """

    scripts: tuple[str, ...]
    languages: tuple[str, ...]
    chars_per_token: tuple[float, float]
    max_fallback_share: float
    token_entropy: tuple[float, float]


# Defaults for a mostly English vocabulary of 32,000 pieces. The first entry that matches a document applies.
DEFAULT_THRESHOLDS = (
    QualityThresholds(("LATIN",), ("en", "de"), (1.8, 8.0), 0.05, (6.1, 12.5)),
    QualityThresholds(("LATIN",), ("fr", "es"), (1.6, 8.0), 0.05, (6.1, 12.5)),
    QualityThresholds(("LATIN",), (), (0.9, 8.0), 0.20, (5.2, 12.5)),
    QualityThresholds(("CYRILLIC",), (), (1.2, 6.0), 0.10, (5.2, 12.0)),
    QualityThresholds(
        ("GREEK", "ARABIC", "HEBREW", "DEVANAGARI", "THAI"),
        (),
        (0.6, 3.0),
        0.30,
        (3.5, 10.0),
    ),
    QualityThresholds(
        ("CJK", "HIRAGANA", "KATAKANA", "HANGUL"), (), (0.4, 3.0), 0.75, (4.5, 11.0)
    ),
    QualityThresholds((), (), (0.25, 8.0), 1.00, (2.5, 12.5)),
)


def evaluate_quality(
    docs: DataFrame,
    model_path: str,
    thresholds: Sequence[QualityThresholds] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return each row's ``doc_id``, quality metrics, ``base_failed``, ``kept`` and rejection ``reason``.

    ``model_path`` is a SentencePiece model with byte fallback. Texts are split on ASCII whitespace and each word is
    tokenized separately. The base rules reject texts with fewer than ``MIN_WORDS`` words or more than
    ``MAX_REPEAT_PERCENT`` percent of their words in repeated n-grams; the rest are checked against ``thresholds``.

    Null or empty texts get 0 for all numeric metrics and fail the base rules. Long texts are not truncated. If ``lang``
    is null or missing, thresholds are selected by script alone, and if none match, only the base rules apply. Ties for
    the dominant script are broken alphabetically. Rows are evaluated independently, so null and duplicate ids pass
    through and empty input yields no rows. Other columns are ignored.
    """
    metrics = apply_text_udf(TextProfiler(read_vocabulary(model_path)), _METRICS_SCHEMA)
    metrics_df = docs.select(
        "doc_id", _language_column(docs).alias("lang"), metrics.alias("measures")
    )
    reason = _rejection_reason(col("measures"), col("lang"), thresholds)
    return metrics_df.select(
        "doc_id",
        "measures.*",
        _base_rejection_reason(col("measures")).isNotNull().alias("base_failed"),
        reason.isNull().alias("kept"),
        reason.alias("reason"),
    )


def filter_by_quality(
    docs: DataFrame,
    model_path: str,
    thresholds: Sequence[QualityThresholds] = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all columns. Requires no shuffle."""
    metrics_col = unique_column_name(docs, "measures")
    metrics_df = docs.withColumn(
        metrics_col,
        apply_text_udf(TextProfiler(read_vocabulary(model_path)), _METRICS_SCHEMA),
    )
    return metrics_df.filter(
        _rejection_reason(col(metrics_col), _language_column(docs), thresholds).isNull()
    ).drop(metrics_col)


class TextProfiler:
    """Computes quality metrics for blocks of texts. Tokenization is cached per distinct word within a task."""

    def __init__(self, model_file: bytes):
        self._model = SentencePieceProcessor(model_proto=model_file)
        self._is_fallback = np.array(
            self._model.is_byte(list(range(self._model.vocab_size())))
        )
        self._is_fallback[self._model.unk_id()] = True
        self._words = BoundedWordCache()

    def __call__(self, block: pa.Array) -> dict[str, object]:
        texts = block.to_pylist()
        words = split_words(block)
        distinct_words, word_ids = words.distinct()
        token_ids, offsets = expand_token_ids(
            self._words.lookup(as_list(distinct_words), self._tokenize),
            word_ids,
            words.bounds,
        )
        n_tokens = np.diff(offsets)
        pairs, counts = np.unique(
            segment_ids(n_tokens) << 32 | token_ids, return_counts=True
        )
        text_ids = pairs >> 32
        piece_ids = pairs & 0xFFFFFFFF
        token_probs = counts / n_tokens[text_ids]
        word_chars = np.array(
            [
                len(text.translate(None, WHITE_SPACE + _CONTINUATION_BYTES))
                for text in texts
            ]
        )
        return {
            "n_words": words.counts,
            "word_chars": word_chars,
            "n_symbols": pc.binary_length(block).to_numpy()
            - [len(text.translate(None, SYMBOLS)) for text in texts],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": _count_repeated_words(words),
            "script": [_dominant_script(text) for text in texts],
            "n_tokens": n_tokens,
            "chars_per_token": word_chars / np.maximum(n_tokens, 1),
            "fallback_share": np.bincount(
                text_ids, counts * self._is_fallback[piece_ids], len(texts)
            )
            / np.maximum(n_tokens, 1),
            "token_entropy": np.bincount(
                text_ids, token_probs * np.log2(1 / token_probs), len(texts)
            ),
        }

    def _tokenize(self, words: list[bytes]) -> list[bytes]:
        encoded = self._model.encode(
            [word.decode(errors="replace") for word in words], num_threads=1
        )
        return as_list(
            pack_sequences(
                np.fromiter(chain.from_iterable(encoded), "<u4"),
                lengths_to_offsets(list(map(len, encoded))),
            )
        )


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words) -> np.ndarray:
    hashes, window_counts = words.windows(REPEAT_WINDOW)
    text_ids = segment_ids(window_counts)
    is_repeated, _ = duplicate_masks(hashes ^ splitmix64(text_ids))
    starts = (text_ids << 32 | concat_ranges(0, window_counts))[is_repeated]
    starts, ends = merge_spans(starts, starts + REPEAT_WINDOW)
    return np.bincount(starts >> 32, ends - starts, len(window_counts)).astype(np.int64)


def _dominant_script(text: bytes) -> str | None:
    """Return the most frequent script among the text's letters, or None if it has no letters."""
    script_counts = {"LATIN": len(text.translate(None, _NOT_ASCII_LETTERS))}
    non_ascii = text.translate(None, _ASCII).decode(errors="replace")
    if len(non_ascii) >= script_counts["LATIN"]:
        for code_point, count in zip(
            *np.unique(
                np.frombuffer(non_ascii.encode("utf-32-le"), "<u4"), return_counts=True
            )
        ):
            if chr(code_point).isalpha():
                script = unicodedata.name(chr(code_point), "UNNAMED").split()[0]
                script_counts[script] = script_counts.get(script, 0) + count
    return (
        max(sorted(script_counts), key=script_counts.get)
        if any(script_counts.values())
        else None
    )


def _language_column(docs: DataFrame) -> Column:
    return (col("lang") if "lang" in docs.columns else lit(None)).cast("string")


def _base_rejection_reason(metrics: Column) -> Column:
    is_repetitive = 100 * metrics.n_repeat_words > MAX_REPEAT_PERCENT * metrics.n_words
    return when(metrics.n_words < MIN_WORDS, "few_words").when(
        is_repetitive, "repeated_words"
    )


def _rejection_reason(
    metrics: Column, language: Column, thresholds: Sequence[QualityThresholds]
) -> Column:
    reason = lit(None).cast("string")
    for rule in reversed(thresholds):
        matches_script = (
            metrics.script.isin(*rule.scripts) if rule.scripts else lit(True)
        )
        matches_language = (
            language.isin(*rule.languages) if rule.languages else lit(True)
        )
        reason = when(
            matches_script & matches_language,
            _threshold_rejection_reason(metrics, rule),
        ).otherwise(reason)
    return coalesce(_base_rejection_reason(metrics), reason)


def _threshold_rejection_reason(metrics: Column, rule: QualityThresholds) -> Column:
    """Return the name of the first out-of-range metric. Limits scale with log n, the maximum entropy of n tokens."""
    scale = least(
        log2(metrics.n_tokens + 2) / log2(lit(ENTROPY_SATURATION_TOKENS)), lit(1.0)
    )
    limits = {
        "fallback_share": (0.0, rule.max_fallback_share),
        "chars_per_token": rule.chars_per_token,
        "token_entropy": rule.token_entropy,
    }
    return coalesce(
        *(
            when(~metrics[name].between(low * scale, high / scale), name)
            for name, (low, high) in limits.items()
        )
    )
