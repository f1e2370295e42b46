"""Detect and redact PII, using regular expressions for fixed formats and a trained tagger for everything else."""

from collections.abc import Iterable
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when, xxhash64

from airsift.llm.crf import Span, SpanTagger, train_tagger
from airsift.llm.frames import select_id_and_text, apply_text_udf
from airsift.llm.personal_patterns import pattern_spans

SPANS_TYPE = "array<struct<kind: string, start: long, end: long>>"

# Context words that indicate a name, address, phone number, account or secret. The tagger uses them verbatim.
CUE_WORDS = """mr mrs ms dr prof herr frau madame monsieur sr sra dear name street road avenue lane drive rue calle
    phone tel call fax mobile ssn iban account password passwd token secret key api_key bearer""".split()


def train_pii_tagger(
    training_data: DataFrame,
    max_examples: int = 20_000,
    cue_words: Iterable[str] = CUE_WORDS,
) -> SpanTagger:
    """Train the tagger on sentences (``text``) and their labelled ``spans`` (kind, start and end in code points).

    Rows with null text are skipped, and null ``spans`` are treated as empty. If there are more than ``max_examples``
    rows, those with the lowest text hashes are used. A tagger trained on no examples detects nothing.
    """
    rows = training_data.select("text", "spans").dropna(subset="text")
    rows = rows.orderBy(xxhash64("text"), "spans").limit(max_examples).collect()
    examples = [
        (row.text, [Span(span.kind, span.start, span.end) for span in row.spans or []])
        for row in rows
    ]
    return train_tagger(examples, cue_words)


def detect_pii(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Return ``doc_id``, ``pattern_spans`` (regex matches) and ``spans`` (regex and tagger matches) for each row.

    Spans use code point offsets and are sorted by start. On ties, regex matches come first, in pattern order. A tagger
    span is dropped if a regex match fully covers it. Null or empty text has no spans, and long text is never
    truncated. Rows are processed independently, so null and duplicate ids pass through and empty input returns no
    rows. Other columns are ignored.
    """
    detections_col = apply_text_udf(
        partial(_detect_spans, tagger=tagger),
        f"pattern_spans {SPANS_TYPE}, spans {SPANS_TYPE}",
    )
    return (
        select_id_and_text(docs)
        .select("doc_id", detections_col.alias("found"))
        .select("doc_id", "found.*")
    )


def redact(docs: DataFrame, tagger: SpanTagger) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and take the kind of the first. Null text stays null, and other columns are unchanged.
    """
    redacted_col = apply_text_udf(
        partial(_redact_block, tagger=tagger), "text string"
    ).text
    return docs.withColumn("text", when(col("text").isNotNull(), redacted_col))


def _detect_spans(texts: pa.Array, tagger: SpanTagger) -> dict[str, list]:
    decoded = [text.decode(errors="replace") for text in texts.to_pylist()]
    matched = [pattern_spans(text) for text in decoded]
    return {
        "text": decoded,
        "pattern_spans": matched,
        "spans": list(map(_combine_spans, matched, tagger.tag(texts))),
    }


def _combine_spans(matched: list[Span], tagged: list[Span]) -> list[Span]:
    spans, max_end, regex_spans = [], 0, set(matched)
    for span in sorted(
        matched + [span for span in tagged if span not in regex_spans],
        key=lambda span: span.start,
    ):
        if span in regex_spans or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _redact_block(texts: pa.Array, tagger: SpanTagger) -> dict[str, list]:
    detections = _detect_spans(texts, tagger)
    return {"text": list(map(_mask_spans, detections["text"], detections["spans"]))}


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, position = [], 0
    for kind, start, end in spans:
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
