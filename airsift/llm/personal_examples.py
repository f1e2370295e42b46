"""Synthetic training sentences for the PII tagger, for users who have no labelled data yet.

All names, numbers and secrets are randomly generated. The tagger uses word shape features, so random letters can stand
in for real words.
"""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from airsift.llm.crf import Span
from airsift.llm.frames import arrow_schema
from airsift.llm.personal_data import CUE_WORDS, SPANS_TYPE

# Template syntax: {kind:content} is a labelled span, and <class low-high> is a random string of low to high characters.
CHARACTER_CLASSES = {
    "a": string.ascii_lowercase,
    "A": string.ascii_uppercase,
    "9": string.digits,
    "hex": string.digits + "abcdef",
    "caps": string.ascii_uppercase + string.digits,
    "mixed": string.ascii_letters + string.digits,
}

_WORD = "[<a 1-3>|<a 2-8>|<a 4-18>]"
_CAPITALISED = "<A 1-1>[<a 0-2>|<a 1-7>|<a 3-17>]"
_NAME = "<A 1-1><a 2-9>"
_LISTED_WORDS = (
    *(
        f"<A 1-1><a {length}>{punctuation}"
        for length in ("1-2", "3-6", "7-14")
        for punctuation in ("", ",", ".")
    ),
    "<9 4-4>",
    "<mixed 3-5>",
)
_STREET_SUFFIX = "[Street|Road|Avenue|Lane|Drive]"
_SECRET = "{secret:[<hex 16-64>|<mixed 10-48>]}"

# Square brackets enclose pipe-separated alternatives.
PII_TEMPLATES = (
    f"[Mr|Mrs|Ms|Dr|Prof|Sr|Sra][.|] {{person:{_NAME}[| {_NAME}]}}",
    f"[Herr|Frau|Madame|Monsieur|Dear|Name:|name is] {{person:{_NAME}[| {_NAME}]}}",
    f"{{address:<9 1-4> {_NAME}[| {_NAME}] {_STREET_SUFFIX}}}",
    f"{{address:[<9 1-3> rue {_NAME}|Calle {_NAME} <9 1-3>]}}",
    "[||phone: |call |Tel. ]{telephone:[(<9 3-3>) <9 3-3>-<9 4-4>|<9 3-3>-<9 3-3>-<9 4-4>]}",
    "[phone|Phone:|call|Tel.|fax|mobile:] {telephone:0<9 2-4> [<9 6-8>|<9 3-4> <9 4-4>]}",
    "[||SSN |ssn: ]{ssn:<9 3-3>-<9 2-2>-<9 4-4>}",
    "[|IBAN |account ]{iban:<A 2-2><9 2-2> <9 4-4> <9 4-4> <9 4-4> <9 4-4>[| <9 2-2>]}",
    "[IBAN|IBAN:|account] {iban:<A 2-2><9 16-24>}",
    f"[password|passwd|token|secret|key|api_key][=| = |: ]{_SECRET}",
    f'[password|token|secret|api_key][=| = ]"{_SECRET}"',
    f"Bearer {_SECRET}",
    "{secret:[<A 4-4><caps 15-15><9 1-1>|<a 2-4>[_|-]<mixed 24-48>]}",
)

# Hard negatives: text that only resembles PII, or that is handled by the regex patterns instead.
NON_PII_TEMPLATES = (
    *(" ".join([f"{_CAPITALISED}[|.]"] * count + [_CAPITALISED]) for count in range(4)),
    " ".join(["[<mixed 1-9>|<a 1-2><9 1-5>|<9 1-5>]"] * 4),
    # Long lists of same-shape words keep the tagger from learning to extend a span indefinitely.
    f"[{'|'.join(' '.join([word] * 100) for word in _LISTED_WORDS)}]",
    f"[{_NAME}|version|<A 2-4>-<A 2-2>] <9 1-2>[|.<9 1-2>|.<9 1-2>.<9 1-2>]",
    f"<9 1-5>[|%| {_NAME}| {_NAME} {_NAME}| <9 3-4>]",
    "[<9 4-4>-<9 2-2>-<9 2-2>|<9 2-2>/<9 2-2>/<9 4-4>|<9 4-4>-<9 4-4>|(<9 1-4>)|<9 2-2>:<9 2-2>|$<9 1-4>.<9 2-2>]",
    "[<A 1-3><9 1-3>|<a 1-8><9 1-4>|<9 1-2><a 2-2>|<a 3-9>_<a 3-20>|<a 3-12>-<a 3-12>|<a 3-9> = <9 1-4>]",
    "[<A 1-34>|<a 12-40>|<A 1-2><a 12-40>|<A 2-2><a 1-12>]",
    "<A 1-20>[|!|!!|?] <A 1-34>[|!|!!|?]",
    "[<a 1-34>|<A 1-1><a 1-34>][|.|,][!|?|...|)|*|##|%|&|$| -| /]",
    f"[{'|'.join(CUE_WORDS)}] <a 1-12>",
    f"[The|A] {_STREET_SUFFIX} <a 2-9>",
    "[<a 3-9>[|.<9 1-3>]@<a 4-8>[|<9 1-1>].example|<9 1-3>.<9 1-3>.<9 1-3>.<9 1-3>|<9 6-19>]",
    "https://<a 4-9>.example/<mixed 3-20>",
)


def generate_training_sentences(
    spark: SparkSession, count: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and ``spans``, alternating between sentences without and with PII."""
    rng = random.Random(seed)
    schema = f"text string, spans {SPANS_TYPE}"
    rows = [
        _generate_sentence(rng, PII_TEMPLATES if i % 2 else NON_PII_TEMPLATES)
        for i in range(count)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, arrow_schema(schema)), schema
    )


def _generate_sentence(
    rng: random.Random, templates: tuple[str, ...]
) -> dict[str, object]:
    def generate_filler() -> list[str]:
        return [f"{_WORD}[||||||,|.|. {_CAPITALISED}[||,]]"] * rng.randrange(4)

    prefix = [f"{_CAPITALISED}[|||,|.]", *generate_filler()] if rng.randrange(4) else []
    annotated_text = _fill_template(
        rng,
        " ".join([*prefix, rng.choice(templates) + "[||||,|.]", *generate_filler()]),
    )
    text, spans = "", []
    for plain_text, kind, span_text in re.findall(
        r"([^{]*)(?:\{(\w+):([^}]*)\})?", annotated_text
    ):
        text += plain_text + span_text
        spans += [Span(kind, len(text) - len(span_text), len(text))] if kind else []
    return {"text": text, "spans": spans}


def _fill_template(rng: random.Random, template: str) -> str:
    def generate_random_string(match: re.Match) -> str:
        return "".join(
            rng.choices(
                CHARACTER_CLASSES[match[1]], k=rng.randint(int(match[2]), int(match[3]))
            )
        )

    while "[" in template:
        template = re.sub(
            r"\[([^][]*)\]", lambda match: rng.choice(match[1].split("|")), template
        )
    return re.sub(r"<(\w+) (\d+)-(\d+)>", generate_random_string, template)
