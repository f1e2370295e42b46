"""Helpers and small corpora for the text operator tests. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "  two  spaces\n\n\nand lines \n trailing  ",
    "It's THEY'RE we'LL can't 'tis ''s 1234 5.6 x2y",
    "nul\x00byte \x00 \x1c\x1f separators\x85next\u00a0 hard \u2003 em\u3000wide \u200bzero \u2028",
    "ΟΔΟΣ Σ İstanbul ǅ ẞ straße ﬁ Å e\u0301 \u0301 a\u0323\u0307 ½ ² Ⅻ",
    "日本語のテキスト、中文。 한국어 \u1112\u1161\u11ab 👩‍👩‍👧 🙂🙂 \U0010ffff \ufffd ▁ <unk> Ā ǿ",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 5000,
    "ab" * 3000 + " " * 300 + "!" * 1000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_text(seed: int, words: int, vocabulary: int = 5000) -> str:
    """Generate random words. Texts from different seeds share no long n-grams unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(words))


def table(
    spark: SparkSession,
    texts: Iterable,
    ids: Iterable | None = None,
    key: str = "doc_id",
) -> DataFrame:
    """Create a three-partition DataFrame of texts with the given IDs, or sequential IDs starting at 0."""
    texts = pa.array(texts, pa.string())
    ids = pa.array(range(len(texts)) if ids is None else ids, pa.int64())
    return spark.createDataFrame(
        pa.table({key: ids, "text": texts}), f"{key} long, text string"
    ).repartition(3)


def add_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add columns whose names may collide with an operator's internal columns."""
    return df.withColumns({name: lit("clash") for name in column_names.split()})


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    rows = df.toArrow().to_pylist()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def collect_column(df: DataFrame, column: str, key: str = "doc_id") -> list:
    return [row[column] for _, row in sorted(collect_by_id(df, key).items())]


def read_sample_rows(sample_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{sample_dir}/{table_name}.parquet").to_pylist()


def read_sample_texts(sample_dir: str) -> list[str]:
    return [row["text"] for row in read_sample_rows(sample_dir)]
