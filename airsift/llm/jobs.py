"""Jobs that run the text operators on a data directory with production settings.

The directory contains ``documents`` (doc_id, text, lang), ``pages`` (page_id, url, html) and ``benchmark`` (item_id,
text). Where an operator returns full texts or lists, its job reports their digests so that runs can be compared.
"""

from pyspark.sql import DataFrame, SparkSession

from airsift.llm.byte_bpe import round_trip
from airsift.llm.decontamination import measure_contamination
from airsift.llm.fertility import evaluate_quality
from airsift.llm.language_model import score_documents, train_language_model
from airsift.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from airsift.llm.personal_data import detect_pii, train_pii_tagger
from airsift.llm.personal_examples import generate_training_sentences
from airsift.llm.personal_patterns import PATTERN_KINDS
from airsift.llm.repeats import remove_repeats
from airsift.llm.token_counts import count_tokens
from airsift.llm.url_examples import generate_training_urls
from airsift.llm.url_filter import Rule, classify_urls, train_url_model
from airsift.llm.vocabularies import vocabulary_path
from airsift.llm.warc import list_records, read_chunks, write_archives
from airsift.sources.tables import repartition_small_scan, table_path
from airsift.storage.scratch import create_scratch_dir

FERTILITY_VOCABULARY = "piece_bpe_32k.model"
COUNTING_VOCABULARY = "word_bpe_49k.json"
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
CONTEXT_TOKENS = 2048
REPEAT_WORDS = 35
HOLDOUT_PREDICATE = "crc32(CAST(doc_id AS string)) % 7 <=> 2"

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table_name))


def read_for_tokenizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning them if the scan is too small to use all cores."""
    docs = read_corpus(spark, data_dir)
    return repartition_small_scan(docs, docs, "doc_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read them back and list the records."""
    archive_dir = f"{create_scratch_dir(spark, 'archives')}/warc"
    write_archives(read_corpus(spark, data_dir, "pages"), archive_dir)
    return list_records(read_chunks(spark, archive_dir))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate ``REPEAT_WORDS``-word sequences and report word counts and a digest of each remaining text."""
    deduplicated_df = remove_repeats(
        read_corpus(spark, data_dir), REPEAT_WORDS, keep_spacing=False
    )
    return deduplicated_df.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word statistics, tokenizer fertility and whether it passes the quality filter."""
    quality_df = evaluate_quality(
        read_for_tokenizing(spark, data_dir), vocabulary_path(FERTILITY_VOCABULARY)
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return quality_df.select(
        *leading_cols,
        *(column for column in quality_df.columns if column not in leading_cols),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document PII pattern counts by kind and all spans, using a tagger trained on synthetic sentences."""

    def format_spans_sql(spans_col: str) -> str:
        return f"array_join(transform({spans_col}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    pii_df = detect_pii(
        read_for_tokenizing(spark, data_dir),
        train_pii_tagger(generate_training_sentences(spark)),
    )
    return pii_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(pattern_spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql('pattern_spans')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their word bigrams, and keep the first of each group."""
    return group_near_duplicates(
        read_corpus(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using ``URL_RULES``, falling back to a model trained on synthetic URLs."""
    return classify_urls(
        read_corpus(spark, data_dir, "pages"),
        train_url_model(generate_training_urls(spark)),
        URL_RULES,
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the ``CONTEXT_TOKENS`` context length."""
    counts_df = count_tokens(
        read_for_tokenizing(spark, data_dir), vocabulary_path(COUNTING_VOCABULARY)
    )
    return counts_df.selectExpr("*", f"n_tokens > {CONTEXT_TOKENS} AS over_limit")


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in exact and near benchmark matches, and summarise the matched items."""
    return measure_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
        "n_near",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document. The decoded digest matches the input text's if the round trip is lossless."""
    return round_trip(
        read_for_tokenizing(spark, data_dir), vocabulary_path(ENCODING_VOCABULARY)
    ).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train language models with one seventh of the documents held out, then score all documents."""
    docs = read_corpus(spark, data_dir)
    model = train_language_model(docs.filter(f"NOT {HOLDOUT_PREDICATE}"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.tokens}L AS train_tokens",
        "base_score",
        "score",
    )
