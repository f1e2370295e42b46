"""Convert raw documents to token IDs: filter by quality, deduplicate, decontaminate, redact and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last preserve the input
columns, whatever their names. The first stage drops null and empty texts; later stages keep any they receive. Texts
are never truncated, and empty input produces empty output.

Texts are sent to Python workers in Arrow batches of about ``BATCH_BYTES``. Filtering, redaction and encoding are lazily
evaluated, so they leave ``spark.sql.execution.arrow.maxBytesPerBatch`` set to that size; :func:`run` restores it.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from airsift.llm import byte_bpe
from airsift.llm.decontamination import drop_contaminated
from airsift.llm.fertility import filter_by_quality
from airsift.llm.frames import (
    RollingCheckpoint,
    set_arrow_batch_limit,
    arrow_batch_limit,
    workspace,
)
from airsift.llm.jobs import (
    ENCODING_VOCABULARY,
    FERTILITY_VOCABULARY,
    read_corpus,
    read_for_tokenizing,
)
from airsift.llm.near_duplicates import drop_near_duplicates
from airsift.llm.personal_data import redact, train_pii_tagger
from airsift.llm.personal_examples import generate_training_sentences
from airsift.llm.vocabularies import vocabulary_path

# Each batch is copied several times off-heap, and a Python worker needs about 30 times the size of the texts that it
# processes at once. Workers are reused and retain much of that memory in later stages.
BATCH_BYTES = 1 << 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short or repetitive documents, and those whose tokenizer fertility is an outlier for their language."""
    set_arrow_batch_limit(spark, BATCH_BYTES)
    return filter_by_quality(docs, vocabulary_path(FERTILITY_VOCABULARY))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the smallest ID of each near-duplicate cluster (80% five-word shingle overlap)."""
    with arrow_batch_limit(spark, BATCH_BYTES):
        return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with any benchmark item in ``sf_dir``."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars`` if present."""
    set_arrow_batch_limit(spark, BATCH_BYTES)
    redacted = redact(docs, train_pii_tagger(generate_training_sentences(spark)))
    return (
        redacted.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else redacted
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode documents with byte-level BPE, returning ``doc_id``, ``n_tokens`` and ``token_ids``."""
    set_arrow_batch_limit(spark, BATCH_BYTES)
    return byte_bpe.encode(docs, vocabulary_path(ENCODING_VOCABULARY))


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is checkpointed to Parquet and deleted once the next stage has written its own.
    """
    docs = read_for_tokenizing(spark, sf_dir)
    *cleaning_stages, (_, final_stage) = STAGES
    with arrow_batch_limit(spark, BATCH_BYTES), workspace(spark) as persist_result:
        checkpoint = RollingCheckpoint(spark)
        for _, stage in cleaning_stages:
            docs = checkpoint.store(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
