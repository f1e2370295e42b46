"""Score documents with a hidden Markov language model and an add-one smoothed unigram baseline.

Text is split on ASCII whitespace, ASCII-lowercased and terminated with an end token. The HMM emits the end symbol, one
symbol per frequent word, and a shared rare-word symbol whose probability is split by add-one smoothed counts. Both
models are therefore distributions over the same tokens. Rare-word counts are looked up with a join, so the vocabulary
can be of any size.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from math import log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    size,
)

from airsift.llm.arrays import lengths_to_offsets, pack_sequences, segment_sums
from airsift.llm.frames import select_id_and_text, apply_text_udf, stored, workspace
from airsift.llm.hmm import HiddenMarkovModel, baum_welch
from airsift.llm.text import split_words, text_blocks
from airsift.storage.scratch import scratch_scope

END, RARE, FIRST_WORD = 0, 1, 2
MAX_FREQUENT_WORDS = 2**16 - FIRST_WORD

# Longer words are treated as rare, which bounds the size of the vocabulary sent to the executors.
MAX_FREQUENT_BYTES = 64


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM and the statistics of its training corpus.

    ``frequencies`` holds the count of each symbol. ``word_counts`` has ``word`` and ``count`` columns.
    """

    frequent_words: pa.Array
    frequencies: np.ndarray
    word_counts: DataFrame
    distinct_words: int
    chain: HiddenMarkovModel

    @property
    def tokens(self) -> int:
        return int(self.frequencies.sum())

    @property
    def distinct_tokens(self) -> int:
        return self.distinct_words + bool(self.frequencies[END])


def train_language_model(
    docs: DataFrame,
    states: int = 8,
    iterations: int = 4,
    frequent_words: int = 50_000,
    min_count: int = 5,
) -> LanguageModel:
    """Train a language model on all tokens in ``docs``.

    Null text is treated as empty, and empty input produces a model with an empty vocabulary. The top
    ``frequent_words`` words with at least ``min_count`` occurrences get their own emission symbols, with ties broken
    by byte order.
    """
    if frequent_words > MAX_FREQUENT_WORDS:
        raise ValueError(
            f"at most {MAX_FREQUENT_WORDS} words can have emissions of their own"
        )
    texts = select_id_and_text(docs).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word binary, count long")
    word_counts = stored(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )
    distinct_words, total_words = word_counts.agg(
        count("*"), coalesce(F.sum("count"), lit(0))
    ).first()
    eligible_words = word_counts.filter(
        (col("count") >= min_count) & (length("word") <= MAX_FREQUENT_BYTES)
    )
    top_words = (
        eligible_words.orderBy(desc("count"), "word").limit(frequent_words).toArrow()
    )
    vocabulary = top_words["word"].cast(pa.large_binary()).combine_chunks()
    top_counts = top_words["count"].to_numpy()
    frequencies = np.concatenate(
        [[texts.count(), total_words - top_counts.sum()], top_counts]
    )

    with scratch_scope():
        encoded = apply_text_udf(
            lambda block: {"symbols": pack_sequences(*_encode(block, vocabulary)[:2])},
            "symbols binary",
        )
        sequences = stored(
            texts.select(encoded.symbols.alias("symbols")).sortWithinPartitions(
                length("symbols")
            )
        )
        chain = baum_welch(sequences, frequencies, states, iterations)
    return LanguageModel(vocabulary, frequencies, word_counts, distinct_words, chain)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score`` per row.

    ``base_score`` and ``score`` are the text's log10 probabilities under the unigram model and the HMM, respectively.
    Null or empty text is scored as a single end token, and long text is never truncated. Rows are scored
    independently, so null and duplicate ids pass through and empty input returns no rows. Other columns are ignored.
    """
    score_fn = partial(
        _score_block,
        words=model.frequent_words,
        frequencies=model.frequencies,
        chain=model.chain,
    )
    scores_col = apply_text_udf(
        score_fn,
        "n_tokens long, known long, log_counts double, likelihood double, rare array<binary>",
    )
    unigram_log_norm = log10(model.tokens + model.distinct_tokens + 1)
    rare_log_norm = log10(
        model.frequencies[RARE] + model.distinct_words - len(model.frequent_words) + 1
    )

    with workspace(docs.sparkSession) as store_result:
        scores = (
            select_id_and_text(docs)
            .select("doc_id", scores_col.alias("scored"))
            .select("doc_id", "scored.*")
        )
        scores = stored(
            scores.withColumns(
                {"row": monotonically_increasing_id(), "n_rare": size("rare")}
            )
        )
        rare_stats = (
            scores.select("row", explode("rare").alias("word"))
            .join(model.word_counts.hint("shuffle_hash"), "word")
            .groupBy("row")
            .agg(
                count("*").alias("rare_known"),
                F.sum(F.log10(col("count") + 1)).alias("rare_log_counts"),
            )
        )
        joined = (
            scores.drop("rare")
            .join(rare_stats, "row", "left")
            .fillna(0, ["rare_known", "rare_log_counts"])
        )
        return store_result(
            joined.select(
                "doc_id",
                "n_tokens",
                (joined.known + joined.rare_known).alias("n_known"),
                (
                    joined.log_counts
                    + joined.rare_log_counts
                    - joined.n_tokens * unigram_log_norm
                ).alias("base_score"),
                (
                    joined.likelihood
                    + joined.rare_log_counts
                    - joined.n_rare * rare_log_norm
                ).alias("score"),
            )
        )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = []
        for _, block in text_blocks(batch["text"]):
            words, word_ids = split_words(block, fold_case=True).distinct()
            counts.append(
                pa.table(
                    {"word": words.cast(pa.binary()), "count": np.bincount(word_ids)}
                )
            )
        totals = (
            pa.concat_tables(counts)
            .group_by("word", use_threads=False)
            .aggregate([("count", "sum")])
        )
        yield from totals.rename_columns({"count_sum": "count"}).to_batches()


def _encode(
    texts: pa.Array, frequent_words: pa.Array
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the concatenated symbols of all texts, the per-text offsets, and the rare words in order of occurrence."""
    words = split_words(texts, fold_case=True)
    tokens = words.to_arrow()
    word_ids = pc.index_in(tokens, frequent_words)
    symbols = pc.add(word_ids, FIRST_WORD).fill_null(RARE).to_numpy().astype("<u2")
    return (
        np.insert(symbols, words.bounds[1:], END),
        lengths_to_offsets(words.counts + 1),
        tokens.filter(word_ids.is_null()),
    )


def _score_block(
    texts: pa.Array, words: pa.Array, frequencies: np.ndarray, chain: HiddenMarkovModel
) -> dict[str, object]:
    symbols, offsets, rare_words = _encode(texts, words)
    non_rare_counts = np.where(np.arange(len(frequencies)) == RARE, 0, frequencies)
    return {
        "n_tokens": np.diff(offsets),
        "known": segment_sums((non_rare_counts > 0)[symbols], offsets),
        "log_counts": segment_sums(np.log10(non_rare_counts + 1)[symbols], offsets),
        "likelihood": chain.log10_likelihoods(symbols, np.diff(offsets)),
        "rare": pa.ListArray.from_arrays(
            lengths_to_offsets(segment_sums(symbols == RARE, offsets)), rare_words
        ),
    }
