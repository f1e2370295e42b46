"""URL filtering with explicit allow/block rules, falling back to logistic regression on hashed character n-grams.

Parsing, rule matching, feature extraction and scoring are SQL expressions, so classification is one scan in the JVM.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    exp,
    from_json,
    get,
    greatest,
    lit,
    lower,
    pmod,
    regexp_extract,
    regexp_extract_all,
    size,
    sqrt,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from airsift.llm.arrays import segment_ids

NGRAM_LENGTHS = (3, 4, 5)
NUM_FEATURES = 1 << 16

_MOMENTUM, _STEP_SIZE = 0.97, 3.0
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """An ``allow`` or ``block`` rule matching a lowercase host and its subdomains, with ``path`` as the path prefix."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self):
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, not {self.verdict}")

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with ``NUM_FEATURES`` weights. A positive margin favors blocking."""

    weights: tuple[float, ...]
    intercept: float

    def block_probability(self, *feature_cols: Column) -> Column:
        """Compute the block probability from host and path feature indices. Each vector is L2-normalized separately."""
        weights = from_json(
            lit(json.dumps(self.weights, separators=(",", ":"))), "array<double>"
        )
        margin = lit(self.intercept)
        for feature_indices in feature_cols:
            weight_sum = aggregate(
                feature_indices, lit(0.0), lambda acc, index: acc + get(weights, index)
            )
            margin += weight_sum / sqrt(greatest(size(feature_indices), lit(1)))
        return 1 / (1 + exp(-margin))


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return each row's ``page_id``, ``host``, ``path``, matched ``rule``, ``verdict`` and ``block_probability``.

    The longest matching rule takes precedence, and block rules win ties. If no rule matches, the URL is blocked when
    its probability exceeds ``threshold``. A URL that is null, empty or missing ``://`` has an empty host and path and
    is scored by the intercept alone. Long URLs are not truncated. Rows are classified independently, so null and
    duplicate ids pass through and empty input returns no rows. Other columns are ignored.
    """
    matched_rule = lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(
        rules, key=lambda rule: (len(str(rule)), rule.verdict, str(rule))
    ):
        is_match = concat(lit("."), "host").endswith(f".{rule.host}") & col(
            "path"
        ).startswith(rule.path)
        rule_result = struct(
            lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matched_rule = when(is_match, rule_result).otherwise(matched_rule)

    probability = model.block_probability(col("host_slots"), col("path_slots"))
    scored_df = _with_features(pages, "page_id").withColumns(
        {"deciding": matched_rule, "block_probability": probability}
    )
    prediction = when(col("block_probability") > threshold, "block").otherwise("allow")
    verdict = coalesce("deciding.verdict", prediction).alias("verdict")
    return scored_df.select(
        "page_id", "host", "path", "deciding.rule", verdict, "block_probability"
    )


def train_url_model(
    training_df: DataFrame,
    max_examples: int = 20_000,
    l2_penalty: float = 1e-5,
    num_iterations: int = 300,
) -> UrlModel:
    """Fit the model to ``url`` and ``blocked`` columns using gradient descent with momentum and L2 regularization.

    Rows with a null in either column are dropped. If more than ``max_examples`` rows remain, those with the lowest URL
    hashes are sampled. With no examples, the model always predicts 0.5.
    """
    valid_df = training_df.select("url", col("blocked").cast("boolean")).dropna()
    examples = _with_features(
        valid_df.orderBy(xxhash64("url"), "blocked").limit(max_examples), "blocked"
    ).collect()
    if not examples:
        return UrlModel((0.0,) * NUM_FEATURES, 0.0)

    # The intercept is the weight of an extra bias feature, which forms the third feature group of every example.
    feature_groups = [
        group
        for row in examples
        for group in (row.host_slots, row.path_slots, [NUM_FEATURES])
    ]
    sizes = np.array([len(group) for group in feature_groups])
    feature_indices = np.array([index for group in feature_groups for index in group])
    example_indices = segment_ids(sizes) // 3
    values = 1 / np.sqrt(np.repeat(sizes, sizes))
    labels = np.array([row.blocked for row in examples])

    weights = np.zeros(NUM_FEATURES + 1)
    velocity = 0.0
    for _ in range(num_iterations):
        errors = (
            1
            / (
                1
                + np.exp(
                    -np.bincount(example_indices, weights[feature_indices] * values)
                )
            )
            - labels
        )
        gradient = (
            np.bincount(feature_indices, errors[example_indices] * values)
            / len(examples)
            + l2_penalty * weights
        )
        velocity = _MOMENTUM * velocity - _STEP_SIZE * gradient
        weights += velocity
    return UrlModel(tuple(weights[:-1].round(4).tolist()), float(weights[-1]))


def _with_features(df: DataFrame, passthrough_col: str) -> DataFrame:
    url = coalesce(col("url").cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), _UPPER_CASE, _UPPER_CASE.lower()
    )
    parsed_df = df.select(
        passthrough_col,
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    return parsed_df.withColumns(
        {"host_slots": _hash_ngrams("host"), "path_slots": _hash_ngrams("path")}
    )


def _hash_ngrams(col_name: str) -> Column:
    """Return the distinct hashed n-grams of the host or path column, treating any of ``./-_`` as a word boundary."""
    normalized = concat(lit(" "), translate(lower(col_name), "./-_", "    "), lit(" "))
    ngrams = concat(
        *(
            regexp_extract_all(normalized, lit(f"(?s)(?=(.{{{length}}}))."))
            for length in NGRAM_LENGTHS
        )
    )
    feature_indices = transform(
        ngrams,
        lambda ngram: pmod(xxhash64(lit(col_name), ngram), lit(NUM_FEATURES)).cast(
            "int"
        ),
    )
    return array_distinct(feature_indices)
