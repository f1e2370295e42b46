"""Test URL parsing, allow/block rules and the classifier. All URLs are synthetic."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from airsift.llm.jobs import URL_RULES, url_verdicts
from airsift.llm.url_examples import generate_training_urls
from airsift.llm.url_filter import (
    NUM_FEATURES,
    Rule,
    UrlModel,
    classify_urls,
    train_url_model,
)
from tests.llm.support import (
    collect_by_id,
    collect_column,
    table,
    add_conflicting_columns,
)
from tests.support import get_physical_plan

BLOCK_ALL = UrlModel((0.0,) * NUM_FEATURES, 1.0)

CASES = {
    "https://WWW.Example.ORG/es/a?b#c": (
        "www.example.org",
        "/es/a",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/15": ("example.org", "/en/15", "example.org/en/1", "block"),
    "http://example.org/en/25": ("example.org", "/en/25", "org/", "allow"),
    "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
    "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
    "http://org/": ("org", "/", "org/", "allow"),
    "http://example.org?/es/": ("example.org", "", None, "block"),
    "http://example.com:80/fr/": ("example.com:80", "/fr/", None, "block"),
    "x://É.com/fr/\n?u=http://a.org/": ("É.com", "/fr/\n", "com/fr/", "allow"),
    "example.org/es/": ("", "", None, "block"),
    "": ("", "", None, "block"),
    None: ("", "", None, "block"),
    "http://a.test/" + "é/" * 100_000: ("a.test", "/" + "é/" * 100_000, None, "block"),
}


def pages(spark: SparkSession, urls: list, ids: list | None = None) -> DataFrame:
    return table(spark, urls, ids).toDF("page_id", "url")


def test_longest_matching_rule_takes_precedence(spark):
    classified = collect_by_id(
        classify_urls(pages(spark, list(CASES)), BLOCK_ALL, URL_RULES), "page_id"
    )
    actual = [
        tuple(row[name] for name in ("host", "path", "rule", "verdict"))
        for _, row in sorted(classified.items())
    ]
    assert actual == list(CASES.values())


def test_block_rule_overrides_allow_rule_of_equal_length(spark):
    rules = [Rule("block", "a.test", "/"), Rule("allow", "test", "/ab")]
    for ordered_rules in (rules, rules[::-1]):
        assert (
            classify_urls(pages(spark, ["http://a.test/ab"]), BLOCK_ALL, ordered_rules)
            .first()
            .verdict
            == "block"
        )


def test_model_is_accurate_on_held_out_urls(spark):
    labelled = generate_training_urls(spark).selectExpr(
        "*", "xxhash64(url, 1) % 4 = 0 AS held_out"
    )
    model = train_url_model(labelled.filter("NOT held_out"))
    predictions = classify_urls(
        labelled.filter("held_out").selectExpr("blocked AS page_id", "url"), model
    ).collect()
    assert sum(
        row.page_id == (row.verdict == "block") for row in predictions
    ) >= 0.95 * len(predictions)
    unseen_urls = [
        "http://luckycasino777.test/",
        "http://buy-viagra.test/a",
        "http://harbour-bakery.test/about",
        None,
    ]
    assert (
        collect_column(
            classify_urls(pages(spark, unseen_urls), model), "verdict", "page_id"
        )
        == ["block"] * 2 + ["allow"] * 2
    )


def test_handles_edge_case_input(spark):
    model = train_url_model(
        spark.sql(
            "FROM VALUES (NULL, true), ('http://a.test/', NULL) AS t(url, blocked) SELECT *"
        )
    )
    df = add_conflicting_columns(
        pages(spark, ["http://a.test/"] * 3, [1, 1, None]),
        "host path rule verdict deciding",
    )
    assert [
        (row.host, row.block_probability) for row in classify_urls(df, model).collect()
    ] == [("a.test", 0.5)] * 3
    assert classify_urls(pages(spark, []), model).collect() == []


@pytest.mark.alone
def test_classification_prunes_columns_and_avoids_python_udfs_and_shuffles(
    spark, sample_dir
):
    plan = get_physical_plan(url_verdicts(spark, sample_dir))
    assert "ReadSchema: struct<page_id:bigint,url:string>" in plan
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))
