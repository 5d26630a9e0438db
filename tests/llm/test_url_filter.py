"""Tests for URL filtering. All URLs, including the one with credentials, are synthetic."""

import pytest
from pyspark.sql import functions as F

from feedgauge.llm import bloom
from feedgauge.llm.url_filter import ALLOW, BLOCK, UrlRule, canonical_url, classify_urls
from tests.llm.corpora import assert_columns_preserved, with_clashing_columns


def make_urls_df(spark, urls):
    return spark.createDataFrame([(url,) for url in urls], "url string")


def make_numbered_urls_df(spark, start, end):
    return spark.range(start, end).select(
        "id", F.format_string("http://a.test/%d", "id").alias("url")
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    rules = [UrlRule(BLOCK, "net"), UrlRule(ALLOW, "example.net", "/en/")]
    expected = {
        "https://A.Example.NET/en/1?x=/#y": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            ALLOW,
            False,
        ),
        "https://example.net/en/listed": (
            "example.net",
            "/en/listed",
            "example.net/en/",
            ALLOW,
            True,
        ),
        "https://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK, False),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK, False),
        "https://example.net?a=/": ("example.net", "", None, ALLOW, False),
        "https://example.net:80/": ("example.net:80", "/", None, ALLOW, False),
        "x://ÉA.test/a\nb://net/": ("Éa.test", "/a\nb://net/", None, ALLOW, False),
        "http://www.spam.test/offer/#top": (
            "www.spam.test",
            "/offer/",
            None,
            BLOCK,
            True,
        ),
        "http://spam.test/other": ("spam.test", "/other", None, ALLOW, False),
        f"http://net/{'a' * 50_000}": ("net", f"/{'a' * 50_000}", "net/", BLOCK, False),
        "spam.test/offer": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    blocklist_df = make_urls_df(
        spark, ["spam.test/offer", "http://example.net/en/listed", "", None] * 2
    )
    pages_df = with_clashing_columns(make_urls_df(spark, [*expected, *expected]))
    rows = classify_urls(pages_df, with_clashing_columns(blocklist_df), rules).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        r.url: (r.host, r.path, r.rule, r.verdict, r.listed) for r in rows
    } == expected
    assert_columns_preserved(rows, "host", "verdict")


def test_equivalent_urls_have_the_same_canonical_url(spark):
    equivalent_urls = [
        "http://a.test/b/c?x=1&y=2",
        " HTTPS://user:secret@WWW.A.test.:443//b/./c/?y=2&utm_source=feed&&x=1#top ",
    ]
    distinct_urls = [
        "http://a.test/B/c?x=1&y=2",
        "http://a.test:81/b/c?x=1&y=2",
        "http://a.test/b/c?x=1",
    ]
    actual = [
        row[0]
        for row in make_urls_df(spark, equivalent_urls + distinct_urls)
        .select(canonical_url(F.col("url")))
        .collect()
    ]
    assert actual[:2] == ["a.test/b/c?x=1&y=2"] * 2 and len(set(actual)) == 4


@pytest.mark.parametrize("broadcast_blocks", [0, bloom.MAX_BROADCAST_BLOCKS])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch, broadcast_blocks
):
    monkeypatch.setattr(bloom, "MAX_BROADCAST_BLOCKS", broadcast_blocks)
    bloom_filter = bloom.BlockedBloomFilter.of(
        make_numbered_urls_df(spark, 0, 5000), "url"
    )
    positives = (
        bloom_filter.probe(make_numbered_urls_df(spark, 0, 105_000), "url")
        .filter("possible")
        .collect()
    )
    assert sum(row.id < 5000 for row in positives) == 5000 and len(positives) < 5200


def test_exact_join_removes_false_positives_from_undersized_bloom_filter(spark):
    classified_df = classify_urls(
        make_numbered_urls_df(spark, 0, 4000),
        make_numbered_urls_df(spark, 0, 500),
        bits_per_url=2,
    )
    assert sorted(
        row.id for row in classified_df.filter("verdict = 'block'").collect()
    ) == list(range(500))
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Python" not in plan


def test_handles_empty_input_and_empty_blocklist(spark):
    assert (
        classify_urls(
            make_urls_df(spark, []), make_urls_df(spark, ["a.test"])
        ).collect()
        == []
    )
    assert (
        classify_urls(make_urls_df(spark, ["http://a.test/"]), make_urls_df(spark, []))
        .first()
        .verdict
        == ALLOW
    )
