"""Tests for URL filtering. All URLs are synthetic."""

import re

import pytest
from pyspark.sql.functions import col, count_if

from rillway.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    canonicalize_url,
    filter_urls,
    probe_bloom_filter,
)
from tests.llm.corpus import get_physical_plan, with_clashing_columns
from tests.support import to_multiset, create_df

RULES = [
    UrlRule(ALLOW, "org"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(ALLOW, "b.net"),
    UrlRule(BLOCK, "net", "/ab"),
]


def make_pages_df(spark, rows):
    return with_clashing_columns(create_df(spark, "page_id bigint, url string", rows))


def test_applies_longest_matching_rule_with_blocklist_fallback(spark):
    long_path = "/" + "x/" * 50_000
    cases = {
        "https://WWW.Example.org/es/1?q=/#f": (
            "www.example.org",
            "/es/1",
            "example.org/es/",
            BLOCK,
            False,
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW, False),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW, False),
        "http://example.org?x=/es/": ("example.org", "", None, ALLOW, False),
        "http://b.net/abc": ("b.net", "/abc", "net/ab", BLOCK, False),
        "http://listed.org/": ("listed.org", "/", "org/", ALLOW, True),
        "https://www.bad.test/a/?utm_source=x#top": (
            "www.bad.test",
            "/a/",
            None,
            BLOCK,
            True,
        ),
        "http://bad.test/A": ("bad.test", "/A", None, ALLOW, False),
        "a?b://ÉX.test:81/p\nq://r": ("Éx.test:81", "/p\nq://r", None, ALLOW, False),
        f"http://long.test{long_path}": ("long.test", long_path, None, ALLOW, False),
        "example.org/es/": ("", "", None, ALLOW, False),
        "": ("", "", None, ALLOW, False),
        None: ("", "", None, ALLOW, False),
    }
    rows = [*enumerate(cases), *[(None, "http://b.net/abc")] * 2]
    blocklist = [
        "http://bad.test/a",
        "http://bad.test/a",
        "http://listed.org",
        None,
        "",
        "example.org/es/",
    ]
    result = filter_urls(
        make_pages_df(spark, rows),
        RULES,
        make_pages_df(spark, [(0, url) for url in blocklist]),
    )
    assert to_multiset(result) == to_multiset(
        (page_id, *cases[url]) for page_id, url in rows
    )
    assert not re.search("Python|Arrow", get_physical_plan(result))


def test_canonicalizes_urls(spark):
    cases = {
        "HTTPS://user:pw@WWW.Site.test.:443//a//b/?z=1&UTM_medium=x&&a=2&gclid#f": "site.test/a/b?a=2&z=1",
        "http://site.test:8080/?gclid2=1": "site.test:8080?gclid2=1",
        "http://wwwx.site.test/?": "wwwx.site.test",
        "file:///etc": None,
    }
    assert (
        dict(
            make_pages_df(spark, enumerate(cases))
            .select("url", canonicalize_url(col("url")))
            .collect()
        )
        == cases
    )


@pytest.mark.parametrize("max_blocks", [1, 1 << 20])
def test_blocklist_matching_is_exact_even_with_saturated_bloom_filter(
    spark, as_if_large, max_blocks
):
    rows = [(n, f"http://site.test/{n if n % 3 else 0}") for n in range(6000)]
    blocklist_df = make_pages_df(
        spark, [(n, f"https://site.test/{n}/") for n in range(0, 6000, 2)]
    )
    result = filter_urls(make_pages_df(spark, rows), [], blocklist_df, max_blocks)
    assert to_multiset(result.select("page_id", "listed")) == to_multiset(
        (n, n % 2 == 0 or n % 3 == 0) for n in range(6000)
    )
    assert "ShuffledHashJoin" in get_physical_plan(result)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    urls_df = spark.range(104_000).select(
        "id", col("id").cast("string").alias("canonical")
    )
    candidates_df = probe_bloom_filter(
        urls_df, urls_df.where("id < 4000"), n_blocks=125
    ).where("possible")
    true_positives, false_positives = candidates_df.agg(
        count_if(col("id") < 4000), count_if(col("id") >= 4000)
    ).first()
    assert true_positives == 4000 and 0 < false_positives < 300


def test_handles_empty_inputs(spark):
    assert (
        filter_urls(make_pages_df(spark, []), RULES, make_pages_df(spark, [])).collect()
        == []
    )
    assert (
        filter_urls(
            make_pages_df(spark, [(1, "http://a.test/")]), [], make_pages_df(spark, [])
        )
        .first()
        .verdict
        == ALLOW
    )
