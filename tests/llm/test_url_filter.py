"""Test URL rules, canonicalisation, and Bloom filtering followed by an exact join. All URLs are synthetic."""

import pytest
from pyspark.sql.functions import col

from duskline.frames import create_local_df
from duskline.llm.url_filter import UrlRule, canonical_url, classify_urls
from tests.support import assert_same_rows, collect_rows

RULES = [
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("allow", "a.test", "/x"),
    UrlRule("block", "test", "/xyz"),
]


def make_pages_df(spark, urls):
    pages_df = create_local_df(
        spark, list(enumerate(urls)), "page_id bigint, url string"
    )
    return pages_df.selectExpr(
        "*", "1 AS host", "2 AS block", "3 AS listed", "4 AS canonical_url"
    )


def test_applies_longest_matching_rule_with_block_list_fallback(spark):
    cases = [
        (
            "https://WWW.Example.ORG/es/1?a#b",
            "www.example.org",
            "/es/1",
            "example.org/es/",
            "block",
        ),
        ("https://example.org/ES/1", "example.org", "/ES/1", "org/", "allow"),
        ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("https://example.org", "example.org", "", None, "allow"),
        ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("https://listed.org/page", "listed.org", "/page", "org/", "allow"),
        ("http://www.listed.net/page/#top", "www.listed.net", "/page/", None, "block"),
        ("http://listed.net/page2", "listed.net", "/page2", None, "allow"),
        ("x://a.test/xyz", "a.test", "/xyz", "test/xyz", "block"),
        ("a?b://É.net#/c://d/e", "É.net", "", None, "allow"),
        (f"http://h/{'p/' * 100_000}\n?q", "h", f"/{'p/' * 100_000}\n", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    block_list_df = make_pages_df(
        spark,
        [
            "https://listed.org/page",
            *["https://listed.net/page"] * 2,
            None,
            "",
            "no scheme",
        ],
    )
    classified_df = classify_urls(
        make_pages_df(spark, [case[0] for case in cases]), block_list_df, RULES
    )
    expected = [(i, *case[1:]) for i, case in enumerate(cases)]
    assert_same_rows(
        classified_df["page_id", "host", "path", "rule", "verdict"], expected
    )


def test_equivalent_urls_share_a_canonical_form(spark):
    cases = {
        "HTTPS://user:pw@WWW.Site.test.:443//a///b/index.html?z=1&utm_source=x&a=2#top": "site.test/a/b?a=2&z=1",
        "http://site.test/a/b/?a=2&&z=1&ref": "site.test/a/b?a=2&z=1",
        "http://site.test:8080/A?referee=1": "site.test:8080/A?referee=1",
        "http://site.test/#?a=1": "site.test",
        "file:///etc": None,
    }
    assert_same_rows(
        make_pages_df(spark, cases).select("url", canonical_url(col("url"))),
        cases.items(),
    )


@pytest.mark.parametrize("max_blocks", [1, 1 << 19])
def test_removes_false_positives_even_with_saturated_bloom_filter(spark, max_blocks):
    path_expr = "if(id % 3 = 0, 0, id)"
    pages_df = spark.range(9_000).selectExpr(
        "nullif(id div 2, 0) AS page_id", f"'http://site.test/' || {path_expr} AS url"
    )
    block_list_df = spark.range(0, 20_000, 4).selectExpr(
        "'https://www.site.test/' || id AS url"
    )
    expected = [
        (i // 2 or None, "block" if i % 3 == 0 or i % 4 == 0 else "allow")
        for i in range(9_000)
    ]
    assert_same_rows(
        classify_urls(pages_df, block_list_df, max_blocks=max_blocks)[
            "page_id", "verdict"
        ],
        expected,
    )


def test_handles_empty_inputs_and_uses_no_python_udfs(spark):
    pages_df = make_pages_df(spark, ["http://site.test/"])
    empty_df = make_pages_df(spark, [])
    assert classify_urls(empty_df, pages_df, RULES).count() == 0
    classified_df = classify_urls(pages_df, empty_df)
    assert collect_rows(classified_df.select("verdict")) == [("allow",)]
    assert "Python" not in classified_df._jdf.queryExecution().executedPlan().toString()
