"""Tests for URL rule matching and block propagation across aliases. The sites are fictional."""

from __future__ import annotations

import re

import pytest

from cohortkit.llm import queries
from cohortkit.llm.url_filter import (
    ALLOW,
    BLOCK,
    UrlRule,
    classify_urls,
    create_rule_table,
)
from cohortkit.llm.urls import extract_aliases
from cohortkit.operators import joins
from cohortkit.sources.tables import create_small_df
from tests.llm.support import force_skew_join, with_conflicting_columns
from tests.support import read_rows, write_table

EDGE_CASE_URLS = [
    None,
    "",
    "example.org/es/",
    "http://",
    "HTTP://WWW.Example.ORG/es/x",
    "http://example.org/ES/",
    "http://notexample.org/es/",
    "http://example.org",
    "http://example.org?to=/es/",
    "http://a.com:80/de/",
    "http://É.com/de/#http://b.org/",
    "x?u=ftp://com/fr/\nline",
    "http://" + "a." * 50_000 + "com/de/",
]


def reference_rule_match(url, rules=queries.URL_RULES):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (url_match[1].encode().lower().decode(), url_match[2])
        if url_match
        else ("", "")
    )
    host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule.host}")]
    matching_rules = [rule for rule in host_rules if path.startswith(rule.path)]
    best_rule = max(
        matching_rules,
        key=lambda rule: (len(rule.host + rule.path), rule.action == ALLOW),
        default=None,
    )
    return (
        (host, path, best_rule.host + best_rule.path, best_rule.action)
        if best_rule
        else (host, path, None, ALLOW)
    )


def make_pages_df(spark, rows):
    return with_conflicting_columns(
        create_small_df(spark, rows, "page_id bigint, url string, html string")
    )


def test_url_classification_matches_reference(spark, sample, tmp_path):
    urls = [*EDGE_CASE_URLS, *(row["url"] for row in read_rows(sample, "pages"))]
    data_dir = write_table(
        tmp_path, "pages", [{"page_id": id, "url": url} for id, url in enumerate(urls)]
    )
    actual = (
        queries.url_verdicts(spark, data_dir)
        .drop("blocked_alias")
        .orderBy("page_id")
        .collect()
    )
    assert actual == [(id, *reference_rule_match(url)) for id, url in enumerate(urls)]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_handles_skewed_host_with_many_rules(spark, monkeypatch, broadcast_bytes):
    force_skew_join(monkeypatch, broadcast_bytes)
    rules = [
        UrlRule((ALLOW, BLOCK)[i % 2], "hot.test", f"/é{i}") for i in range(7, 900)
    ]
    rules += [
        UrlRule(BLOCK, "test", "/é3"),
        UrlRule(BLOCK, "w.hot.test"),
        UrlRule(BLOCK, "hot.test#/é1"),
    ]
    urls = [
        f"http://{('hot.test', 'w.hot.test', 'cold.test')[id % 3]}/é{id * id % 2_000}"
        for id in range(600)
    ]
    pages_df = make_pages_df(
        spark, [(id, url, None) for id, url in enumerate(urls + EDGE_CASE_URLS)]
    )
    actual = (
        classify_urls(
            pages_df, create_rule_table(spark, rules), extract_aliases(pages_df)
        )
        .drop("blocked_alias")
        .collect()
    )
    assert sorted(actual) == [
        (id, *reference_rule_match(url, rules))
        for id, url in enumerate(urls + EDGE_CASE_URLS)
    ]


def test_extracts_canonical_and_meta_refresh_aliases(spark):
    target_by_html = {
        '<LINK href="/b?x=1&amp;y=2" REL="alternate Canonical"/>': "http://a.test/b?x=1&y=2",
        "<link rel=canonical href=//c.test/>": "http://c.test/",
        """<meta content="5; URL='../d'" http-equiv='Refresh'>""": "http://a.test/d",
        '<meta http-equiv="refresh" content="30">': None,
        '<link rel="stylesheet" href="canonical.css">': None,
        '<link rel="canonical" href="http://[broken">': None,
        '<!-- <link rel="canonical" href="/e"> --><script>"<link rel=canonical href=/f>"</script>': None,
        "<p>" * 300_000 + "<link rel=canonical href=last>": "http://a.test/dir/last",
    }
    aliases_df = extract_aliases(
        make_pages_df(
            spark,
            [(1, "http://a.test/dir/page", html) for html in [*target_by_html, None]],
        )
    )
    assert sorted(row.target for row in aliases_df.collect()) == sorted(
        filter(None, target_by_html.values())
    )


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_blocks_propagate_to_aliases_unless_explicitly_allowed(
    spark, monkeypatch, broadcast_bytes
):
    force_skew_join(monkeypatch, broadcast_bytes)
    rules = [
        UrlRule(BLOCK, "bad.test"),
        UrlRule(ALLOW, "good.test"),
        UrlRule(BLOCK, "good.test"),
        UrlRule(BLOCK, None),
    ]
    rows = [
        (1, "http://a.test", "<link rel=canonical href=https://B.test/#top>"),
        (1, "http://a.test", None),
        (
            2,
            "http://b.test/",
            "<meta http-equiv=refresh content='0;url=http://www.bad.test/x'>",
        ),
        (3, "http://good.test/", "<link rel=canonical href=http://a.test/>"),
        (4, "http://c.test/", None),
        (5, "http://a.test/?other", "<link rel=canonical href=http://d.test/>"),
        (None, None, "<link rel=canonical href=http://bad.test/>"),
    ]
    pages_df = make_pages_df(spark, rows)
    redirects_df = create_small_df(
        spark,
        [("http://bad.test/y", "http://c.test/"), (None, "")],
        "source string, target string",
    )
    classified_df = classify_urls(
        pages_df,
        create_rule_table(spark, rules),
        extract_aliases(pages_df).union(redirects_df),
    )
    assert classified_df.select("page_id", "rule", "verdict", "blocked_alias").orderBy(
        "page_id"
    ).collect() == [
        (None, None, ALLOW, None),
        (1, None, BLOCK, "www.bad.test/x"),
        (1, None, BLOCK, "www.bad.test/x"),
        (2, None, BLOCK, "www.bad.test/x"),
        (3, "good.test", ALLOW, None),
        (4, None, BLOCK, "bad.test/y"),
        (5, None, ALLOW, None),
    ]
