"""Tests for URL rules and block propagation to aliases. All sites and pages here are synthetic."""

import re

from pyspark.sql.functions import lit

from tests.llm.corpora import collect_by_id, read_sample_table
from tests.support import make_df, rows_of
from tillflow.llm import jobs
from tillflow.llm.urls import UrlRule, classify_urls

PAGE_SCHEMA = "page_id long, url string, html string"
RULES = [UrlRule("block", "bad.test"), UrlRule("allow", "good.test")]


def expected_rule_match(url):
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        rule
        for rule in jobs.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    rule = max(matching_rules, key=lambda candidate: len(candidate.name), default=None)
    return (
        (host, path, rule.name, rule.verdict) if rule else (host, path, None, "allow")
    )


def make_canonical_html(url):
    return f'<head><link href="{url}" rel="canonical"></head>'


def collect_verdicts(spark, pages, redirects=()):
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(page_id, *page) for page_id, page in enumerate(pages)]
    )
    results_by_id = collect_by_id(
        classify_urls(
            pages_df, RULES, make_df(spark, "url string, target string", redirects)
        ),
        "page_id",
    )
    return [results_by_id[page_id]["verdict"] for page_id in range(len(pages))]


def test_longest_matching_rule_takes_precedence(spark, medium_dir):
    urls = [
        None,
        "",
        "example.org/es/",
        "://",
        "HTTP://A.Example.ORG/es/1?x#y",
        "http://org",
    ]
    urls += [
        "http://notexample.org/es/",
        "http://example.org/en/12",
        "http://example.org/EN/1",
    ]
    urls += [
        "http://x.com:81/de/",
        "http://É.com/de/",
        "a://com/fr/://x",
        "http://b.com?/de/",
    ]
    urls += [
        f"http://x.com/de/{'a' * 100_000}",
        *(page["url"] for page in read_sample_table(medium_dir, "pages")),
    ]
    pages_df = make_df(
        spark, PAGE_SCHEMA, [(page_id, url, None) for page_id, url in enumerate(urls)]
    )
    actual = rows_of(
        classify_urls(pages_df, jobs.URL_RULES).drop("alias_class", "inherited")
    )
    assert actual == [
        (page_id, *expected_rule_match(url)) for page_id, url in enumerate(urls)
    ]
    assert jobs.url_verdicts(spark, medium_dir).count() == len(
        read_sample_table(medium_dir, "pages")
    )


def test_block_propagates_to_aliases_across_all_link_types(spark):
    blocked_pages = [
        (
            "http://a.test/dir/page",
            make_canonical_html("https://bad.test/never-crawled"),
        ),
        ("https://www.a.test/dir/page/?utm_source=x#top", None),
        ("http://a.test/dir/sub/other", make_canonical_html("../page")),
        (
            "http://b.test/",
            "<META HTTP-EQUIV=refresh content='0; URL=//a.test/dir/sub/other'>",
        ),
        ("http://bad.test/1", make_canonical_html("http://c.test/?a=1&amp;b=2")),
        ("http://c.test/?b=2&a=1", make_canonical_html("http://bad.test/1")),
        ("http://short.test/x", ""),
    ]
    canonical_chain = [
        (f"http://chain.test/{i}", make_canonical_html(f"/{i + 1}")) for i in range(20)
    ]
    redirects = [
        ("http://short.test/x", "http://chain.test/20"),
        ("http://chain.test/0", "http://b.test"),
    ]
    allowed_pages = [
        ("http://a.test/dir/page?page=2", None),
        (
            "http://d.test/",
            f"<!-- {make_canonical_html('http://bad.test/')} --><a href='http://bad.test/'>",
        ),
        (None, make_canonical_html("http://bad.test/")),
    ]
    verdicts = collect_verdicts(
        spark,
        blocked_pages + canonical_chain + allowed_pages,
        [*redirects, (None, None)],
    )
    assert verdicts == ["block"] * 27 + ["allow"] * 3


def test_explicit_allow_takes_precedence_without_overriding_direct_matches(spark):
    pages = [
        (f"http://{site}.test/", make_canonical_html("http://hub.test/"))
        for site in ("bad", "good", "other")
    ]
    assert collect_verdicts(spark, pages) == ["block", "allow", "allow"]


def test_handles_edge_case_rows(spark, no_broadcast):
    long_html = "<p>text</p><meta " * 50_000 + make_canonical_html("http://bad.test/")
    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(1, "http://a.test/", long_html)] * 2 + [(None, None, None)],
    )
    pages_df = pages_df.withColumns(
        {name: lit(0) for name in ("host", "verdict", "address", "root")}
    )
    assert (
        rows_of(classify_urls(pages_df, RULES).select("page_id", "verdict"))
        == [(1, "block")] * 2
    )
    tied_rules = [UrlRule("block", "a.test"), UrlRule("allow", "a.test")]
    assert (
        rows_of(classify_urls(pages_df, tied_rules).select("verdict"))
        == [("allow",)] * 2
    )
    assert classify_urls(pages_df.limit(0), []).count() == 0
