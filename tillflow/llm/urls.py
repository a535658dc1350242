"""URL filtering that propagates block rules to every alias of a blocked URL.

Redirects and canonical links form a graph whose connected components are the alias classes.
A page that matches a rule takes that rule's verdict. Any other page is blocked if its class has at
least one blocked URL and no explicitly allowed URL: an explicit allow takes precedence.
"""

from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    every,
    explode,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from tillflow.llm.frames import ascii_lower, stored
from tillflow.operators.components import component_roots
from tillflow.operators.joins import lookup_join

# Query parameters that identify the traffic source and do not affect page content.
TRACKING_PARAMETER = r"^(utm_[a-z]+|ref|fbclid|gclid|msclkid)(=|$)"

_URL_PARTS = r"://([^/?#]*)([^?#]*)\??([^#]*)"
_COMMENT_OR_SCRIPT = r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)"


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        """The rule as results show it, such as ``example.org/es/``."""
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``."""
    return ascii_lower(regexp_extract(coalesce(url, lit("")), _URL_PARTS, 1))


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS, 2)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            when(segment == "..", regexp_replace(acc, r"/[^/]*\z", ""))
            .when(segment.isin("", "."), acc)
            .otherwise(concat(acc, lit("/"), segment))
        )

    return aggregate(split(path, "/"), lit(""), apply_segment)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that equivalent forms compare equal. Returns null if it has no host.

    Ignores the scheme, user info, default port, ``www.`` or ``m.`` prefix, dot segments, trailing
    slash, tracking parameters, parameter order and fragment.
    """
    host = regexp_replace(
        extract_host(url), r"^(.*@)?((www|m)\.)?|\.?(:80|:443)?\z", ""
    )
    params = split(regexp_extract(url, _URL_PARTS, 3), "&")
    content_params = F.filter(
        params, lambda x: (x != "") & ~x.rlike(TRACKING_PARAMETER)
    )
    query = array_join(sort_array(content_params), "&")
    path = _remove_dot_segments(extract_path(url))
    return when(host != "", concat(host, path, lit("?"), query))


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``.

    Allow rules take precedence on ties.
    """
    dotted_host = concat(lit("."), col("host"))
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (-len(rule.name), rule))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _apply_rules(df: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    url = col("url")
    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "address": normalize_url(url),
    }
    classified = df.withColumns(parts).withColumn(
        "decision", _longest_matching_rule(rules)
    )
    return classified.select(*df.columns, *parts, "decision.*").drop("url")


def _extract_attribute(tag: Column, name: str) -> Column:
    value = regexp_extract(tag, rf"""(?i)\s{name}\s*=\s*("[^"]*|'[^']*|[^\s>]*)""", 1)
    return trim(regexp_replace(value, r"""^["']""", ""))


def _extract_alias_target(tag: Column) -> Column:
    """Extract the target URL of a canonical link or meta refresh; null or empty for other tags."""
    refresh = regexp_extract(
        _extract_attribute(tag, "content"), r"""(?i)url\s*=\s*["']?([^"']*)""", 1
    )
    target = when(
        _extract_attribute(tag, "rel").rlike(r"(?i)\bcanonical\b"),
        _extract_attribute(tag, "href"),
    )
    target = target.when(
        lower(_extract_attribute(tag, "http-equiv")) == "refresh", refresh
    )
    return replace(target, lit("&amp;"), lit("&"))


def _resolve_url(base: Column, target: Column) -> Column:
    origin = concat(lit("http://"), extract_host(base))
    path = extract_path(base)
    directory = regexp_replace(path, r"/[^/]*\z", "")
    return (
        when(target.rlike("^[A-Za-z][A-Za-z0-9+.-]*:"), target)
        .when(target.startswith("//"), concat(lit("http:"), target))
        .when(target.startswith("/"), concat(origin, target))
        .when(target.rlike("^[?#]"), concat(origin, path, target))
        .otherwise(concat(origin, directory, lit("/"), target))
    )


def declared_aliases(url: Column, html: Column) -> Column:
    """Extract a page's canonical link and meta refresh targets as absolute URLs."""
    markup = regexp_replace(html, _COMMENT_OR_SCRIPT, "")
    tags = regexp_extract_all(markup, lit(r"(?i)<(?:link|meta)\s[^<>]*+>"), 0)
    targets = F.filter(
        transform(tags, _extract_alias_target), lambda target: target != ""
    )
    resolved = transform(targets, lambda target: _resolve_url(url, target))
    return when(html.rlike("(?i)canonical|refresh"), resolved)


def _with_alias_class(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = lookup_join(df, roots, "address", "left")
    return joined.withColumn("alias_class", coalesce("root", "address"))


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], redirects: DataFrame | None = None
) -> DataFrame:
    """Classify each page (``page_id``, ``url``, ``html``) as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest match, or null), ``verdict``,
    ``alias_class`` (the class's minimum normalized URL) and ``inherited`` (blocked via an alias).
    ``redirects`` (``url``, ``target``) adds HTTP redirects recorded by the crawler. Rules also
    apply to link endpoints that were never crawled, and cycles are handled safely.

    A null URL, or one without ``://``, has an empty host and path and no aliases, and is allowed.
    Null HTML declares no aliases. Duplicate rows are classified individually; rows with a null id
    are dropped.
    """
    if unknown := {rule.verdict for rule in rules} - {"allow", "block"}:
        raise ValueError(f"a verdict is allow or block, not {sorted(unknown)}")
    targets = declared_aliases(col("url"), col("html")).alias("targets")
    crawled = pages.filter("page_id IS NOT NULL").select("page_id", "url", targets)
    classified = stored(_apply_rules(crawled, rules))

    aliases = classified.select(
        col("address").alias("origin"), explode("targets").alias("url")
    )
    if redirects is not None:
        endpoints = explode(array("url", _resolve_url(col("url"), col("target"))))
        aliases = aliases.union(redirects.select(normalize_url(col("url")), endpoints))
    links = stored(_apply_rules(aliases, rules).select("origin", "address", "verdict"))
    edges = links.dropna(subset=["origin", "address"])
    roots = component_roots(edges, "origin", "address").withColumnRenamed(
        "node", "address"
    )

    matched = (
        classified.select("address", "verdict")
        .union(links.select("address", "verdict"))
        .dropna()
    )
    classes = _with_alias_class(matched, roots).groupBy("alias_class")
    blocked = classes.agg(every(col("verdict") == "block").alias("blocked")).filter(
        "blocked"
    )

    is_inherited = col("rule").isNull() & col("blocked").isNotNull()
    verdict = coalesce("verdict", when(is_inherited, "block").otherwise("allow"))
    return lookup_join(
        _with_alias_class(classified, roots), stored(blocked), "alias_class", "left"
    ).select(
        *("page_id", "host", "path", "rule"),
        verdict.alias("verdict"),
        "alias_class",
        is_inherited.alias("inherited"),
    )
