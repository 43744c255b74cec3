"""Tests for URL rules and aliases. All URLs are synthetic test data."""

import random
import re

from tests.helpers import assert_same_rows
from tests.llm.brute_force import connected_components, lower_ascii
from tests.llm.made_up import read_rows, with_conflicting_columns, write_table
from tillwise.llm import queries
from tillwise.llm.recipe import URL_RULES
from tillwise.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tillwise.runtime import create_local_dataframe

ALIASES = "source string, target string"
PAGES = "page_id int, url string"


def match_url_rules(url: str | None) -> tuple[str, str, str | None, str | None]:
    host, path = re.match("([^/?#]*)([^?#]*)", (url or "").partition("://")[2]).groups()
    host = lower_ascii(host)
    matching_rules = [
        (h + p, verdict)
        for h, p, verdict in URL_RULES
        if f".{host}".endswith(f".{h}") and path.startswith(p)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, None)),
    )


def test_applies_rules_to_pages_without_aliases(spark, corpus):
    rule_matches = [
        (key, *match_url_rules(url))
        for key, url in read_rows(corpus, "pages", "page_id", "url")
    ]
    result_df = queries.url_filtering(spark, corpus)
    assert result_df.columns == ["page_id", "host", "path", "rule", "verdict"]
    assert_same_rows(
        result_df.collect(), [(*row[:4], row[4] or "allow") for row in rule_matches]
    )


def test_blocks_propagate_through_canonical_links_and_meta_refresh(spark, tmp_path):
    canonical = "<LINK href='{}' rel=canonical>".format
    refresh = '<meta http-equiv=Refresh content="0; URL={}">'.format
    pages = [
        (
            "http://a.example.net/1#top",
            canonical("HTTP://Shop.Example.COM/de/x"),
            "block",
        ),
        ("http://a.example.net/dir/2", refresh("../1"), "block"),
        ("http://a.example.net/dir/2", None, "block"),
        ("http://example.org/fr/3", canonical("//a.example.net/1"), "allow"),
        ("http://b.example.net/?a=1&b=2", "", "block"),
        (
            "http://example.org/es/4",
            canonical("http://b.example.net/?a=1&amp;b=2"),
            "block",
        ),
        (
            "http://b.example.net/?a=1",
            f"<!-- {canonical('http://example.org/es/4')} -->",
            "allow",
        ),
        (
            "http://b.example.net/5",
            "<meta http-equiv=refresh content=30>" + canonical("http://[broken"),
            "allow",
        ),
        ("http://notexample.org/es/6", canonical(""), "allow"),
        ("http://example.com/DE/7", canonical("#self"), "allow"),
        ("http://example.com?next=/de/", None, "allow"),
        ("example.com/de/", canonical("http://example.org/es/4"), "allow"),
        (None, canonical("http://example.org/es/4"), "allow"),
        (f"x://{'a.' * 20_000}example.org/en/1\n0", None, "block"),
    ]
    write_table(
        tmp_path,
        "pages",
        [(key, url, html) for key, (url, html, _) in enumerate(pages)],
    )
    expected = [
        (key, *match_url_rules(url)[:3], verdict)
        for key, (url, _, verdict) in enumerate(pages)
    ]
    assert_same_rows(queries.url_filtering(spark, tmp_path).collect(), expected)


def test_random_alias_graph_with_hub_matches_brute_force(spark):
    rng = random.Random(0)
    prefixes = rng.choices(
        ["example.net/", "example.com/de/", "example.com/fr/"], [30, 1, 3], k=600
    )
    urls = [f"https://{prefix}{i}" for i, prefix in enumerate(prefixes)]
    edges = [tuple(rng.choices(urls, k=2)) for _ in range(250)] + [
        (url, urls[0]) for url in urls[:200]
    ]
    components = connected_components(urls, edges)
    expected = [
        (
            url,
            match_url_rules(url)[3]
            or (
                "block"
                if any(
                    match_url_rules(alias)[3] == "block" for alias in components[url]
                )
                else "allow"
            ),
        )
        for url in urls[100:]
    ]
    pages = with_conflicting_columns(
        create_local_dataframe(spark, enumerate(urls[100:]), PAGES), ["verdict", "host"]
    )
    aliases = create_local_dataframe(spark, [*edges, (None, urls[1])], ALIASES)
    result_df = apply_url_rules(
        pages, create_local_dataframe(spark, URL_RULES, RULE_SCHEMA), aliases
    )
    assert_same_rows(result_df.select("url", "verdict").collect(), expected)


def test_handles_malformed_and_conflicting_rules(spark):
    rules = [
        ("A.test", None, "block"),
        ("a.test", "/x", "block"),
        ("a.test", "/x", "allow"),
        ("b.test", "/", "maybe"),
    ]
    rules = create_local_dataframe(
        spark, [*rules, (None, "/", "block"), ("", "", "block")], RULE_SCHEMA
    )
    pages = create_local_dataframe(
        spark,
        enumerate(["http://a.test", "http://a.test/xy", "http://b.test/", "none"]),
        PAGES,
    )
    actual = (
        apply_url_rules(pages, rules, create_local_dataframe(spark, [], ALIASES))
        .orderBy("url")
        .select("rule", "verdict")
        .collect()
    )
    assert actual == [
        ("a.test", "block"),
        ("a.test/x", "allow"),
        (None, "allow"),
        (None, "allow"),
    ]
