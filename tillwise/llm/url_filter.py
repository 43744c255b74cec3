"""Allow and block rules for URLs, with blocks propagated to every alias of a blocked URL.

Redirects and canonical links identify two URLs as the same page, and their connected components form alias groups.
A URL that matches a rule gets that rule's verdict, so an explicit allow is never overridden. Any other URL is blocked
if its component contains a URL blocked by a rule, and allowed otherwise.
"""

import re
import string
from collections.abc import Iterator
from urllib.parse import urljoin

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    translate,
)

from tillwise.llm.columns import get_packed_column, pack_columns, unpack_columns
from tillwise.llm.markup import parse_attributes, iter_tags_and_text
from tillwise.llm.texts import compute_text_columns, sanitize_text
from tillwise.operators.components import connected_components
from tillwise.operators.skew import spread_join
from tillwise.runtime import write_through

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_URL_PATTERN = r"(?s)\A(.*?://)([^/?#]*)([^?#]*)([^#]*)"
_REFRESH_TARGET = re.compile(
    r"""\s*+[\d.]++\s*+[;,]?\s*+(?:url\s*+=\s*+)?+["']?([^"']+)""", re.IGNORECASE
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if there is none."""
    return _lower_ascii(_extract_url_part(url, 2))


def extract_path(url: Column) -> Column:
    """Return the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 3)


def extract_url_aliases(
    pages: DataFrame, url_col: str = "url", html_col: str = "html"
) -> DataFrame:
    """Return a ``source`` and ``target`` for each canonical link and meta refresh redirect in pages with a URL.

    Relative targets are resolved against the page's first ``<base href>``, falling back to the page URL. Targets that
    are not valid URLs are dropped.
    """

    def extract_batch_targets(
        documents: pa.Array, urls: pa.Array
    ) -> dict[str, list[list[str]]]:
        return {
            "targets": [
                sorted(set(_extract_targets(*page)))
                for page in zip(documents.to_pylist(), urls.to_pylist())
            ]
        }

    candidates = pages.filter(
        col(url_col).isNotNull() & col(html_col).rlike("(?i)canonical|refresh")
    )
    targets = compute_text_columns(
        extract_batch_targets, "targets array<string>", html_col, sanitize_text(url_col)
    )["targets"]
    return candidates.select(
        col(url_col).alias("source"), explode(targets).alias("target")
    )


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    aliases: DataFrame,
    key_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Add each row's ``host``, ``path``, matching ``rule`` (if any) and ``verdict``.

    ``rules`` follows RULE_SCHEMA and may have any number of rows. A rule matches its host and all subdomains when its
    path is a prefix of the URL's path. The longest rule takes precedence; ties prefer allow, then the longer host.
    A null path is treated as empty, and rules without a host or a known verdict are ignored.

    ``aliases`` has ``source`` and ``target`` columns, for example from ``extract_url_aliases`` or a crawler's redirect
    log. Edge direction, duplicates and cycles do not matter, nor do fragments or the case of the scheme and host.
    URLs absent from ``pages`` are also matched against the rules and propagate their blocks.

    A URL that is null or has no ``://`` has an empty host and path, no rule and no alias, and is allowed. Rows with
    the same URL get the same result; ``key_col`` is only used to distribute them across tasks.
    """
    normalized_aliases = aliases.select(
        *[_normalize_url(col(name)).alias(name) for name in ("source", "target")]
    )
    links = write_through(
        normalized_aliases.filter(
            "source != target AND source != '' AND target != ''"
        ).distinct()
    )
    packed_pages = pack_columns(
        pages, address=_normalize_url(col(url_col)), key=col(key_col)
    )
    addresses = packed_pages.select("address").union(
        links.select(explode(array("source", "target")))
    )
    nodes = write_through(
        addresses.distinct().withColumn("node", monotonically_increasing_id())
    )
    matches = write_through(_match_rules(nodes, rules))

    blocked_aliases = _find_blocked_aliases(
        matches.filter(col("verdict") == BLOCK), links, nodes
    ).withColumn("inherited", lit(BLOCK))
    verdicts = nodes.join(matches, "node", "left").join(blocked_aliases, "node", "left")
    verdicts = verdicts.select(
        "address", "rule", coalesce("verdict", "inherited", lit(ALLOW)).alias("verdict")
    )
    pages_with_verdicts = spread_join(packed_pages, verdicts, ["address"], "key")
    url_parts = {
        "host": extract_host(get_packed_column(url_col)),
        "path": extract_path(get_packed_column(url_col)),
    }
    return unpack_columns(
        pages_with_verdicts, **url_parts, rule=col("rule"), verdict=col("verdict")
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PATTERN, group)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _normalize_url(url: Column) -> Column:
    """Strip the fragment and lowercase the scheme and host. Return an empty string if the URL has no ``://``."""
    return concat(
        _lower_ascii(_extract_url_part(url, 1)),
        extract_host(url),
        extract_path(url),
        _extract_url_part(url, 4),
    )


def _extract_targets(html: str, url: str) -> Iterator[str]:
    tags = [
        (tag, parse_attributes(source))
        for tag, source in iter_tags_and_text(html)
        if tag in ("base", "link", "meta")
    ]
    base_urls = (
        _resolve_url(url, attributes["href"])
        for tag, attributes in tags
        if tag == "base" and "href" in attributes
    )
    base_url = next(base_urls, None) or url
    raw_targets = (
        _parse_tag_target(tag, attributes) for tag, attributes in tags if tag != "base"
    )
    return filter(
        None, (_resolve_url(base_url, target) for target in raw_targets if target)
    )


def _resolve_url(base_url: str, raw_url: str) -> str | None:
    try:
        return urljoin(base_url, raw_url.strip().replace("&amp;", "&"))
    except ValueError:
        return None


def _parse_tag_target(tag: str, attributes: dict[str, str]) -> str | None:
    if tag == "link":
        return (
            attributes.get("href")
            if "canonical" in attributes.get("rel", "").lower().split()
            else None
        )
    is_refresh = attributes.get("http-equiv", "").lower() == "refresh"
    return (
        match[1]
        if is_refresh
        and (match := _REFRESH_TARGET.match(attributes.get("content", "")))
        else None
    )


def _match_rules(nodes: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each matched node, joining on host suffixes."""
    rules = rules.filter((col("host") != "") & col("verdict").isin(ALLOW, BLOCK))
    rules = rules.select(
        _lower_ascii(col("host")).alias("domain"),
        sanitize_text("path").alias("prefix"),
        "verdict",
    )
    num_rules, max_labels = rules.agg(
        count("*"), F.max(size(split("domain", r"\.")))
    ).first()

    url_parts = nodes.select(
        "node",
        extract_host(col("address")).alias("host"),
        extract_path(col("address")).alias("path"),
    )
    suffixes = expr(
        f"transform(sequence(1, {max_labels or 1}), labels -> substring_index(host, '.', -labels))"
    )
    candidates = url_parts.select(
        "node", "path", explode(array_distinct(suffixes)).alias("domain")
    )
    matches = spread_join(
        candidates, rules, ["domain"], "node", table_rows=num_rules
    ).filter(startswith("path", "prefix"))
    rule = concat("domain", "prefix").alias("rule")
    precedence = struct(
        length(rule), col("verdict") == ALLOW, length("domain"), rule, "verdict"
    )
    return (
        matches.groupBy("node")
        .agg(F.max(precedence).alias("best"))
        .select("node", "best.rule", "best.verdict")
    )


def _find_blocked_aliases(
    blocked_nodes: DataFrame, links: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return every linked ``node`` in a connected component that contains a blocked node."""
    edges = write_through(
        spread_join(links, nodes.toDF("source", "a"), ["source"], "target").drop(
            "source"
        )
    )
    edges = spread_join(edges, nodes.toDF("target", "b"), ["target"], "a").drop(
        "target"
    )
    node_components = write_through(connected_components(edges))
    blocked_components = (
        node_components.join(blocked_nodes, "node", "left_semi")
        .select("component")
        .distinct()
    )
    return spread_join(
        node_components, blocked_components, ["component"], "node"
    ).select("node")
