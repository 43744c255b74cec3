"""Brute-force reference implementations used to verify the corpus operators."""

import re
from collections.abc import Iterable

import duckdb
from xxhash import xxh64_intdigest

from tillwise.llm.tables import TABLE_SCHEMAS


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def simhash(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_hamming_pairs(
    fingerprints: Iterable[int], max_distance: int
) -> list[tuple[int, int]]:
    values = set(fingerprints)
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def fetch_sql_rows(sql: str, data_dir: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in TABLE_SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
        )
    return connection.execute(sql).fetchall()
