"""Small test corpora covering edge cases. All texts, pages and addresses are synthetic."""

import random
from collections.abc import Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.llm.tables import TABLE_SCHEMAS

SYLLABLES = {
    "aa": "ka lo mi na ru se ta vo".split(),
    "bb": "sch ung ber ein tz ach ü ß".split(),
    "cc": "é eau que oi tion ç ille aux".split(),
}


def generate_text(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


SHARED_PASSAGE = generate_text(-1, 70)
BENCHMARK = [
    (2, generate_text(-2, 30)),
    (2, generate_text(-2, 30)),
    (10, generate_text(-2, 12) + " and a tail"),
    (10, "Short, ITEM three"),
    (11, "Ünique"),
    (None, "nameless item"),
    (12, None),
    (13, " ?! "),
]


def documents() -> list[tuple]:
    languages = list(SYLLABLES)
    rows = [
        (
            n,
            generate_text(n + 100, 60 + 7 * n, languages[n % 3]),
            languages[n % 3],
            f"src{n % 4}",
        )
        for n in range(60)
    ]
    rows += [
        (60, None, "aa", "src0"),
        (61, "", None, None),
        (62, " \t\r\n\v\f", "aa", None),
        (63, "123 456 !!!", "bb", "Src0"),
        (64, "kalo", "aa", "é"),
        (65, "KALO\tmina", "aa", "only empty"),
        (66, rows[9][1], "aa", "src1"),
        (67, rows[57][1].upper().replace(" ", "\n "), "aa", "src1"),
        (68, rows[54][1] + " kaka", "aa", "src1"),
        (69, generate_text(69, 30_000), "aa", "src2"),
        (70, f"{generate_text(70, 20)} {SHARED_PASSAGE}", "aa", "src2"),
        (
            71,
            f"{SHARED_PASSAGE}\n\n{generate_text(71, 5)} {SHARED_PASSAGE} ta",
            "aa",
            "src2",
        ),
        (
            72,
            f"{generate_text(72, 40)} {BENCHMARK[0][1].upper().replace(' ', ', ')}.",
            "aa",
            "src3",
        ),
        (
            73,
            f"{generate_text(73, 80)} short item-three ünique Ünique nameless item",
            "aa",
            "src3",
        ),
        (74, "ka " * 200, "aa", "src3"),
        (75, "ka " * 120 + "lo\u00a0mi\x00na \x1f 😀", "aa", "src3"),
        (76, generate_text(76, 90), "aa", "src0"),
        (76, generate_text(76, 90), "aa", "src0"),
        (76, f"{generate_text(77, 9)} {SHARED_PASSAGE}", "aa", "src0"),
        (-5, generate_text(78, 55), "aa", "src0"),
        (2**62, generate_text(78, 55), "aa", "src0"),
        (None, rows[3][1], "aa", "src0"),
        (None, generate_text(79, 80), "aa", None),
        (None, None, None, None),
    ]
    return [(*row, row[1] and len(row[1]) or None) for row in rows]


def make_pages() -> list[tuple]:
    template = "<nav><a href='/'>Home</a></nav><article><h1>Title {0}</h1><p>{1}<p>End.</article><footer>Legal</footer>"
    rows = [
        (
            n,
            f"https://site{n}.example.org/en/{n}",
            template.format(n, generate_text(n, 30)),
        )
        for n in range(12)
    ]
    return [
        *rows,
        rows[0],
        (20, None, None),
        (None, "no scheme", ""),
        (21, "HTTP://A.Example.COM/de/x?y#z", "<p"),
    ]


def make_embeddings() -> list[tuple]:
    vectors = np.random.default_rng(0).normal(size=(90, 7)).astype(np.float32).tolist()
    invalid_vectors = [
        None,
        [0.0] * 7,
        [None] + [1.0] * 6,
        [np.nan] * 7,
        [np.inf] * 7,
        [],
        [1.0],
    ]
    duplicates = [
        (None, vectors[1]),
        (20, vectors[20]),
        (91, vectors[0]),
        (92, vectors[0]),
    ]
    return [
        *enumerate(vectors),
        *zip(range(100, 240, 20), invalid_vectors),
        *duplicates,
    ]


def make_tables() -> dict[str, list[tuple]]:
    labels = [(n, int(n < 60), 0) for n in range(77)]
    labels += [(3, 0, 0), (4, None, None), (None, 1, 0), (999, 1, 0), (6, 7, 0)]
    return {
        "documents": documents(),
        "labels": labels,
        "benchmark": BENCHMARK,
        "pages": make_pages(),
        "embeddings": make_embeddings(),
    }


def write_table(data_dir: Path, name: str, rows: list[tuple]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[name]))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, data_dir / f"{name}.parquet")


def read_rows(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{data_dir}/{name}.parquet", columns=list(columns)
        ).to_pylist()
    ]


def with_conflicting_columns(
    df: DataFrame, output_cols: Sequence[str] = ()
) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus ``output_cols`` in uppercase."""
    internal_cols = "key row input_row draw spans size id vector address node component leader join_salt shard a.b".split()
    return df.withColumns(
        dict.fromkeys(
            [*internal_cols, *map(str.upper, output_cols)],
            create_map(lit("own"), lit(1)),
        )
    )
