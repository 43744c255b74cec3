"""Small synthetic test tables with nulls, duplicates, edge cases, and hot keys that hold a third of all rows."""

import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tillwise.schemas import TABLES

CUTOFF = datetime(2011, 6, 1)

CODES = [
    "007",
    "7",
    "a",
    "A",
    "A ",
    "é",
    "\uffee",
    "\U0001f600",
    "it's",
    "",
    *(f"P{n}" for n in range(60)),
]
TEXTS = [
    None,
    "",
    " ",
    " padded ",
    'a "quoted", one',
    '"',
    "back\\slash\\",
    "a\nb",
    "a\r\nb",
    "cr\r",
    "#",
    "茶",
]


def write_table(
    directory: Path, name: str, rows: list[tuple], file_stem: str | None = None
) -> None:
    schema = to_arrow_schema(TABLES[name])
    directory.mkdir(parents=True, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    pq.write_table(table, directory / f"{file_stem or name}.parquet")


def invoice_lines(num_invoices: int, seed: int) -> list[tuple]:
    rng, rows = random.Random(seed), []
    for i in range(num_invoices):
        invoice = rng.choice(["", "", "", "", "", "", "C", "c", " C"]) + str(i)
        customer_id = 1 if i % 3 == 0 else rng.randrange(-5, 70)
        invoice_time = CUTOFF + timedelta(
            days=rng.choice([-420, -200, -120, -40, -1, 0, 0, 50, 130])
        )
        country = rng.choice(["Here", "Here", "Here", "Here", "here", "Here ", "Île"])
        for code in rng.sample(CODES, rng.randint(1, 4)) + CODES[3:8] * (
            rng.random() < 0.1
        ):
            quantity = rng.choice([-1, 0, 1, 1, 2, 2, 3, 6, 12, 48])
            price = rng.choice(
                [
                    -2.0,
                    0.0,
                    math.nan,
                    0.001,
                    *(rng.randint(5, 2000) / 100 for _ in range(30)),
                ]
            )
            line_time = invoice_time - timedelta(microseconds=rng.choice([0, 0, 1]))
            values = (
                code,
                rng.choice(TEXTS),
                quantity,
                line_time,
                price,
                customer_id,
                country,
            )
            line = (
                invoice,
                *(None if rng.random() < 0.02 else value for value in values),
            )
            rows += [line] * rng.choice([1, 1, 1, 2])
    return rows + [
        ("same", "P1", "a third", 1, datetime(2011, 3, 3), 0.1, 99, "Here")
    ] * (len(rows) // 2)


def make_invoice_feed() -> list[tuple]:
    lines = enumerate(invoice_lines(150, seed=2))
    rows = [
        (i, datetime(2011, 12, 20) + timedelta(hours=i), *line) for i, line in lines
    ]
    rows += rows[::7] + rows[-1:] * (len(rows) // 2)
    random.Random(5).shuffle(rows)
    return rows


def customers(count: int, seed: int) -> list[tuple]:
    """Generate labelled customers. A third have identical features, one is an outlier, and ``avg_price`` is constant."""
    rng, rows = random.Random(seed), []
    for customer_id in rng.sample(range(-20, 10 * count), count):
        feature_rng = random.Random(0) if len(rows) % 3 == 0 else rng
        orders = feature_rng.randint(1, 9)
        units = feature_rng.randint(1, 900)
        products = feature_rng.randint(1, 80)
        spend = feature_rng.lognormvariate(6, 1) * (500 if len(rows) == 1 else 1)
        features = (
            orders,
            units,
            spend,
            feature_rng.uniform(1, 50),
            0.1,
            feature_rng.random(),
            products,
        )
        future_spend = spend**0.5 * rng.lognormvariate(3, 0.4)
        targets = (future_spend, math.log1p(future_spend), int(future_spend > 400))
        labels = (
            orders % 3 * 5,
            2,
            -1 if units > 800 else units // 300,
            4 if len(rows) == 1 else rng.randint(1, 2),
        )
        rows.append(
            (
                customer_id,
                *features,
                units / orders,
                spend / orders,
                products / orders,
                *targets,
                *labels,
            )
        )
    return rows


def prediction_log() -> list[tuple]:
    rng, rows = random.Random(6), []
    for customer_id in range(240):
        fold = [None, None, None, 0, 1, 4][customer_id % 6]
        spend = rng.gauss(6, 1)
        label = float(rng.random() < 0.5)
        score = min(1.0, max(0.0, rng.gauss(0.3 + 0.4 * label, 0.3)))
        rows += [
            (
                customer_id,
                "noisy",
                "regression",
                fold,
                spend,
                spend + rng.gauss(0, 0.5),
                None,
            ),
            (
                customer_id,
                "Noisy ",
                "regression",
                None,
                spend,
                6.0 + 90 * (customer_id == 0),
                None,
            ),
            (customer_id, "flat hit", "regression", fold, 0.1, 0.1, None),
            (customer_id, "flat miss", "regression", fold, 0.1, 0.2, None),
            (customer_id, "untested", "regression", customer_id % 5, spend, 6.0, None),
            (customer_id, "other task", "Regression", fold, spend, spend, None),
            (
                customer_id,
                "smooth",
                "classification",
                fold,
                label,
                float(score > 0.5),
                score if customer_id % 50 else None,
            ),
            (
                customer_id,
                "coarse",
                "classification",
                fold,
                label,
                float(score > 0.5),
                round(score * 2) / 2,
            ),
            (
                customer_id,
                "one score",
                "classification",
                None,
                label * 2 - customer_id % 2,
                1.0,
                0.5,
            ),
            (customer_id, "one class", "classification", fold, 1.0, 1.0, score),
        ]
    return rows


def make_point_clouds() -> dict[str, np.ndarray]:
    """Generate point sets that stress a spatial algorithm in different ways."""
    rng = np.random.default_rng(7)
    blobs = np.vstack([rng.normal(center, 0.35, (110, 4)) for center in (0, 2, 5, 9)])
    clouds = {
        "crowded": np.vstack(
            [
                blobs,
                rng.uniform(-3, 12, (40, 4)),
                np.tile(blobs[3], (240, 1)),
                [[900.0] * 4],
            ]
        ),
        "heavy tail": rng.lognormal(-1, 0.8, (600, 6)) * rng.lognormal(0, 1, (600, 1)),
        "lattice": rng.integers(0, 22, (400, 2)) * 0.5,
        "chain": np.cumsum(
            rng.choice([0.1, 0.3, 0.9], (300, 1), p=[0.5, 0.47, 0.03])
            + rng.random((300, 1)) / 99,
            axis=0,
        ),
        "three": np.array([[0.0, 1.0], [0.0, 1.0], [4.0, 4.0]]),
        "all equal": np.full((20, 3), 0.1),
    }
    return {name: rng.permutation(points) for name, points in clouds.items()}
