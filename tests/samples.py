"""Small sample catalogues for tests. All products and malformed text are synthetic."""

import csv
import io
import random
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from vitrine.domain import CSV_HEADERS, EXPECTED_FIELDS, PRODUCT_FIELDS, SKIN_FLAGS

START = datetime(2025, 3, 1, tzinfo=UTC)
INF, NAN = float("inf"), float("nan")

_TEXT = pa.string()
_LONG = pa.int64()
_DOUBLE = pa.float64()
_INSTANT = pa.timestamp("us", "UTC")
_RECORD_SCHEMA = dict.fromkeys(EXPECTED_FIELDS, _TEXT) | dict.fromkeys(
    SKIN_FLAGS, pa.int32()
)

SCHEMAS = {
    "raw_products": {"row_id": _LONG} | _RECORD_SCHEMA,
    "prior_products": {"row_id": _LONG} | _RECORD_SCHEMA,
    "next_products": {"row_id": _LONG} | _RECORD_SCHEMA,
    "product_updates": {
        "update_id": _LONG,
        "changed_at": _INSTANT,
        "received_at": _INSTANT,
        "op": _TEXT,
        **_RECORD_SCHEMA,
    },
    "catalog_files": {"file_id": _LONG, "received_at": _INSTANT, "content": _TEXT},
    "stored_facts": {
        "fact_id": _LONG,
        "load_id": _LONG,
        "loaded_at": _INSTANT,
        "name": _TEXT,
        "brand": _TEXT,
        "label": _TEXT,
        "price": _DOUBLE,
        "rank": _DOUBLE,
        "segment_prix": _TEXT,
        "score_popularite": _DOUBLE,
        "est_premium": _LONG,
        "nb_ingredients": _LONG,
        "nb_types_peau_compatibles": _LONG,
    },
    "stored_brands": {"marque_id": _LONG, "marque": _TEXT},
    "quality_rules": {
        "rule_id": _LONG,
        "test": _TEXT,
        "kind": _TEXT,
        "target_column": _TEXT,
        "min_value": _DOUBLE,
        "max_value": _DOUBLE,
        "accepted": pa.list_(_TEXT),
        "max_errors": _LONG,
    },
}


def table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[name]))


def make_product(**fields) -> dict:
    """Build a raw product record from valid defaults, overridden by `fields`."""
    defaults = {"label": "Cream", "brand": "B", "name": "p", "price": "10", "rank": "4"}
    return defaults | {"ingredients": "a, b"} | dict.fromkeys(SKIN_FLAGS, 0) | fields


def export(spark: SparkSession, *records: Mapping) -> DataFrame:
    """Build a raw export DataFrame from the records, with `row_id` starting at 1."""
    rows = [
        {"row_id": row_id, **record} for row_id, record in enumerate(records, start=1)
    ]
    return spark.createDataFrame(table("raw_products", rows))


def update(update_id: int, minute: float, op: str | None = "upsert", **fields) -> dict:
    """Build a change feed row with event and arrival times `minute` minutes after `START`."""
    timestamp = START + timedelta(minutes=minute)
    metadata = {
        "update_id": update_id,
        "changed_at": timestamp,
        "received_at": timestamp,
        "op": op,
    }
    return metadata | make_product(**fields)


def feed(spark: SparkSession, updates: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(table("product_updates", updates))


def make_fact(**fields) -> dict:
    """Build a stored fact row from valid defaults, overridden by `fields`."""
    attributes = {
        "load_id": 1,
        "loaded_at": START,
        "name": "p",
        "brand": "B",
        "label": "Cream",
    }
    measures = {
        "price": 10.0,
        "rank": 4.0,
        "segment_prix": "budget",
        "score_popularite": 0.8,
    }
    return attributes | measures | {"est_premium": 0, "nb_ingredients": 2} | fields


def facts(spark: SparkSession, *rows: Mapping) -> DataFrame:
    rows_with_ids = [
        {"fact_id": fact_id, **row} for fact_id, row in enumerate(rows, start=1)
    ]
    return spark.createDataFrame(table("stored_facts", rows_with_ids))


def csv_content(
    records: Iterable[Mapping], fields: Iterable[str] = PRODUCT_FIELDS, **dialect
) -> str:
    """Serialize the records as CSV with a header row."""
    fields, buffer = list(fields), io.StringIO()
    writer = csv.writer(buffer, **dialect)
    writer.writerow(CSV_HEADERS.get(field, field) for field in fields)
    writer.writerows([record.get(field) for field in fields] for record in records)
    return buffer.getvalue()


def write_dataset(output_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write a dataset as Parquet files. Tables missing from `tables` are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


_BRANDS = ["B", "b", " B\t", "B  Co", "B\xa0co"]
_BRANDS += ["\xc9t\xe9", "E\N{COMBINING ACUTE ACCENT}t\xe9", "", None]
_BRANDS += ["\N{HERB}", "\N{FULLWIDTH TILDE}", 'say "hi", \\']
_LABELS = [
    "Balm",
    "balm",
    " Balm\N{IDEOGRAPHIC SPACE}",
    "Bath, Shower",
    "\x1c",
    "nan",
    None,
]
_PRICES = ["15", "30", "40", "60", "80", "60.0", " 12 ", "+15", "1e2", ".5", "45."]
_PRICES += ["1.005", "1.015", "14.999", "2499", "0", "-5", "inf", "-INF"]
_PRICES += ["NaN", "12d", "0x1p3", "$5", "1,2", " ", None]
_RANKS = [
    "0",
    "3",
    "4",
    "5",
    "4.125",
    "4.25",
    "2.995",
    "3e0",
    "5.5",
    "-1",
    "4f",
    "NaN",
    None,
]
_INGREDIENT_LISTS = [
    "nan",
    "NaN",
    "",
    " ",
    ",",
    "a,",
    "A ,\xa0a, a",
    "1,2-diol",
    "line\nbreak",
    "x; y",
    None,
]


def random_product(rng: random.Random) -> dict:
    """Generate a product record that often contains dirty values.

    Brand, label and price are skewed: each has a hot value in at least a third of records.
    """

    def sample_value(hot_value, edge_cases, typical_value):
        return rng.choice([hot_value, rng.choice(edge_cases), typical_value])

    typical_ingredients = ", ".join(rng.sample("abcdefgh", rng.randint(3, 6)))
    return {
        "label": sample_value("Cream", _LABELS, f"L{rng.randrange(4)}"),
        "brand": sample_value("Hot", _BRANDS, f"brand {rng.randrange(12)}"),
        "name": sample_value(
            "p", ["", " p\n", "P", "two\r\nlines", None], f"name {rng.randrange(25)}"
        ),
        "price": sample_value("29.90", _PRICES, str(rng.randrange(100, 15000) / 100)),
        "rank": sample_value("4.5", _RANKS, str(rng.randrange(51) / 10)),
        "ingredients": sample_value(
            "a, b, c, d, e", _INGREDIENT_LISTS, typical_ingredients
        ),
    } | {flag: rng.choice([0, 0, 1, 1, 1, 2, None]) for flag in SKIN_FLAGS}


def random_export(rng: random.Random, size: int) -> list[dict]:
    """Generate records in random `row_id` order, with many duplicates of one and a few of others."""
    records = [random_product(rng) for _ in range(size)]
    records += [make_product()] * (size // 2) + rng.choices(records, k=size // 10)
    ids = rng.sample(range(-(2**40), 2**40), len(records))
    return [{"row_id": row_id, **record} for row_id, record in zip(ids, records)]


def random_feed(rng: random.Random, size: int) -> list[dict]:
    """Generate out-of-order updates with timestamp ties, late arrivals, duplicates and a hot key."""
    updates = []
    for update_id in rng.sample(range(10 * size), size):
        record = random_product(rng)
        if rng.random() < 0.35:
            record = make_product(
                brand="Hot", price=rng.choice(["10", "10.0", "10", "12", "inf"])
            )
        op = rng.choice(["upsert"] * 12 + ["delete"] * 3 + ["UPSERT", None])
        row = update(update_id, rng.randrange(400), op, **record)
        row["received_at"] += timedelta(minutes=rng.choice([0, -5, 60, 61, 5000]))
        updates.append(row | ({"changed_at": None} if rng.random() < 0.05 else {}))
    updates += rng.choices(updates, k=size // 5)
    return rng.sample(updates, len(updates))


def random_files(rng: random.Random, count: int) -> list[dict]:
    """Generate CSV files with varying headers and dialects, malformed records and duplicates."""
    shared_records = [random_product(rng) for _ in range(10)]
    contents = [None, "", "\r\n\n", csv_content([])]
    for _ in range(count):
        fields = rng.sample([*PRODUCT_FIELDS, "Sku"], rng.choice([12, 12, 12, 11, 9]))
        records = [random_product(rng) for _ in range(rng.randrange(25))] + rng.choices(
            shared_records, k=3
        )
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        content = csv_content(records, fields, quoting=quoting)
        bom = rng.choice(["", "\N{BYTE ORDER MARK}"])
        contents.append(
            bom + content + rng.choice(["", "\n" + "," * 12 + "\n", "short,one"])
        )
    contents.append(contents[-1])
    ids = rng.sample(range(-50, 1000), len(contents))
    return [
        {
            "file_id": file_id,
            "received_at": START + timedelta(hours=rng.randrange(99)),
            "content": content,
        }
        for file_id, content in zip(ids, contents)
    ]


def _random_facts(rng: random.Random, size: int) -> list[dict]:
    edge_cases = {
        "name": [None, ""],
        "brand": [None, "b", "Hot", "Twice"],
        "price": [None, NAN, 0.0, -1.0, 60.0, 61.0, INF],
        "rank": [None, NAN, -0.5, 5.0, 5.5],
        "segment_prix": [None, "Budget", "inconnu"],
        "score_popularite": [None, NAN, 1.1, 0.8000005, 0.80001],
        "est_premium": [None, 1, 2],
    }
    rows = []
    for fact_id in range(size):
        load_id = rng.choice([0, rng.randrange(90), rng.randrange(90)])
        overrides = {
            name: rng.choice(values)
            for name, values in edge_cases.items()
            if rng.random() < 0.1
        }
        loaded_at = START + timedelta(hours=load_id)
        rows.append(
            make_fact(
                fact_id=fact_id, load_id=load_id, loaded_at=loaded_at, **overrides
            )
        )
    return rows


def write_edge_case_dataset(output_dir: Path, seed: int = 7) -> str:
    """Write a small dataset with frequent edge-case values and heavily skewed keys."""
    rng = random.Random(seed)
    rules = [
        {"kind": "not_null", "target_column": "price", "max_errors": 100},
        {"kind": "not_null", "target_column": "Price"},
        {"kind": "range", "target_column": "rank", "min_value": 0.0},
        {"kind": "range", "target_column": "est_premium"},
        {"kind": "range", "target_column": "loaded_at", "max_value": 1.0},
        {"kind": "accepted_values", "target_column": "brand", "accepted": ["B", None]},
        {"kind": "accepted_values", "target_column": "brand", "accepted": []},
        {"kind": "accepted_values", "target_column": "price", "accepted": ["10"]},
        {"kind": None, "target_column": "name"},
    ]
    brands = [(9, "B"), (4, "Twice"), (30, "Twice"), (2, "brand 3"), (7, "")]
    return write_dataset(
        output_dir,
        {
            "raw_products": random_export(rng, 500),
            "prior_products": random_export(rng, 300),
            "product_updates": random_feed(rng, 400),
            "catalog_files": random_files(rng, 14),
            "stored_facts": _random_facts(rng, 400),
            "next_products": random_export(rng, 300),
            "stored_brands": [
                {"marque_id": key, "marque": brand} for key, brand in brands
            ],
            "quality_rules": [
                {"rule_id": 20 - 2 * n, "test": "rule", **rule}
                for n, rule in enumerate(rules)
            ],
        },
    )
