"""Small catalogue tables that cover the edge cases their schemas allow.

All data here, including the malformed CSV files, is synthetic.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from catalogflow.schemas import LANDING_FILES, RAW_CATALOG, SNAPSHOT_FEED

START_TIME = datetime(2024, 3, 1, tzinfo=timezone.utc)

TEXT_COLUMNS = (
    "rating",
    "number_of_reviews",
    "love",
    "price",
    "value_price",
    "online_only",
    "exclusive",
)
SCHEMAS = {
    "catalog_raw": to_arrow_schema(RAW_CATALOG),
    "catalog_snapshots": to_arrow_schema(SNAPSHOT_FEED),
    "catalog_untyped": pa.schema(
        field.with_type(pa.string()) if field.name in TEXT_COLUMNS else field
        for field in to_arrow_schema(RAW_CATALOG)
    ),
    "catalog_outlet": pa.schema(
        {
            "id": pa.int64(),
            **dict.fromkeys(["brand", "category", "name", "size"], pa.string()),
            **dict.fromkeys(["currentPrice", "value_price", "rating"], pa.float64()),
            **dict.fromkeys(["number_of_reviews", "liked"], pa.int64()),
            "URL": pa.string(),
            "online_only": pa.bool_(),
            "limited_edition": pa.int64(),
            "market": pa.string(),
        }
    ),
    "landing_files": to_arrow_schema(LANDING_FILES),
}

SIZES = [
    *(
        None,
        "",
        ".",
        "1.",
        "no size",
        "Dozen",
        "1.7 oz/ 50 mL",
        "5 x 0.16oz/5mL",
        "0.5 fl. oz.",
        "1,000 mL",
    ),
    *(
        "12 g",
        "30ML",
        "1,00 ml 7 ml",
        ".5 G",
        " 2X 0 ml",
        "12345 x 3 g",
        "3 grams",
        "1.2.3 oz",
        "0 x 5 ml",
    ),
    *("2 floz", "5ml10g", "1. oz", "1234,567 ml"),
]
PRICES = [
    None,
    math.nan,
    math.inf,
    -1.0,
    0.0,
    1.005,
    2.675,
    9.0,
    9.0,
    10.0,
    10.0,
    11.0,
    12.5,
    12.5,
    2400.0,
]
PAGE_URLS = [
    f"https://shop.example/p/{page}{suffix}"
    for page in range(400)
    for suffix in ("", "?a#b", "#c")
]
VALUES_BY_COLUMN = {
    "brand": [
        None,
        "",
        "  ",
        "Lumé",
        " LUMÉ ",
        "Lumé\t",
        "\u00a0Lumé",
        "Orvane",
        "Orvan e",
        "Orvaine",
        "Z🌸",
        "Zｚ",
    ],
    "category": [None, "", "Soap", "SOAP ", "Soap", "Crème", "Masks", "Masks", "Oils"],
    "name": [None, "", " Dew ", "Dew", "dew", "Öl", "Mist 🌸", "Mist ｚ"],
    "size": SIZES,
    "rating": [None, math.nan, 0.0, 2.5, 4.0, 4.0, 4.5, 4.5, 5.0, 5.0],
    "number_of_reviews": [None, 0, 1, 19, 20, 20, 201, -3],
    "love": [None, 0, 8, 16, 200, 200, 2**40],
    "price": PRICES,
    "value_price": PRICES,
    "URL": [None, "", "?x", *PAGE_URLS],
    "MarketingFlags": [None, True, False],
    "MarketingFlags_content": [
        None,
        "",
        ";; ",
        "New; WEB only ;new",
        "web only",
        "\tNew",
    ],
    "options": [None, "", " | ", "Rose|rose| Rose |Tan", "Tan | Deep  Red|"],
    "details": [
        None,
        "",
        'Say "dew",\nthen rinse.',
        "long " * 40 + "a",
        "long " * 40 + "b",
    ],
    "how_to_use": [None, "Pat on."],
    "online_only": [None, 0, 1, 2],
    "exclusive": [None, 0, 1],
    "limited_edition": [None, 0, 1],
    "limited_time_offer": [0],
}
INGREDIENTS = [
    *("Water", " WATER.", "Aloe\n", "Shea Butter", "vit. e", "", " . "),
    *("Öl", "Wax", "Clay", "Gum", "Salt", "Mica"),
]
EDGE_CASE_CELLS = [
    *(
        " 24.0 ",
        "+9.0",
        "1.20e+03",
        "NaN",
        "nan",
        "inf",
        "-Infinity",
        "$18.0",
        "24,5",
        "3.1K",
        "",
        " ",
        "\t4\n",
    ),
    *(".5", "5.", "7", "-2", "yes", "False", " Y", "t", "1.0", "maybe", " 1"),
]
SNAPSHOT_NAMES = [
    "",
    "007",
    "2024-03-01",
    "Site_b",
    "site/a=1",
    "site_10",
    "site_9",
    "site_é*",
]


def make_product(**overrides):
    """Build a valid raw catalogue row, then apply the given overrides."""
    defaults = dict(
        id=1,
        brand="Lumé",
        category="Soap",
        name="Dew",
        size="50 mL",
        rating=4.0,
        price=8.0,
    )
    numeric_defaults = dict(
        number_of_reviews=10, love=40, value_price=10.0, online_only=0, exclusive=0
    )
    return {
        **dict.fromkeys(RAW_CATALOG.names),
        **defaults,
        **numeric_defaults,
        **overrides,
    }


def make_capture(hours, **overrides):
    """Build a valid snapshot feed row captured `hours` after START_TIME, then apply the given overrides."""
    captured_at = START_TIME + timedelta(hours=hours)
    metadata = dict(
        snapshot=f"site_{captured_at:%Y-%m-%d}",
        captured_at=captured_at,
        landed_at=captured_at,
    )
    return make_product(**{**metadata, **overrides})


def write_rows(path, rows, table="catalog_raw"):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    with open(path, "wb") as file:
        pq.write_table(pa.Table.from_pylist(list(rows), SCHEMAS[table]), file)
    return str(path)


def write_tables(folder, **tables):
    for table, rows in tables.items():
        write_rows(Path(folder, f"{table}.parquet"), rows, table)
    return str(folder)


def write_empty_tables(folder):
    return write_tables(folder, **dict.fromkeys(SCHEMAS, ()))


def write_edge_case_tables(folder, seed=7):
    rng = random.Random(seed)
    return write_tables(
        folder,
        catalog_raw=_with_duplicates(
            rng,
            [_make_raw_row(rng) for _ in range(700)] + _make_singleton_and_tie_rows(),
        ),
        catalog_snapshots=make_edge_case_feed(rng),
        catalog_untyped=_with_duplicates(
            rng, [_make_untyped_row(rng) for _ in range(400)]
        ),
        catalog_outlet=[_make_outlet_row(rng) for _ in range(300)],
        landing_files=make_file_rows(make_edge_case_files(rng)),
    )


def make_file_rows(files):
    return [
        dict(file_path=path, modified_at=START_TIME, content=content)
        for path, content in files.items()
    ]


def make_edge_case_feed(rng):
    rows = []
    for _ in range(1200):
        captured_at = START_TIME + timedelta(
            days=rng.randrange(11), hours=rng.choice([0, 0, 0.25, 0.5, 13])
        )
        captured_at -= timedelta(microseconds=rng.choice([0, 0, 1]))
        delay = timedelta(
            seconds=rng.choice([-1.5, 0, 3600, 86400, 86400.000001, 400000])
        )
        timestamps = dict(
            captured_at=rng.choice([None, *[captured_at] * 9]),
            landed_at=captured_at + delay,
        )
        row = {
            **_make_raw_row(rng, ids=40),
            **timestamps,
            "snapshot": rng.choice(SNAPSHOT_NAMES),
        }
        rows.append(
            _with_absolute_prices(row)
            if SNAPSHOT_NAMES.index(row["snapshot"]) % 3 != 2
            else row
        )
    return _with_duplicates(
        rng, [*rows, make_capture(5, snapshot="site_5 without clean rows", rating=None)]
    )


def to_csv_bytes(rows, columns=RAW_CATALOG.names, encoding="utf-8", **dialect):
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore", **dialect)
    writer.writeheader()
    writer.writerows(rows)
    return buffer.getvalue().encode(encoding, "replace")


def make_edge_case_files(rng):
    def make_rows(count):
        return [_with_absolute_prices(_make_raw_row(rng)) for _ in range(count)]

    plain_csv = to_csv_bytes(make_rows(30), lineterminator="\n")
    return {
        "plain.csv": plain_csv,
        "plain again.csv": plain_csv,
        "long.csv": to_csv_bytes(make_rows(2300)),
        "latin.csv": to_csv_bytes(make_rows(9), encoding="latin-1"),
        "marked.csv": to_csv_bytes(
            make_rows(5), encoding="utf-8-sig", quoting=csv.QUOTE_ALL
        ),
        "reversed+50%=[é].csv": to_csv_bytes(make_rows(6), RAW_CATALOG.names[::-1]),
        "refused.csv": to_csv_bytes(
            [make_product(id=900), make_product(id=901, rating=7.0)]
        ),
        "zebra.csv": to_csv_bytes(make_rows(12)),
        "zebra-late.csv": to_csv_bytes(make_rows(3)),
        ".csv": b"id,brand\n1,nameless\n",
        "_a.csv": b"id\n1\n",
        ".b.csv": to_csv_bytes([make_product(id=2)]),
        "marked latin.csv": b'\xef\xbb\xbf"id,x",id,brand\n1,2,3,Lum\xe9\n4,5,6,\n',
        "twice.csv.csv": (
            b'id,note,id,,price\n1,"a,""b""",2,x, 1e2 \n+3,NA,,"",1.\n4.0,"N/A"\n99999999999999999999, NA\n'
        ),
        "gaps.csv": b'\n\r\nid,MarketingFlags,love\n\n1,TRUE,"7\n"\r\n\r\n \n""\n2, false,-0',
        "stray.csv": b'id,name,size\n1,5" brush,"a"b"c\n2,"x\r\n\r\ny",z\r3,"""",\n',
        "header.csv": to_csv_bytes([]),
        "empty.csv": b"",
        "blank.csv": b"\xef\xbb\xbf\n\r\n",
        "cut header.csv": b'id,"bra\nnd',
        "zz cut.csv": b'id,name\n1\n2,b\n3,"cut, ""off""\n4,c,d,e\n',
        "zz long.csv": b"brand,id,love\nb,2,xx\nc,3\nd,4,5,EXTRA\nw,9,1,\n",
        "notes.txt": b"\xff not a table",
        "upper.CSV": plain_csv,
        "partial.csv.tmp": plain_csv,
        "old/day=1/nested.csv": plain_csv,
    }


def _make_raw_row(rng, ids=250):
    """Build a random raw row with a skewed id: one hot key gets about a third of the rows."""
    row = {name: rng.choice(values) for name, values in VALUES_BY_COLUMN.items()}
    row["id"] = rng.choice(
        [None, *[7] * 4, *[rng.randrange(-5, ids)] * 6, 2**53 + rng.randrange(3)]
    )
    row["ingredients"] = rng.choice(
        [None, *[",".join(rng.choices(INGREDIENTS, k=rng.randrange(12)))] * 9]
    )
    return row


def _make_singleton_and_tie_rows():
    """Build a single-product category and two rows that share an id and differ only in trailing columns."""
    tied_rows = [
        make_product(id=800, details="b", exclusive=0),
        make_product(id=800, details="a", exclusive=1),
    ]
    return [make_product(id=801, category="Combs", brand="Solo"), *tied_rows]


def _make_untyped_row(rng):
    row = _make_raw_row(rng)
    for name in TEXT_COLUMNS:
        row[name] = (
            rng.choice(EDGE_CASE_CELLS)
            if rng.random() < 0.3
            else None if row[name] is None else str(row[name])
        )
    return row


def _make_outlet_row(rng):
    row = _make_raw_row(rng)
    outlet_fields = dict(
        currentPrice=row["price"],
        liked=row["love"],
        online_only=row["MarketingFlags"],
        market="north",
    )
    return {**row, **outlet_fields}


def _with_absolute_prices(row):
    return {
        **row,
        **{
            name: abs(row[name])
            for name in ("price", "value_price")
            if row[name] is not None
        },
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5)
    rng.shuffle(rows)
    return rows
