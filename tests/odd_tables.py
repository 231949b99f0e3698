"""Small edge-case tables that satisfy only their key and required-column constraints.

All values are synthetic test data.
"""

import random
from datetime import date, datetime, timedelta, timezone

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from tendertill.schemas import TILL_FIELDS
from tendertill.sources.tables import table_path
from tests.support import HEADER, make_table

_DAYS = [
    date(2023, 12, 31),
    date(2024, 1, 1),
    date(2024, 3, 10),
    date(2024, 10, 31),
    date(2025, 1, 1),
]
_DATE_BOUNDS = [
    date(1, 1, 1),
    *_DAYS,
    *(day + timedelta(1) for day in _DAYS),
    *[date(9999, 12, 31)] * 4,
]
_TIMESTAMPS = [
    None,
    *(
        datetime(y, m, 1, tzinfo=timezone.utc)
        for y, m in ((1800, 1), (2024, 7), (2024, 12))
    ),
]
_STORES = ["S01", "S05", "s05", "S05 ", ""]
_PRODUCT_CODES = ["P1", "P2", "P3", "p1", "", "DISC", "é"]
_LINE_TYPES = [
    *["SALE"] * 5,
    "RETURN",
    "DISCOUNT",
    "VOID",
    "TAX",
    "TENDER",
    "sale",
    "",
    None,
]
_NUMERIC_STRINGS = [
    None,
    "",
    "1",
    "1",
    "2",
    " 3.0",
    "-1.0005",
    "2e1",
    "n/a",
    "999999999.999",
    "1e30",
]
_RAW_FIELDS = {
    "bill_no": [None, "", "B1", "B1 ", "B2"],
    "line_no": _NUMERIC_STRINGS,
    "product_code": [None, " P1", "P2\t", " "],
    "qty": _NUMERIC_STRINGS,
    "unit_price": _NUMERIC_STRINGS,
    "line_type": [None, "sale ", "SALE", "Void", "TAX"],
    "ts": [None, "-9223372036", "0.5", "03-02-2024 10:00:00", "2024-02-30T10:00:00"],
}


def write_edge_case_tables(spark: SparkSession, folder: str, seed: int) -> None:
    """Write all ten tables to ``folder`` as Parquet."""
    rng = random.Random(seed)
    for name, rows in (
        _make_sales_tables(rng) | _make_export_tables(rng) | _make_notice_tables(rng)
    ).items():
        pq.write_table(
            make_table(spark, name, *rows).toArrow(), table_path(folder, name)
        )


def _make_random_rows(
    rng: random.Random, keys: list[dict], **choices: list
) -> list[dict]:
    return [
        {column: rng.choice(values) for column, values in choices.items()} | key
        for key in keys
    ]


def _make_sales_tables(rng: random.Random) -> dict[str, list[dict]]:
    prices = ["0", "0.01", "9.99", "-5", "9999999999.99"]
    return {
        "lake_lines": _make_random_rows(
            rng,
            [{}] * 900,
            store_id=_STORES,
            business_date=_DAYS,
            bill_no=[None, "", *(f"B{n}" for n in range(12))],
            line_no=[None, 0, 1, 2],
            product_code=[None, "P9", *_PRODUCT_CODES],
            qty=[None, "0", "1", "-1", "0.005", "999999999.999"],
            unit_price=[None, *prices],
            line_type=_LINE_TYPES,
            ts=_TIMESTAMPS,
        ),
        "stores": _make_random_rows(
            rng,
            [{"store_id": store} for store in ("S99", *_STORES[1:])],
            region=["North", ""],
            floor_area_sqft=[-1, 0, 3, 3, 7],
            opened_on=_DATE_BOUNDS,
        ),
        "product_categories": _make_random_rows(
            rng,
            [{"category_id": key} for key in ("C1", "c1", "")],
            category_name=["Thé", ""],
        ),
        "products": _make_random_rows(
            rng,
            [{"product_sk": key} for key in (-(2**63), -1, *range(12), 2**63 - 1)],
            product_code=_PRODUCT_CODES,
            category_id=["C1", "c1", "", "C9"],
            valid_from=_DATE_BOUNDS[:-3],
            valid_to=_DATE_BOUNDS,
        ),
        "price_revisions": _make_random_rows(
            rng,
            [{"revision_id": key} for key in range(-5, 80)],
            product_sk=list(range(-1, 13)),
            mrp=prices,
            selling_price=prices,
            effective_from=_DATE_BOUNDS[:-3],
            effective_to=_DATE_BOUNDS,
        ),
        "finance_ledger": _make_random_rows(
            rng,
            [{}] * 80,
            month_name=[
                None,
                "",
                " ",
                "MARCH",
                "january",
                "October",
                "May ",
                'a,"b"\r\n',
                "#1",
            ],
            finance_revenue=[
                None,
                "",
                "1.005",
                "\t-2.",
                "+.5",
                "1e2",
                "1,0",
                "9" * 16,
                "9" * 17,
            ],
        ),
    }


def _make_export_tables(rng: random.Random) -> dict[str, list[dict]]:
    file_names = [
        f"{prefix}SALES_{store}_{day}{resend_suffix}.{extension}"
        for prefix in ("", "_old ")
        for store in ("S01", "S05", "S5")
        for day in ("20240310", "20241031", "20240230")
        for resend_suffix in ("", "__R2", "__R10")
        for extension in ("csv", "parquet")
    ]

    def make_csv_text() -> str:
        records = _make_random_rows(rng, [{}] * rng.randrange(6), **_RAW_FIELDS)
        lines = (
            ",".join(record[field] or "" for field in TILL_FIELDS) for record in records
        )
        return rng.choice(["\n", "\r\n"]).join(
            [rng.choice([HEADER] * 5 + [""]), *lines]
        )

    files = [
        {"file_name": name, "csv_text": make_csv_text()}
        for name in rng.sample(file_names, 60)
    ]
    rows = [
        {"file_name": name, "row_no": n}
        for name in rng.sample(file_names, 60)
        for n in (10, 0, 2)
    ]
    return {
        "till_files": _make_random_rows(rng, files, received_at=_TIMESTAMPS[1:]),
        "till_rows": _make_random_rows(
            rng, rows, received_at=_TIMESTAMPS[1:], **_RAW_FIELDS
        ),
    }


def _make_notice_tables(rng: random.Random) -> dict[str, list[dict]]:
    ids = [
        "",
        " ",
        "007",
        "7",
        "é",
        "😀",
        "\N{FULLWIDTH DIGIT ONE}",
        'a,"b"',
        "null",
        "x\ny",
    ]
    ids += [f"N{n}" for n in range(70)]
    words = [f"w{n}" for n in range(60)]
    bodies = [
        " ".join(words[start : start + n])
        for start in range(0, 40, 5)
        for n in (4, 5, 25)
    ]
    return {
        "notices": _make_random_rows(
            rng,
            [{"notice_id": notice_id} for notice_id in ids],
            portal_id=[None, "", "P1", "p1"],
            published_at=_TIMESTAMPS,
            title=[None, "", "CORRIGENDUM", "Rs. 5"],
            body=[None, "", *bodies, *[bodies[2]] * 25],
            estimated_value=[None, "0", "-1", "9999999999999999.99"],
            closing_date=[None, *_DATE_BOUNDS],
        ),
        "labelled_pairs": _make_random_rows(
            rng,
            [{}] * 150,
            notice_id_a=[None, "unknown", *ids[:40]],
            notice_id_b=[None, "unknown", *ids[:40]],
            label=[None, "", "same", "SAME", "same ", "different", "Different"],
            adjudicated_on=[None, date(2024, 10, 31), date(2024, 11, 1)],
        ),
    }
