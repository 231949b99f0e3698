"""Test CSV dialects, file statuses and resends. The malformed exports are synthetic."""

import csv
import io
import random
from datetime import date

import pytest

from tendertill.operators.sales import exports
from tendertill.schemas import TILL_FIELDS
from tests.support import HEADER, assert_rows, make_export_csv, make_table


def make_csv_files(spark, texts):
    rows = ({"file_name": name, "csv_text": text} for name, text in texts.items())
    return make_table(spark, "till_files", *rows)


def load_archive_exports(spark, texts, *parquet_rows):
    return exports.from_archive(
        make_csv_files(spark, texts), make_table(spark, "till_rows", *parquet_rows)
    )


def test_records_round_trip_across_csv_dialects(spark):
    rng = random.Random(1)
    aliases = {field: alias for alias, field in exports.FIELD_ALIASES.items()}
    texts, expected = {}, []
    for name in map(str, range(60)):
        columns = rng.sample([*TILL_FIELDS, "remark"], 8)
        buffer = io.StringIO(newline="")
        buffer.write(rng.choice(["", "\N{BYTE ORDER MARK}"]) + rng.choice(["", "\r\n"]))
        writer = csv.writer(
            buffer,
            delimiter=rng.choice(",;"),
            lineterminator=rng.choice(["\n", "\r\n", "\n\n"]),
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow(
            rng.choice([column, aliases.get(column, column)]) for column in columns
        )
        for row_no in range(1, rng.randrange(1, 8)):
            record = {
                c: "".join(rng.choices('a1 ,;"\\é', k=rng.randrange(4)))
                for c in columns
            }
            writer.writerow(record.values())
            expected.append(
                (name, row_no, *(record[field] or None for field in TILL_FIELDS))
            )
        texts[name] = buffer.getvalue()
    assert_rows(exports.parse_csv_records(make_csv_files(spark, texts)), expected)


@pytest.mark.parametrize("scan_partitions", [1, 40])
def test_large_file_is_parsed_in_parallel_with_sequential_row_numbers(
    spark, scan_partitions
):
    text = make_export_csv(*(("B", n, 1) for n in range(1, 8001)))
    records = exports.parse_csv_records(
        make_csv_files(spark, {"f": text}).repartition(scan_partitions)
    )
    assert_rows(
        records.select("row_no", "line_no"), [(n, str(n)) for n in range(1, 8001)]
    )
    assert records.selectExpr("spark_partition_id()").distinct().count() > 1


def test_truncated_and_overlong_records_retain_available_fields(spark):
    text = f'{HEADER},quantity\nB,1,P,2,3,SALE,0,99,surplus\nB,2\nB,3,"P, torn'
    assert_rows(
        exports.parse_csv_records(make_csv_files(spark, {"f": text})).select(
            "line_no", "product_code", "qty"
        ),
        [("1", "P", "2"), ("2", None, None), ("3", "P, torn", None)],
    )


def test_file_status_uses_first_matching_rule(spark):
    texts = {
        "copy of SALES_S01_20240229.csv": HEADER,
        "SALES_S01_20240229.CSV": HEADER,
        "sales_s01_20240229.csv": "",
        "SALES_S01_20230229.csv": "",
        "SALES_S01_00000101.csv": HEADER,
        "SALES_S02_20240229.csv": "",
        "SALES_S03_20240229.csv": HEADER.replace("qty", " qty"),
    }
    leap_day = date(2024, 2, 29)
    files = load_archive_exports(
        spark, texts, {"file_name": "SALES_S04_20240229.csv", "row_no": 1}
    ).files
    assert_rows(
        files.drop("file_name"),
        [
            ("csv", "S01", leap_day, "OK"),
            ("csv", "S01", leap_day, "IGNORED"),
            ("csv", None, None, "BAD_NAME"),
            ("csv", "S01", None, "BAD_DATE"),
            ("csv", "S01", None, "BAD_DATE"),
            ("csv", "S02", leap_day, "MISSING_COLUMN"),
            ("csv", "S03", leap_day, "MISSING_COLUMN"),
            ("parquet", "S04", leap_day, "IGNORED"),
        ],
    )


def test_resend_inserts_new_lines_without_updating_existing_ones(spark):
    texts = {
        "SALES_S01_20240101__R2.csv": f"{HEADER}\nB,1,P,1,2,SALE,\nB,2,P,1,2,SALE,",
        "SALES_S01_20240101__R10.csv": f"{HEADER}\nB,02,P,1,10,SALE,",
        "SALES_S01_20240101.csv": f"{HEADER}\nB,1.0,P,1,1,SALE,\nB,x,P,1,7,SALE,\nB,,P,,8,SALE,",
    }
    records = load_archive_exports(spark, texts).records
    assert_rows(
        exports.deduplicate_records(records).select("line_no", "unit_price", "copies"),
        [(1, 1, 2), (2, 10, 2), (None, 7, 2)],
    )
    assert_rows(
        exports.find_resend_conflicts(records).select(
            "line_no", "changed_fields", "revenue_delta"
        ),
        [(1, "unit_price", 1), (2, "unit_price", -8), (None, "qty,unit_price", -7)],
    )


def test_audit_lists_header_only_files_and_always_includes_total(spark):
    name = "SALES_S01_20240101.csv"
    assert_rows(
        exports.audit_files(load_archive_exports(spark, {})), [(None, 0, 0, 0, 0, 0)]
    )
    assert_rows(
        exports.audit_files(load_archive_exports(spark, {name: HEADER})),
        [(name, 1, 0, 0, 0, 0), (None, 1, 0, 0, 0, 0)],
    )
