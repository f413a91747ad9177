"""Tests for partner delivery validation. The malformed files used here are synthetic."""

import csv
import io
import json
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from funnelyard import schemas
from funnelyard.functions.dates import parse_timestamp
from funnelyard.jobs import queries
from funnelyard.sources.screening import ValidatedFiles
from funnelyard.workspace import make_unique_name
from tests.support import at, day, sort_rows, collect_sorted_rows
from tests.workbooks import build_workbook

CUSTOMERS_HEADER = ",".join(schemas.CUSTOMERS.names)
TRANSACTIONS_HEADER = ",".join(schemas.TRANSACTIONS.names)
CAMPAIGN_COLUMNS = schemas.CAMPAIGNS.names


def file(path, dataset, content, delivery_id=1, date_format=None):
    content = content.encode() if isinstance(content, str) else content
    return path, dataset, delivery_id, date_format, at("2026-01-01"), content


def delivery(delivery_id, customers_csv):
    workbook = build_workbook(
        [
            [*CAMPAIGN_COLUMNS, "owner"],
            [
                f"K{delivery_id}",
                "Spring",
                "SMS",
                "2/3/2026",
                None,
                4,
                None,
                None,
                None,
                "Kim",
            ],
        ]
    )
    contents = {
        "customers": customers_csv,
        "campaigns": workbook,
        "campaign_events": json.dumps(
            {"customer_id": "U1", "campaign_id": f"K{delivery_id}", "app": 7}
        ),
        "transactions": f"{TRANSACTIONS_HEADER}\nT{delivery_id},U1,K{delivery_id},,,,,{10 * delivery_id}",
    }
    return [
        file(f"{delivery_id}/{name}", name, content, delivery_id, "d/M/yyyy")
        for name, content in contents.items()
    ]


def test_parse_timestamp_uses_date_format_with_optional_time(table):
    cases = [
        ("2026-3-2", None, at("2026-03-02")),
        ("2026-03-02T09:05", "dd-MM-yy", at("2026-03-02 09:05")),
        ("2/03/2026 23:59:59", "d/M/yyyy", at("2026-03-02 23:59:59")),
        ("2/03/2026", "M/d/yyyy", at("2026-02-03")),
        ("5.10.2025 02:30", "d.M.yyyy", at("2025-10-05 02:30")),
        ("20261102", "yyyyMMdd", at("2026-11-02")),
        ("2026112", "yyyyMMdd", None),
        ("30/2/2026", "d/M/yyyy", None),
        ("2026-3-2", "d/M/yyyy", None),
        *(
            (f"2026-3-2{time}", None, None)
            for time in (" 24:00", " 9:05", " 09:05:60", " 09:05:00Z", " ", "\n")
        ),
    ]
    df = table([row[:2] for row in cases], "text string, format string")
    assert collect_sorted_rows(
        df.withColumn("read", parse_timestamp("text", "format"))
    ) == sort_rows(cases)


def test_file_validation_reports_first_matching_verdict(table):
    cases = [
        ("notes", b"\xff", "unknown_dataset", None),
        ("customers", b"id\n\xff", "unreadable", None),
        *(
            ("customers", text, "bad_header", None)
            for text in (
                "",
                CUSTOMERS_HEADER.replace(",", ";"),
                f'{CUSTOMERS_HEADER},a,a\n"',
            )
        ),
        *(
            ("customers", CUSTOMERS_HEADER + suffix, "bad_record", None)
            for suffix in (',a"b', "\nU,", "\n,,,", '\n,"a,')
        ),
        ("customers", f"{CUSTOMERS_HEADER}\n,,yes", "bad_record", None),
        ("customers", CUSTOMERS_HEADER, "ok", 0),
        (
            "customers",
            f'\ufeffnote,{CUSTOMERS_HEADER}\r\n\n"a\r\nb",U1,,TRUE\n,,,\r\n,,,',
            "ok",
            3,
        ),
        ("transactions", f"{TRANSACTIONS_HEADER}\n,,,someday,,,,", "ok", 1),
        ("transactions", f"{TRANSACTIONS_HEADER}\n,,,,NaN,,,", "bad_record", None),
        ("campaign_events", "", "ok", 0),
        ("campaign_events", '{}\r\n \n{"x":1,"x":2}', "ok", 2),
        ("campaign_events", b"{}\n\xc3", "unreadable", None),
        *(
            ("campaign_events", text, "bad_record", None)
            for text in ('{}\n{"sent":', '{"sent":"true"}', "[{}]")
        ),
        ("campaigns", build_workbook([CAMPAIGN_COLUMNS]), "ok", 0),
        (
            "campaigns",
            build_workbook([["note", *CAMPAIGN_COLUMNS], ["a"], [], [None, "K"]]),
            "ok",
            2,
        ),
        ("campaigns", build_workbook([CAMPAIGN_COLUMNS])[:300], "unreadable", None),
        *(
            ("campaigns", build_workbook(rows), "bad_header", None)
            for rows in (
                [],
                [[], CAMPAIGN_COLUMNS],
                [CAMPAIGN_COLUMNS[1:]],
                [CAMPAIGN_COLUMNS * 2],
            )
        ),
        (
            "campaigns",
            build_workbook([CAMPAIGN_COLUMNS, ["K", *[None] * 4, "400"]]),
            "bad_record",
            None,
        ),
    ]
    files = table(
        [file(f"{index:02d}", *case[:2]) for index, case in enumerate(cases)],
        schemas.PARTNER_FILES,
    )
    verdicts = collect_sorted_rows(
        ValidatedFiles(files).verdicts, "file_path", "verdict", "record_count"
    )
    assert [row[1:] for row in verdicts] == [case[2:] for case in cases]


def test_quarantines_entire_invalid_delivery_and_publishes_valid_deliveries(
    spark, dataset, tmp_path
):
    invalid_delivery = delivery(3, "customer_id\nU3")
    files = (
        delivery(1, f"code,{CUSTOMERS_HEADER}\n007,U1,New,True")
        + delivery(2, CUSTOMERS_HEADER)
        + invalid_delivery
    )
    output_dir = tmp_path / "out"
    database = make_unique_name("test")
    verdicts = queries.prepare_partner_deliveries(
        spark, dataset(partner_files=files).folder, str(output_dir), database
    )
    assert Counter(collect_sorted_rows(verdicts, "delivery_id", "accepted")) == {
        (1, True): 4,
        (2, True): 4,
        (3, False): 4,
    }
    assert collect_sorted_rows(
        spark.read.parquet(f"{output_dir}/rejected_files"), *schemas.PARTNER_FILES.names
    ) == sort_rows(invalid_delivery)
    assert collect_sorted_rows(spark.table(f"{database}.customers")) == [
        ("1/customers", "U1", "New", True, ["code"], ["007"])
    ]
    assert (
        collect_sorted_rows(spark.table(f"{database}.campaign_events"), "extra_values")
        == [(["7"],)] * 2
    )
    campaign_rows = collect_sorted_rows(
        spark.table(f"{database}.campaigns"), "start_date", "extra_values"
    )
    assert campaign_rows == [(day("2026-03-02"), ["Kim"])] * 2
    report = (output_dir / "curated/campaign_performance.csv").read_text()
    assert [row["roas"] for row in csv.DictReader(io.StringIO(report))] == [
        "5.0",
        "2.5",
    ]
    assert pq.ParquetFile(output_dir / "curated/campaign_performance.parquet").read()[
        "roas"
    ].to_pylist() == [5, 2.5]

    orphaned_events_dir = dataset(partner_files=delivery(4, CUSTOMERS_HEADER)).folder
    assert (
        collect_sorted_rows(
            queries.prepare_partner_deliveries(
                spark, orphaned_events_dir, str(output_dir), database
            ),
            "accepted",
        )
        == [(True,)] * 4
    )
    failed_checks = spark.read.csv(f"{output_dir}/key_checks", header=True).filter(
        col("passed") == "false"
    )
    assert collect_sorted_rows(failed_checks, "check_name") == [
        ("event_customer_known",)
    ]
    assert (output_dir / "curated/campaign_performance.csv").read_text() == report


def test_loaded_transactions_match_stdlib_csv_parser(spark, medium_dir, tmp_path):
    loaded = queries.load_evolving_transactions(spark, medium_dir, str(tmp_path))
    skipped = dict(
        collect_sorted_rows(spark.read.csv(f"{tmp_path}/skipped_files", header=True))
    )
    assert skipped and "ok" not in skipped.values()
    expected = []
    files = pq.read_table(
        f"{medium_dir}/partner_files.parquet",
        columns=["file_path", "dataset", "file_bytes"],
    )
    for path, dataset, content in zip(*files.to_pydict().values()):
        if dataset == "transactions" and path not in skipped:
            for row in csv.DictReader(
                io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
            ):
                extra_columns = sorted(row.keys() - set(schemas.TRANSACTIONS.names))
                net_amount = float(row["net_amount"]) if row["net_amount"] else None
                expected.append(
                    (
                        path,
                        row["transaction_id"] or None,
                        net_amount,
                        extra_columns,
                        [row[name] for name in extra_columns],
                    )
                )
    columns = "file_path", "transaction_id", "net_amount", "extra_names", "extra_values"
    assert collect_sorted_rows(loaded, *columns) == sort_rows(expected)
    assert loaded.filter(col("transaction_date").isNotNull()).count() == pytest.approx(
        len(expected), rel=0.15
    )
