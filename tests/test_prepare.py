"""Tests for the preparation job, run through the CLI and the Python API."""

import csv
import json
import os

import pytest
from pyspark.sql import DataFrameWriter

from funnelyard import schemas
from funnelyard.cli import main
from funnelyard.errors import FunnelyardError
from funnelyard.jobs import queries
from funnelyard.jobs.prepare import Preparation, prepare_folder
from funnelyard.plans.performance.campaigns import (
    campaign_performance,
    format_performance_report,
)
from funnelyard.plans.quality.checks import build_validation_report
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.landing import DATASETS, LandingFolder
from funnelyard.workspace import make_unique_name
from tests.support import day, get_file_mtimes, collect_sorted_rows
from tests.workbooks import build_workbook

CUSTOMER = ("U1", "New", True)
CAMPAIGN = ("K1", "Spring", "Email", "2026-3-1", "tbd", 30.0, "New", 0.1, 2.0)
EVENT = ("U1", "K1", False, False, True, None)
TRANSACTION = ("T1", "nobody", "unplanned", "tbd", None, None, None, -1.0)
CLEAN_TABLES = {
    "customers": [CUSTOMER],
    "campaigns": [CAMPAIGN],
    "campaign_events": [EVENT],
    "campaign_transactions": [TRANSACTION],
}


@pytest.fixture
def raw(tmp_path):
    raw_dir = tmp_path / "raw"
    raw_dir.mkdir()
    campaigns = [
        CAMPAIGN,
        (
            "K2",
            'Say "hi",\nthen',
            "SMS",
            day("2026-04-01"),
            day("2026-04-09"),
            0,
            "New",
            0.1,
            2.0,
        ),
    ]
    transactions = [
        "T1,U1,K1,2026-3-22,10,0,Completed,10",
        "T2,U1,K2,,20,0,Completed,20",
        "T3,U2,K9,,5,0,Completed,5",
    ]
    (raw_dir / "customers.csv").write_text(
        "customer_id,customer_segment,loyalty_member\nU1,New,True\nU2,New,False\n"
    )
    (raw_dir / "campaigns.xlsx").write_bytes(
        build_workbook([schemas.CAMPAIGNS.names, *campaigns])
    )
    (raw_dir / "campaign_events.json").write_text(
        json.dumps(dict(zip(schemas.EVENTS.names, EVENT, strict=True)))
    )
    (raw_dir / "transactions.csv").write_text(
        "\n".join([",".join(schemas.TRANSACTIONS.names), *transactions])
    )
    return raw_dir


@pytest.fixture
def database():
    return make_unique_name("test")


def test_prepare_publishes_tables_view_and_sorted_report(
    spark, raw, tmp_path, database, capsys
):
    out_dir = tmp_path / "the team's output"
    args = [
        "prepare",
        "--raw",
        os.path.relpath(raw),
        "--out",
        os.path.relpath(out_dir),
        "--database",
        database,
    ]
    assert main(args) == 0
    assert {
        table.name for table in (out_dir / "tables" / "a").iterdir() if table.is_dir()
    } == set(DATASETS)
    assert [
        (out_dir / marker).read_text()
        for marker in ("tables/_CURRENT", "curated/_STATUS")
    ] == ["a", "complete"]

    report_rows = []
    for part_file in sorted(
        (out_dir / "curated/campaign_performance.csv").glob("part-*")
    ):
        with part_file.open(newline="") as csv_file:
            report_rows += [
                (row["campaign_name"], row["roas"]) for row in csv.DictReader(csv_file)
            ]
    assert report_rows == [('Say "hi",\nthen', ""), ("Spring", "0.3333")]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/curated/campaign_performance.parquet"), "roas"
    ) == [(None,), (0.3333,)]
    assert collect_sorted_rows(
        spark.sql(f"SELECT roas FROM {database}.campaign_performance")
    ) == [(None,), (1 / 3,)]

    published_mtimes = get_file_mtimes(out_dir)
    (raw / "customers.csv").write_text(
        "customer_id,customer_segment,loyalty_member\nU2,New,True\nU2,New,True\n"
    )
    assert main(args) == 1
    assert (
        "customer_id_unique (1 rows), event_customer_known (1 rows)"
        in capsys.readouterr().err
    )
    assert get_file_mtimes(out_dir) == published_mtimes

    spark.catalog.dropTempView("campaign_performance")
    new_database_args = [
        "sql",
        "--out",
        str(out_dir),
        "--database",
        make_unique_name("test"),
    ]
    assert (
        main([*new_database_args, "SELECT sum(net_revenue) FROM campaign_performance"])
        == 0
    )
    spark.catalog.setCurrentDatabase("default")
    assert "30.0" in capsys.readouterr().out


def test_prepare_reads_csv_campaigns_and_quarantines_invalid_keys(
    spark, tmp_path, database, capsys
):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"
    (raw_dir / "campaigns").mkdir(parents=True)

    def write_raw_csv(name, schema, *records):
        (raw_dir / name).write_text("\n".join([",".join(schema.names), *records]))

    write_raw_csv(
        "campaigns/spring.csv",
        schemas.CAMPAIGNS,
        'K1,"Spring,\nagain",Email,2026-3-1,tbd,30,New,0.1,2',
    )
    write_raw_csv(
        "customers.csv", schemas.CUSTOMERS, "U1,New,True", "U2,New,True", "U2,New,False"
    )
    write_raw_csv(
        "transactions.csv", schemas.TRANSACTIONS, ",U1,K1,,ten,0,Completed,10"
    )
    (raw_dir / "campaign_events.json").write_text(
        json.dumps(dict(zip(schemas.EVENTS.names, EVENT, strict=True)))
    )
    args = [
        "prepare",
        "--quarantine",
        "--raw",
        str(raw_dir),
        "--out",
        str(out_dir),
        "--database",
        database,
    ]
    assert main(args) == 1
    assert (
        "funnelyard: value of the wrong type in transactions.csv"
        in capsys.readouterr().err
    )
    assert not out_dir.exists()

    write_raw_csv(
        "transactions.csv", schemas.TRANSACTIONS, *["T1,U1,K1,,15,0,Completed,15"] * 2
    )
    assert main(args) == 0
    report_df = spark.read.parquet(f"{out_dir}/curated/campaign_performance.parquet")
    assert collect_sorted_rows(report_df, "campaign_name", "start_date", "roas") == [
        ("Spring,\nagain", day("2026-03-01"), 0.5)
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(f"{out_dir}/quarantine"), "reason")
        == [("conflicting_key",)] * 2
    )


def test_prepare_supports_by_name_date_format_and_single_files_options(
    spark, raw, tmp_path, database
):
    out_dir = tmp_path / "out"
    args = [
        "prepare",
        "--raw",
        str(raw),
        "--out",
        str(out_dir),
        "--database",
        database,
        "--single-files",
    ]
    assert main(args) == 0
    (raw / "transactions").mkdir()
    header = ",".join(["till no.", *reversed(schemas.TRANSACTIONS.names)])
    (raw / "transactions/moved.csv").write_text(
        f"{header}\n007,50,Completed,0,50,2/3/2026 10:15,K1,U1,T4"
    )
    (raw / "transactions/noted.csv").write_text(f'{header},note\n,0,,,,,,,T5,"a\nb"')
    assert main([*args, "--by-name", "--date-format", "d/M/yyyy"]) == 0
    columns = "transaction_id", "transaction_date", "`till no.`", "note"
    stored_rows = collect_sorted_rows(spark.table(f"{database}.transactions"), *columns)
    assert stored_rows[2:] == [
        ("T3", None, None, None),
        ("T4", day("2026-03-02"), "007", None),
        ("T5", None, None, "a\nb"),
    ]
    with (out_dir / "curated/campaign_performance.csv").open(newline="") as csv_file:
        assert [row["net_revenue"] for row in csv.DictReader(csv_file)] == [
            "60.0",
            "20.0",
        ]
    assert (out_dir / "curated/campaign_performance.parquet").is_file()


def test_raw_files_are_staged_in_shared_storage_and_never_cached(
    spark, raw, tmp_path, database, monkeypatch
):
    monkeypatch.setattr(
        type(spark.range(0)), "persist", lambda *_: pytest.fail("a table was cached")
    )
    assert prepare_folder(spark, str(raw), str(tmp_path / "out"), database).count() == 2


def test_error_message_names_missing_dataset(spark, tmp_path, capsys):
    assert (
        main(["prepare", "--raw", str(tmp_path), "--out", str(tmp_path / "out")]) == 1
    )
    assert "no file or folder for customers" in capsys.readouterr().err


def test_malformed_non_key_value_fails_job_before_any_write(
    spark, raw, tmp_path, database
):
    (raw / "transactions.csv").write_text(
        ",".join(schemas.TRANSACTIONS.names) + "\nT1,U1,K1,,ten,0,Completed,10"
    )
    with pytest.raises(Exception, match="wrong type in transactions.csv"):
        prepare_folder(spark, str(raw), str(tmp_path / "out"), database)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("same_catalog", [True, False])
def test_reload_interrupted_between_writes_can_be_rerun(
    spark, raw, tmp_path, monkeypatch, same_catalog
):
    interrupted_job = Preparation(
        spark, str(tmp_path / "out"), make_unique_name("test")
    )
    original_write = DataFrameWriter.parquet

    def write_or_fail(writer, path, **options):
        if "/tables/" in path and "campaign" in path:
            raise InterruptedError
        original_write(writer, path, **options)

    def run_interrupted_load():
        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(DataFrameWriter, "parquet", write_or_fail)
            interrupted_job.load(LandingFolder(spark, str(raw)))

    run_interrupted_load()
    with pytest.raises(FunnelyardError, match="no complete set"):
        interrupted_job.reopen()

    interrupted_job.run(LandingFolder(spark, str(raw)))
    (raw / "customers.csv").write_text(
        "customer_id,customer_segment,loyalty_member\nU1,New,True\n"
    )
    run_interrupted_load()
    assert [
        interrupted_job.warehouse.table(name).count()
        for name in ("customers", "campaign_performance")
    ] == [2, 2]

    rerun_job = (
        interrupted_job
        if same_catalog
        else Preparation(spark, interrupted_job.out_dir, make_unique_name("test"))
    )
    rerun_job.load(LandingFolder(spark, str(raw)))
    rerun_job.reopen()
    assert collect_sorted_rows(rerun_job.control_totals()) == [
        ("campaign_events", 1, 0, None),
        ("campaigns", 2, 1, None),
        ("customers", 1, 0, None),
        ("transactions", 3, 2, 35.0),
    ]


@pytest.mark.parametrize(
    "name, extra_rows, failures",
    [
        ("customers", [(None, None, None)], {}),
        ("customers", [(None, None, None)] * 2, {"customer_id_unique": 1}),
        ("campaigns", [CAMPAIGN] * 2, {"campaign_id_unique": 2}),
        ("campaign_transactions", [TRANSACTION], {"transaction_id_unique": 1}),
        ("campaign_events", [EVENT], {"event_pair_unique": 1}),
        ("campaign_events", [("u1", *EVENT[1:])], {"event_customer_known": 1}),
        ("campaign_events", [("U1", None, *EVENT[2:])], {"event_campaign_known": 1}),
    ],
)
def test_each_violation_fails_only_its_own_check(dataset, name, extra_rows, failures):
    report_df = build_validation_report(
        dataset(
            **CLEAN_TABLES | {name: CLEAN_TABLES[name] + extra_rows}
        ).preparation_inputs()
    )
    assert {
        check: violations
        for check, violations, passed in collect_sorted_rows(report_df)
        if not passed
    } == failures


def test_validation_gate_publishes_valid_input_and_keeps_output_on_failure(
    spark, dataset, tmp_path, database
):
    job = Preparation(spark, str(tmp_path / "out"), database)
    assert (
        collect_sorted_rows(
            job.run_gated(dataset(**CLEAN_TABLES).preparation_inputs()), "published"
        )
        == [(True,)] * 6
    )
    published_mtimes = get_file_mtimes(tmp_path / "out")
    assert any("curated" in path.parts for path in published_mtimes)

    invalid_data = dataset(**CLEAN_TABLES | {"campaigns": []})
    assert (
        collect_sorted_rows(
            job.run_gated(invalid_data.preparation_inputs()), "published"
        )
        == [(False,)] * 6
    )
    assert get_file_mtimes(tmp_path / "out") == published_mtimes

    job.store(dataset(**CLEAN_TABLES | {"campaign_events": []}).preparation_inputs())
    assert collect_sorted_rows(
        spark.table(f"{database}.campaign_performance"), "customers_sent"
    ) == [(0,)]


def test_quarantine_accounts_for_every_row(spark, dataset, tmp_path, database):
    customers = [
        CUSTOMER,
        CUSTOMER,
        ("U2", "New", True),
        ("U2", "New", None),
        *[(None, "New", True)] * 3,
    ]
    events = [EVENT, EVENT, ("U2", *EVENT[1:]), ("U1", "K9", *EVENT[2:])]
    data = dataset(**CLEAN_TABLES | {"customers": customers, "campaign_events": events})
    Preparation(spark, str(tmp_path / "out"), database).run_with_quarantine(
        data.preparation_inputs()
    )

    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out/quarantine")
    )
    assert [
        (*row[:3], json.loads(row[3])["customer_id"]) for row in quarantined_rows
    ] == [
        ("campaign_events", "unknown_campaign", 1, "U1"),
        ("campaign_events", "unknown_customer", 1, "U2"),
        ("customers", "conflicting_key", 1, "U2"),
        ("customers", "conflicting_key", 1, "U2"),
        ("customers", "null_key", 3, None),
    ]
    assert collect_sorted_rows(
        spark.read.csv(f"{tmp_path}/out/row_accounting", header=True, inferSchema=True)
    ) == [
        ("campaign_events", 4, 1, 2, 1),
        ("campaigns", 1, 1, 0, 0),
        ("customers", 7, 1, 3, 3),
        ("transactions", 1, 1, 0, 0),
    ]
    assert collect_sorted_rows(spark.table(f"{database}.customers")) == [CUSTOMER]


@pytest.mark.parametrize(
    "prepare",
    [queries.prepare_campaign_performance, queries.prepare_from_landing_folder],
)
def test_prepared_report_matches_report_from_sample_source_tables(
    spark, medium_dir, prepare
):
    tables = Dataset(spark, medium_dir).archive.tables()
    expected_df = format_performance_report(
        campaign_performance(
            tables["campaigns"], tables["campaign_events"], tables["transactions"]
        )
    )
    assert collect_sorted_rows(prepare(spark, medium_dir)) == collect_sorted_rows(
        expected_df
    )


def test_reload_preserves_sample_row_counts(spark, medium_dir):
    row_counts = {
        name: df.count()
        for name, df in Dataset(spark, medium_dir).archive.tables().items()
    }
    assert (
        dict(
            collect_sorted_rows(
                queries.reload_source_tables(spark, medium_dir),
                "table_name",
                "row_count",
            )
        )
        == row_counts
    )
