"""Check that merge results do not depend on arrival order, batch boundaries, replays or interruptions."""

import random

import pytest
from pyspark.sql.functions import col, lit

from funnelyard import schemas
from funnelyard.cli import main
from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.jobs import queries
from funnelyard.jobs.merges import Contacts, CorrectedTransactions, CustomerMaster
from funnelyard.jobs.refresh import RevenueRefresh
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.merge_table import MergeTable
from tests.support import (
    assert_matches_sql,
    at,
    day,
    get_file_mtimes,
    collect_sorted_rows,
    read_source_rows,
)

MERGE_CASES = [
    (CustomerMaster, "customers", "customer_updates", queries.upsert_customers),
    (
        CorrectedTransactions,
        "campaign_transactions",
        "transaction_corrections",
        queries.merge_transaction_corrections,
    ),
    (Contacts, "campaign_events", "touch_log", queries.merge_touches_into_contacts),
]


@pytest.mark.parametrize("kind, source, log, query", MERGE_CASES)
def test_overlapping_out_of_order_merges_match_reference_sql(
    spark, dataset, awkward_dir, tmp_path, kind, source, log, query
):
    data = Dataset(spark, awkward_dir)
    changes = read_source_rows(awkward_dir, log)
    random.Random(0).shuffle(changes)
    one_third = len(changes) // 3
    for run_changes, num_batches in (
        (changes[one_third:], 2),
        (changes[:-one_third], 1),
    ):
        target_table = kind(spark, f"{tmp_path}/table")
        target_table.open(
            data.valid_customers if kind is CustomerMaster else data.table(source)
        )
        target_table.compact()
        target_table.merge(dataset(**{log: run_changes}).table(log), num_batches)
    assert_matches_sql(
        target_table.read().toArrow(), build_crosscheck_sql(query), awkward_dir
    )


def test_late_arriving_stale_upsert_does_not_restore_deleted_customer(
    spark, table, tmp_path
):
    customer_master = CustomerMaster(spark, str(tmp_path))
    customer_master.open(
        table([("U1", "New", False), ("U2", "New", None)], schemas.CUSTOMERS)
    )
    deletion = (2, "U1", "delete", None, None, at("2026-01-02"), at("2026-01-02"))
    late_upsert = (
        1,
        "U1",
        "upsert",
        "Active",
        True,
        at("2026-01-01"),
        at("2026-02-01"),
    )
    for update in (deletion, late_upsert):
        customer_master.merge(table([update], schemas.CUSTOMER_UPDATES))
        customer_master.compact()
        assert collect_sorted_rows(customer_master.read()) == [
            ("U2", "New", None, None)
        ]


def test_merge_command_skips_changes_received_before_since_date(
    spark, dataset, tmp_path
):
    arrival_times = {"early": at("2026-01-01 23:59:59"), "due": at("2026-01-02")}
    updates = [
        (n, key, "upsert", None, None, at("2025-01-01"), received_at)
        for n, (key, received_at) in enumerate(arrival_times.items())
    ]
    path_args = [
        "--data",
        dataset(customer_updates=updates).folder,
        "--out",
        str(tmp_path),
    ]
    assert (
        main(
            [
                "merge",
                "customers",
                *path_args,
                "--since",
                "2026-01-02",
                "--batches",
                "1",
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        CustomerMaster(spark, f"{tmp_path}/customers").read(), "customer_id"
    ) == [("due",)]


def test_initial_load_quarantines_null_and_conflicting_keys(spark, table, tmp_path):
    ids_and_dates = [
        ("T1", "2026-3-1"),
        ("T1", "2026-3-1"),
        ("T2", "2026-3-1"),
        ("T2", "2026-03-01"),
        (None, "tbd"),
    ]
    ledger = CorrectedTransactions(spark, str(tmp_path))
    ledger.open(
        table(
            [(key, "U1", "K1", date, *[None] * 4) for key, date in ids_and_dates],
            schemas.TRANSACTIONS,
        )
    )
    assert collect_sorted_rows(ledger.read(), "transaction_id") == [("T1",)]
    quarantined_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine"), "transaction_id", "reason"
    )
    assert quarantined_rows == [
        (None, "null_key"),
        ("T2", "conflicting_key"),
        ("T2", "conflicting_key"),
    ]


def test_incremental_refresh_with_interruption_matches_full_recomputation(
    spark, awkward_dir, tmp_path, monkeypatch
):
    data = Dataset(spark, awkward_dir)

    def run_refresh(cutoff):
        refresh_job = RevenueRefresh(spark, str(tmp_path))
        refresh_job.open(data.valid_transactions)
        refresh_job.refresh(
            data.corrections.filter(
                col("received_at") < lit(cutoff).cast("timestamp_ntz")
            )
        )
        return refresh_job.summaries()

    def interrupt(*args):
        raise InterruptedError

    run_refresh(cutoff="2025-10-06 12:00")
    closed_month_rows = collect_sorted_rows(run_refresh(cutoff="2025-12-01"))
    mtimes_before = get_file_mtimes(tmp_path / "summaries")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(MergeTable, "merge", interrupt)
        run_refresh(cutoff="2026-01-04")
    for _ in range(2):
        summaries_df = run_refresh(cutoff="2027-01-01")

    assert_matches_sql(
        summaries_df.toArrow(),
        build_crosscheck_sql(queries.refresh_revenue_incrementally),
        awkward_dir,
    )
    assert set(closed_month_rows) < set(collect_sorted_rows(summaries_df))
    assert mtimes_before.items() < get_file_mtimes(tmp_path / "summaries").items()


def test_corrections_with_placeholder_arrival_times_are_applied(spark, table, tmp_path):
    arrival_times = ["0001-01-01", "1970-01-01"]
    transaction_fields = ("U1", "K1", None, None, None, None, 5.0)
    corrections = [
        (
            n,
            f"T{n}",
            *transaction_fields,
            "upsert",
            None,
            at("2026-01-01"),
            at(received_at),
        )
        for n, received_at in enumerate(arrival_times)
    ]
    refresh_job = RevenueRefresh(spark, str(tmp_path))
    refresh_job.open(table([], schemas.TRANSACTIONS))
    for num_received in (1, 2):
        refresh_job.refresh(table(corrections[:num_received], schemas.CORRECTIONS))
    assert collect_sorted_rows(refresh_job.summaries()) == [
        (day(arrival_times[0]), "K1", 1, 1, 5),
        (day(arrival_times[1]), "K1", 2, 1, 10),
    ]
