"""Batch boundaries, restarts and replayed batches must not change a streaming job's output."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from funnelyard import schemas
from funnelyard.cli import STREAMING_JOBS, main
from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.errors import FunnelyardError
from funnelyard.sources.dataset import Dataset
from funnelyard.sources.merge_table import MergeTable
from funnelyard.streaming import queries
from funnelyard.streaming.intake import EventValidationJob
from funnelyard.streaming.runner import Schedule
from funnelyard.streaming.totals import DailyRevenueJob, LivePerformanceJob
from funnelyard.streaming.touches import (
    ClickOutcomes,
    ContactProgressJob,
    EngagementSessions,
    HourlyEngagementJob,
)
from funnelyard.workspace import configured
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    at,
    sort_rows,
    collect_sorted_rows,
    read_source_rows,
    write_table,
)

SCHEDULE = Schedule(state_partitions=2)
TOUCH_QUERIES = {
    "hours": queries.stream_hourly_engagement,
    "clicks": queries.stream_click_to_conversion,
    "sessions": queries.stream_engagement_sessions,
}


@pytest.fixture
def feed(spark, awkward_dir, tmp_path):
    """Return a function that streams tables in batches, rebuilding the job for each and replaying the second batch."""

    def run(build_job, table_names, num_batches=3, in_arrival_order=False):
        tables = {name: read_source_rows(awkward_dir, name) for name in table_names}
        for rows in tables.values():
            random.Random(0).shuffle(rows)
            if in_arrival_order:
                rows.sort(key=lambda touch: touch[-1])
        source = Dataset(spark, str(tmp_path / "feed"))
        for batch_index in range(num_batches):
            for name, rows in tables.items():
                start, end = (
                    len(rows) * n // num_batches for n in (batch_index, batch_index + 1)
                )
                write_table(
                    tmp_path / "feed" / f"{name}.parquet" / f"{batch_index}.parquet",
                    name,
                    rows[start:end],
                )
            job = build_job(str(tmp_path / "job"))
            job.start(*map(source.stream, table_names), SCHEDULE).awaitTermination()
            if batch_index == 1:
                delete_last_commit(tmp_path / "job" / "checkpoint")
        return job

    return run


def delete_last_commit(checkpoint_dir):
    """Delete the latest checkpoint commit to simulate a crash after a batch's writes but before its commit."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink()


@pytest.fixture
def check(awkward_dir):
    return lambda result_df, query: assert_matches_sql(
        result_df.toArrow(), build_crosscheck_sql(query), awkward_dir
    )


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def test_live_performance(feed, check, data):
    fact_tables = ["campaign_events", "campaign_transactions"]
    job = feed(
        lambda job_dir: LivePerformanceJob(data.valid_campaigns, job_dir), fact_tables
    )
    check(job.read(), queries.stream_campaign_performance)


def test_daily_revenue(spark, feed, check):
    job = feed(
        lambda job_dir: DailyRevenueJob(spark, job_dir), ["campaign_transactions"]
    )
    check(job.read(), queries.stream_daily_revenue)


def test_uses_rocksdb_state_store_even_for_small_first_run(
    spark, awkward_dir, tmp_path
):
    queries.stream_daily_revenue(spark, awkward_dir, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


def test_event_validation_stores_every_row_once(feed, check, data):
    job = feed(
        lambda job_dir: EventValidationJob(data.customers, data.campaigns, job_dir),
        ["campaign_events"],
    )
    check(job.totals(), queries.stream_validate_events)
    assert collect_sorted_rows(
        job.accepted.read().union(job.quarantine.read().drop("verdict"))
    ) == collect_sorted_rows(data.events)


@pytest.fixture
def validation(spark, dataset, tmp_path):
    """Return a job with synthetic customers and campaigns, and a function that runs one batch from files of events."""
    dimensions = dataset(
        customers=[
            (customer_id, "New", False)
            for customer_id in ("A", "A", "B", "C", "", None)
        ],
        campaigns=[(campaign_id, *[None] * 8) for campaign_id in ("K", "K", "L", None)],
    )
    job = EventValidationJob(
        dimensions.customers, dimensions.campaigns, str(tmp_path / "job")
    )
    events_dir = tmp_path / "campaign_events.parquet"

    def run_batch(*files):
        for events in files:
            path = events_dir / f"{len(list(events_dir.glob('*')))}.parquet"
            write_table(
                path,
                "campaign_events",
                [(*event, None, False, False) for event in events],
            )
        with configured(spark, NO_BROADCAST_CONF):
            job.start(
                Dataset(spark, str(tmp_path)).stream("campaign_events"), SCHEDULE
            ).awaitTermination()

    return job, run_batch


def test_classifies_duplicate_and_orphan_events_across_files_and_batches(validation):
    job, run_batch = validation
    assert collect_sorted_rows(job.totals()) == []
    orphans = [
        (None, "K", True),
        ("A", None, True),
        (None, None, True),
        ("a", "K", True),
        ("B", "M", True),
    ]
    hot_key_events = [("B", "K", True)] * 50
    run_batch(
        [
            ("A", "K", True),
            ("A", "K", None),
            ("A", "L", False),
            *orphans,
            *hot_key_events,
        ],
        [*hot_key_events, *orphans],
    )
    run_batch([])
    run_batch(
        [
            ("A", "K", False),
            ("B", "L", None),
            ("", "K", False),
            ("", "K", True),
            ("C", "K", True),
            *orphans,
        ]
    )

    accepted = [
        ("A", "K", True),
        ("A", "L", False),
        ("B", "K", True),
        ("B", "L", None),
        ("C", "K", True),
    ]
    assert collect_sorted_rows(
        job.accepted.read(), "customer_id", "campaign_id", "sent"
    ) == [("", "K", False), *accepted]
    verdict_counts = Counter(
        verdict for *_, verdict in collect_sorted_rows(job.quarantine.read())
    )
    assert verdict_counts == {
        "repeated": 102,
        "unknown_customer": 6,
        "unknown_campaign": 9,
    }
    assert collect_sorted_rows(job.totals()) == [
        (None, 0, 0, 0, 6),
        ("K", 4, 102, 6, 0),
        ("L", 2, 0, 0, 0),
        ("M", 0, 0, 0, 3),
    ]


def test_valid_unique_events_are_not_ranked_or_reread(validation, monkeypatch):
    job, run_batch = validation
    original_judge, ranked_rows = job._judge, []

    def judge_spy(events, notices):
        ranked_rows.extend(collect_sorted_rows(events, "customer_id"))
        return original_judge(events, notices)

    monkeypatch.setattr(job, "_judge", judge_spy)
    run_batch(
        [(customer_id, "K", True) for customer_id in ("A", "A", "B", "C", "stranger")]
    )
    assert collect_sorted_rows(job.totals()) == [("K", 3, 1, 1, 0)]
    assert ranked_rows == [("A",), ("A",), ("stranger",)]
    assert {path.split("/")[-3] for path in job.totals().inputFiles()} == {"counts"}


def test_totals_include_batches_stored_without_counts(validation, tmp_path):
    job, run_batch = validation
    run_batch([("A", "K", True), ("A", "K", True)])
    (tmp_path / "job/counts/batch=0/_SUCCESS").unlink()
    assert collect_sorted_rows(job.totals()) == [("K", 1, 1, 0, 0)]
    run_batch([("A", "K", True), ("B", "K", True)])
    assert collect_sorted_rows(job.totals()) == [("K", 2, 2, 0, 0)]


def test_contact_progress(spark, feed, check):
    check(
        feed(lambda job_dir: ContactProgressJob(spark, job_dir), ["touch_log"]).read(),
        queries.stream_contact_state,
    )


def test_hourly_engagement_quarantines_touches_with_invalid_timestamps(
    feed, check, data
):
    job = feed(
        lambda job_dir: HourlyEngagementJob(data.valid_campaigns, job_dir),
        ["touch_log"],
        4,
        in_arrival_order=True,
    )
    check(job.read(), queries.stream_hourly_engagement)
    touches = set(read_source_rows(data.folder, "touch_log"))
    invalid_touches = [
        row
        for row in touches
        if row[-2] is None or abs(row[-1] - row[-2]) > timedelta(hours=24)
    ]
    assert collect_sorted_rows(job.set_aside.read()) == sort_rows(invalid_touches)


@pytest.mark.parametrize(
    "kind, query",
    [
        (ClickOutcomes, queries.stream_click_to_conversion),
        (EngagementSessions, queries.stream_engagement_sessions),
    ],
)
def test_results_are_finalized_as_time_advances_and_on_close(
    spark, feed, check, data, kind, query
):
    with configured(spark, NO_BROADCAST_CONF):
        job = feed(
            lambda job_dir: kind(spark, job_dir),
            ["touch_log"],
            7,
            in_arrival_order=True,
        )
    check(job.read(), query)
    assert 0 < job.settled.read().count() <= job.read().count()
    job.close()
    check(job.settled.read().drop("campaigns"), query)
    with pytest.raises(FunnelyardError, match="closed"):
        job.start(data.stream("touch_log"))


def test_backfill_resumes_after_interruption(
    spark, check, awkward_dir, tmp_path, monkeypatch
):
    original_merge = MergeTable.merge

    def merge_or_fail(table, changes, batch):
        if batch == 1:
            raise InterruptedError
        original_merge(table, changes, batch)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="InterruptedError"
    ):
        patch.setattr(MergeTable, "merge", merge_or_fail)
        queries.stream_hourly_engagement(spark, awkward_dir, str(tmp_path))
    check(
        queries.stream_hourly_engagement(spark, awkward_dir, str(tmp_path)),
        queries.stream_hourly_engagement,
    )


def test_counts_touches_with_boundary_timestamps(spark, dataset):
    timestamps = [
        at(ts)
        for ts in ("0001-01-01", "1969-12-31 23:00", "1970-01-01", "9999-12-31 23:00")
    ]
    data = dataset(
        touch_log=[(n, None, None, "sent", ts, ts) for n, ts in enumerate(timestamps)]
    )
    hourly_df = queries.stream_hourly_engagement(spark, data.folder)
    assert collect_sorted_rows(hourly_df, "hour_start", "sent") == [
        (ts, 1) for ts in timestamps
    ]


def test_stream_command_resumes_and_counts_very_late_touches(spark, tmp_path):
    days_and_times = ["01 10:00", "01 11:00", "09 10:00", "01 10:30", "01 11:30:01"]
    touches = [
        (n, "U1", "K1", "opened", *[at(f"2026-01-{time}")] * 2)
        for n, time in enumerate(days_and_times)
    ]
    for file_index, rows in enumerate([touches[:3], touches[1:]]):
        write_table(
            tmp_path / "touch_log.parquet" / f"{file_index}.parquet", "touch_log", rows
        )
        assert (
            main(
                [
                    "stream",
                    "sessions",
                    "--data",
                    str(tmp_path),
                    "--out",
                    f"{tmp_path}/out",
                ]
            )
            == 0
        )
    job = EngagementSessions(spark, f"{tmp_path}/out/sessions")
    assert collect_sorted_rows(job.read(), "session_start", "touches") == [
        (touches[0][-1], 3),
        (touches[4][-1], 1),
        (touches[2][-1], 1),
    ]
    assert collect_sorted_rows(job.withdrawn.read(), "session_start") == [
        touches[0][-1:],
        touches[1][-1:],
    ]


@pytest.mark.parametrize("name", TOUCH_QUERIES)
def test_out_of_order_batches_match_sorted_log_result(feed, check, data, name):
    job = feed(
        lambda job_dir: STREAMING_JOBS[name][0](data, job_dir),
        ["touch_log"],
        num_batches=4,
    )
    check(job.read(), TOUCH_QUERIES[name])


@pytest.mark.parametrize(
    "name, second_file", [("hours", "0"), ("clicks", "1"), ("sessions", "1")]
)
def test_rerun_on_appended_log_matches_fresh_run(
    spark, check, data, tmp_path, name, second_file
):
    touches = sorted(
        read_source_rows(data.folder, "touch_log"), key=lambda touch: touch[-1]
    )
    midpoint = len(touches) // 2
    for file_stem, rows in [
        ("0", touches[:midpoint]),
        (second_file, touches if second_file == "0" else touches[midpoint:]),
    ]:
        write_table(
            tmp_path / "touch_log.parquet" / f"{file_stem}.parquet", "touch_log", rows
        )
        write_table(
            tmp_path / "campaigns.parquet",
            "campaigns",
            read_source_rows(data.folder, "campaigns"),
        )
        result_df = TOUCH_QUERIES[name](spark, str(tmp_path), f"{tmp_path}/out")
    check(result_df, TOUCH_QUERIES[name])


def test_long_running_job_polls_log_for_new_touches(spark, tmp_path):
    pending_touches = [
        (n, "U1", "K1", "clicked", *[at("2026-01-01")] * 2) for n in range(2)
    ]

    def append_and_read_log():
        write_table(
            tmp_path / "touch_log.parquet" / f"{len(pending_touches)}.parquet",
            "touch_log",
            [pending_touches.pop()],
        )
        return Dataset(spark, str(tmp_path)).touches

    job = ClickOutcomes(spark, f"{tmp_path}/out")
    with pytest.raises(IndexError):
        job.follow(append_and_read_log, every="1 second")
    assert collect_sorted_rows(job.read(), "touch_id") == [(0,), (1,)]


def test_watch_command_ingests_each_file_once(spark, tmp_path):
    raw_dir = tmp_path / "raw"
    out_dir = tmp_path / "out"

    def write_and_ingest(file_number, amount):
        for name, text in (
            (
                f"campaign_events/{file_number}.json",
                '{"customer_id":"U1","campaign_id":"K1"}\n' * 2,
            ),
            (
                f"transactions/{file_number}.csv",
                f"{','.join(schemas.TRANSACTIONS.names)}\nT1,U1,K1,,,,,{amount}",
            ),
        ):
            (raw_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (raw_dir / name).write_text(text)
        return main(["watch", "--raw", str(raw_dir), "--out", str(out_dir)])

    assert write_and_ingest(1, "10") == 0
    delete_last_commit(out_dir / "checkpoint" / "transactions")
    assert write_and_ingest(2, "20") == 0
    assert spark.read.parquet(f"{out_dir}/campaign_events").count() == 4
    with pytest.raises(Exception, match="transactions/3.csv"):
        write_and_ingest(3, "thirty")
    stored_rows = collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/transactions"), "file_path", "net_amount"
    )
    assert stored_rows == [("transactions/1.csv", 10), ("transactions/2.csv", 20)]


def test_streamed_file_totals_match_batch_read(spark, medium_dir):
    archive = Dataset(spark, medium_dir).archive
    totals = Counter()
    campaign_files = set()
    for path, campaign_id, converted in collect_sorted_rows(
        archive.events(), "file_path", "campaign_id", "converted"
    ):
        totals.update(
            {(campaign_id, "events"): 1, (campaign_id, "converted"): bool(converted)}
        )
        campaign_files.add((campaign_id, path))
    for path, campaign_id, net_amount in collect_sorted_rows(
        archive.transactions(), "file_path", "campaign_id", "net_amount"
    ):
        totals.update(
            {
                (campaign_id, "sales"): 1,
                (campaign_id, "cents"): round((net_amount or 0) * 100),
            }
        )
        campaign_files.add((campaign_id, path))
    assert collect_sorted_rows(
        queries.stream_file_deliveries(spark, medium_dir)
    ) == sort_rows(
        (
            key,
            totals[key, "events"],
            totals[key, "converted"],
            totals[key, "sales"],
            totals[key, "cents"] / 100,
            file_count,
        )
        for key, file_count in Counter(
            campaign_id for campaign_id, _ in campaign_files
        ).items()
    )
