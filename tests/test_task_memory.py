"""Larger tables must increase the number of tasks, not the size of each task. All IDs here are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import count, spark_partition_id

from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.operators import grouping, joins
from funnelyard.operators.sampling import sample_per_group
from funnelyard.plans.quality import quarantine
from funnelyard.registry import discover_queries
from funnelyard.sizes import get_total_cores
from funnelyard.sources.dataset import Dataset
from funnelyard.streaming.intake import EventValidationJob
from funnelyard.streaming.runner import Schedule
from funnelyard.workspace import configured, materialize, make_unique_name
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    at,
    get_physical_plan,
    collect_sorted_rows,
    write_dataset,
    write_table,
)

NUM_CONTACTS = 40_000
ROWS_PER_TASK = 2_000
# Table sizes are estimated from a sample, so allow some tolerance.
MIN_EXPECTED_TASKS = 0.7 * NUM_CONTACTS / ROWS_PER_TASK
# Spark's default bypass merge threshold: a task that shuffles into more partitions buffers all its rows.
UNBUFFERED_PARTITIONS = 200


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write a dataset with many contacts in one file, including a hot key, duplicates, and null and unknown IDs."""
    contacts = [(f"C{n}", f"K{n % 3}") for n in range(NUM_CONTACTS)]
    edge_cases = [
        (None, "K0"),
        ("C1", None),
        (None, None),
        ("stranger", "K1"),
        *contacts[:50],
    ] * 2 + [("C0", "K0")] * 5_000
    flags = (True, False, None)
    noon = at("2025-01-02 12:00")
    active_contacts = [*contacts[::40], *edge_cases[:200], ("newcomer", "K9")]
    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        customers=[
            (customer_id, "New", False)
            for customer_id, _ in contacts[:-10] + contacts[:5]
        ],
        campaigns=[
            (f"K{n}", "Sale", "Email", "2025-01-01", "2025-01-31", 9.0, "New", 0.1, 2.0)
            for n in range(2)
        ],
        campaign_events=[
            (*pair, True, flags[n % 3], False, flags[n % 7 % 3])
            for n, pair in enumerate(contacts + edge_cases)
        ],
        campaign_transactions=[
            (f"T{n // 2}", *pair, "2025-01-02", 5.0, 0.0, "Completed", 5.0)
            for n, pair in enumerate(active_contacts)
        ],
        touch_log=[
            (n, *pair, "opened", noon, noon) for n, pair in enumerate(active_contacts)
        ],
    )


@pytest.fixture(autouse=True)
def small_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", ROWS_PER_TASK)
    monkeypatch.setattr(grouping, "FREQUENT_SHARE", 0.5)
    with configured(spark, NO_BROADCAST_CONF):
        yield


def run_and_get_max_stage_tasks(spark, action):
    """Run an action and return its result and the highest task count among its stages."""
    sc = spark.sparkContext
    job_group = make_unique_name("action")
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    return result, max(
        stage.numCompletedTasks
        for stage in map(tracker.getStageInfo, stage_ids)
        if stage
    )


def test_aggregation_bounds_keys_per_task(spark):
    df = spark.range(0, 60_000, 1, 1).selectExpr("if(id % 3 = 0, null, id) as key")
    counts_df = grouping.aggregate_partitioned(df, ["key"], count("*").alias("rows"))
    rows = collect_sorted_rows(counts_df.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in rows] == [
        (None, 20_000),
        *((key, 1) for key in range(60_000) if key % 3),
    ]
    keys_per_task = Counter(task for *_, task in rows)
    assert max(keys_per_task.values()) < 1.5 * ROWS_PER_TASK
    assert keys_per_task[rows[0][2]] == 1


def test_high_cardinality_keys_are_not_broadcast_despite_small_file_size(
    spark, crowded_dir
):
    data = Dataset(spark, crowded_dir)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        flagged_df = joins.flag_unmatched(
            data.events, data.customers, "customer_id", "unknown"
        )
        assert sum(row.unknown for row in flagged_df.collect()) == 16
        assert "Broadcast" not in get_physical_plan(flagged_df)
        assert "Broadcast" in get_physical_plan(
            joins.flag_unmatched(data.events, data.campaigns, "campaign_id", "unknown")
        )


def test_backfill_state_partitions_scale_with_input_size(spark, crowded_dir, tmp_path):
    query = discover_queries()["stream_validate_events"]
    assert_matches_sql(
        query(spark, crowded_dir, str(tmp_path)).toArrow(),
        build_crosscheck_sql(query),
        crowded_dir,
    )
    assert (
        len(list((tmp_path / "checkpoint/state/0").glob("[0-9]*")))
        >= MIN_EXPECTED_TASKS
    )


def test_later_run_deduplicates_against_backfill_state(spark, crowded_dir, tmp_path):
    dimensions = Dataset(spark, crowded_dir)
    source = Dataset(spark, str(tmp_path))
    job = EventValidationJob(
        dimensions.customers, dimensions.campaigns, str(tmp_path / "job")
    )
    for run_number, schedule in enumerate(
        [Schedule(state_partitions=get_total_cores(spark) + 1), Schedule()], 1
    ):
        events = [
            (f"C{n}", "K0", True, False, False, False) for n in range(30 * run_number)
        ]
        write_table(
            tmp_path / "campaign_events.parquet" / f"{run_number}.parquet",
            "campaign_events",
            events,
        )
        job.start(source.stream("campaign_events"), schedule).awaitTermination()
    assert collect_sorted_rows(job.totals()) == [("K0", 60, 30, 0, 0)]


def test_spot_check_samples_same_contacts_when_partitioned(spark, crowded_dir):
    sampled_rows, num_tasks = run_and_get_max_stage_tasks(
        spark,
        lambda: collect_sorted_rows(
            discover_queries()["contact_spot_check"](spark, crowded_dir)
        ),
    )
    contacts_df = (
        Dataset(spark, crowded_dir)
        .events.select("campaign_id", "customer_id")
        .dropna()
        .distinct()
    )
    assert sampled_rows == collect_sorted_rows(
        sample_per_group(contacts_df, ["campaign_id"], "customer_id", 120)
    )
    assert num_tasks >= MIN_EXPECTED_TASKS


def assert_min_parallelism(spark, query_name, data_dir):
    query = discover_queries()[query_name]
    result, num_tasks = run_and_get_max_stage_tasks(
        spark, lambda: query(spark, data_dir).toArrow()
    )
    assert_matches_sql(result, build_crosscheck_sql(query), data_dir)
    assert num_tasks >= MIN_EXPECTED_TASKS


def test_duplicate_contacts_query_is_partitioned(spark, crowded_dir):
    assert_min_parallelism(spark, "duplicate_contacts", crowded_dir)


def test_reconcile_conversions_query_is_partitioned(spark, crowded_dir):
    assert_min_parallelism(spark, "reconcile_conversions", crowded_dir)


def test_missing_keys_query_is_partitioned(spark, crowded_dir):
    assert_min_parallelism(spark, "missing_keys", crowded_dir)


def test_contact_merge_is_partitioned_on_write_and_read(spark, crowded_dir):
    query = discover_queries()["merge_touches_into_contacts"]
    merged_df, num_write_tasks = run_and_get_max_stage_tasks(
        spark, lambda: query(spark, crowded_dir)
    )
    result, num_read_tasks = run_and_get_max_stage_tasks(spark, merged_df.toArrow)
    assert_matches_sql(result, build_crosscheck_sql(query), crowded_dir)
    assert min(num_write_tasks, num_read_tasks) >= MIN_EXPECTED_TASKS


def test_validation_gate_key_checks_are_partitioned(spark, crowded_dir):
    assert_min_parallelism(spark, "prepare_validation_gate", crowded_dir)


def test_validation_gate_repartitions_large_file_without_buffering(
    spark, crowded_dir, monkeypatch
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 250)
    query = discover_queries()["prepare_validation_gate"]
    result, num_tasks = run_and_get_max_stage_tasks(
        spark, lambda: query(spark, crowded_dir).toArrow()
    )
    assert_matches_sql(result, build_crosscheck_sql(query), crowded_dir)
    hot_key_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert (
        UNBUFFERED_PARTITIONS <= num_tasks <= UNBUFFERED_PARTITIONS + hot_key_partitions
    )


@pytest.mark.parametrize(("in_one_task", "buffered"), [(30_000, False), (100, True)])
def test_shuffle_buffers_rows_only_if_all_input_partitions_are_small(
    spark, monkeypatch, in_one_task, buffered
):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", 200)
    df = spark.range(0, in_one_task, 1, 1).union(
        spark.range(in_one_task, 60_000, 1, 250)
    )
    counts_df = grouping.aggregate_partitioned(df, ["id"], count("*").alias("rows"))
    rows = collect_sorted_rows(counts_df.withColumn("task", spark_partition_id()))
    assert [row[:2] for row in rows] == [(key, 1) for key in range(60_000)]
    num_partitions = len({task for *_, task in rows})
    assert (
        num_partitions > UNBUFFERED_PARTITIONS
        if buffered
        else num_partitions == UNBUFFERED_PARTITIONS
    )


@pytest.mark.parametrize("name", ["customers", "campaign_events"])
def test_quarantine_deduplication_and_joins_bound_keys_per_task(
    spark, crowded_dir, monkeypatch, name
):
    tables = Dataset(spark, crowded_dir).preparation_inputs()
    keys_per_task = Counter()

    def materialize_spy(df, label):
        if df.columns == [*tables[name].columns, "copies", "conflict", "reason"]:
            keys_per_task.update(
                collect_sorted_rows(df.withColumn("task", spark_partition_id()), "task")
            )
        return materialize(df, label)

    monkeypatch.setattr(quarantine, "materialize", materialize_spy)
    # With these settings only campaigns are broadcast, and the hot key would overload a shuffle partition.
    with configured(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "4k",
            "spark.sql.shuffle.partitions": "12",
        },
    ):
        quarantine.flag_rows_for_quarantine(tables)
    assert keys_per_task.total() >= NUM_CONTACTS - 10
    assert max(keys_per_task.values()) < 1.5 * ROWS_PER_TASK


def test_quarantine_publishes_same_report_when_partitioned(spark, crowded_dir):
    assert_min_parallelism(spark, "prepare_with_quarantine", crowded_dir)


def test_quarantine_flags_edge_cases_identically_with_and_without_partitioning(
    dataset, monkeypatch
):
    valid_ids = range(3 * ROWS_PER_TASK)
    null_flags = (None,) * 4
    customers = [
        ("C1", None, False),
        ("C2", "New", False),
        (None, "New", True),
        *[("", None, None)] * 2,
    ]
    events = [
        ("C3", "K0", True, None, False, False),
        ("C4", None, *null_flags),
        (None, "K0", *null_flags),
        ("C5", "K9", *null_flags),
    ]
    events += [("", "K0", *null_flags), ("stranger", "K0", *null_flags)] * 2 + [
        ("C6", "K0", *null_flags)
    ] * 3_000
    amounts = [
        ("T1", None),
        ("T2", 5.0),
        ("T3", 5.01),
        (None, 5.0),
        ("zero", 0.0),
        ("zero", -0.0),
    ]
    amounts += [(f"T{n}", 5.0) for n in valid_ids]
    tables = dataset(
        customers=[(f"C{n}", "New", False) for n in valid_ids] + customers,
        campaigns=[
            ("K0", "Sale", "Email", "2025-01-01", "2025-01-31", 9.0, "New", 0.1, 2.0)
        ],
        campaign_events=[(f"C{n}", "K0", True, False, False, False) for n in valid_ids]
        + events,
        campaign_transactions=[
            (transaction_id, "C0", "K0", None, 5.0, 0.0, "Completed", net)
            for transaction_id, net in amounts
        ],
    ).preparation_inputs()

    partitioned_result = {
        name: collect_sorted_rows(df)
        for name, df in quarantine.flag_rows_for_quarantine(tables).items()
    }
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", NUM_CONTACTS)
    assert partitioned_result == {
        name: collect_sorted_rows(df)
        for name, df in quarantine.flag_rows_for_quarantine(tables).items()
    }
    reason_counts = Counter(
        reason for *_, reason in partitioned_result["campaign_events"] if reason
    )
    assert reason_counts == {
        "conflicting_key": 4,
        "null_key": 2,
        "unknown_customer": 2,
        "unknown_campaign": 1,
    }
