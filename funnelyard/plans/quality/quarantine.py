"""Split source tables into valid and quarantined rows based on key checks."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, to_json, xxhash64

from funnelyard.functions.labels import any_of, first_matching_label
from funnelyard.functions.numbers import zero_fill
from funnelyard.operators.frames import union_all, union_labelled
from funnelyard.operators.grouping import plan_partitions
from funnelyard.operators.joins import skew_join, materialize_if_large
from funnelyard.operators.keys import deduplicate_by_key, count_row_occurrences
from funnelyard.plans.quality.checks import PRIMARY_KEYS, flag_orphans
from funnelyard.schemas import CONTACT_KEY
from funnelyard.workspace import run_concurrently, materialize

_ORPHAN_REASONS = ("unknown_customer", "unknown_campaign")


def flag_rows_for_quarantine(tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each table's distinct rows with a `copies` count and a quarantine `reason` (null for valid rows).

    All rows with a null or conflicting key are quarantined, as are events whose customer or campaign
    is missing or quarantined.
    """
    events = tables["campaign_events"]
    independent_tables = ["customers", "campaigns", "transactions"]
    tasks = (
        partial(triage_keys, tables[name], PRIMARY_KEYS[name])
        for name in independent_tables
    )
    flagged_tables = dict(
        zip(
            independent_tables,
            run_concurrently(events.sparkSession, tasks),
            strict=True,
        )
    )

    customers = kept_rows(flagged_tables["customers"])
    campaigns = kept_rows(flagged_tables["campaigns"])
    # Putting customer_id first leaves the contacts partitioned and sorted as the customer join requires.
    flagged_events = union_all(
        flag_orphans(
            deduped_df,
            customers.filter(predicate),
            campaigns,
            like=events.dropna(subset=CONTACT_KEY).filter(predicate),
        )
        for deduped_df, predicate in _deduplicate_partitioned(
            events, ["customer_id", "campaign_id"]
        )
    )
    orphan_reason = first_matching_label(
        {reason: col(reason) for reason in _ORPHAN_REASONS}
    )
    contacts = flagged_events.withColumn("reason", orphan_reason).drop(*_ORPHAN_REASONS)
    return flagged_tables | {
        "campaign_events": _union_invalid_key_rows(contacts, events, CONTACT_KEY)
    }


def triage_keys(table: DataFrame, key: list[str]) -> DataFrame:
    """Return a table's distinct rows with a `copies` count and a `reason` for null or conflicting keys."""
    deduped_df = union_all(df for df, _ in _deduplicate_partitioned(table, key))
    return _union_invalid_key_rows(
        deduped_df.withColumn("reason", lit(None).cast("string")), table, key
    )


def _deduplicate_partitioned(
    table: DataFrame, key: list[str]
) -> list[tuple[DataFrame, Column]]:
    """Run `deduplicate_by_key` on one or two subsets, returning each with its predicate on the first key column.

    A large table is repartitioned by that column into partitions of bounded size. Hot keys would skew their
    partitions, so they form a separate subset that is deduplicated without repartitioning first.
    """
    non_null_df = table.dropna(subset=key)
    partition_col = key[0]
    num_partitions, hot_key_hashes = plan_partitions(non_null_df, [partition_col])
    if num_partitions == 1:
        return [(deduplicate_by_key(table, key), lit(True))]

    is_hot_key = xxhash64(partition_col).isin(hot_key_hashes)
    partitioned_df = non_null_df.filter(~is_hot_key).repartition(
        num_partitions, partition_col
    )
    # Packing non-key columns into a struct costs one sort per partition instead of hash tables with three aggregates per column.
    non_key_struct = struct(*(name for name in table.columns if name not in key)).alias(
        "others"
    )
    non_skewed_df = deduplicate_by_key(
        partitioned_df.select(*key, non_key_struct), key
    ).select("*", "others.*")
    subsets = [
        (non_skewed_df.select(*table.columns, "copies", "conflict"), ~is_hot_key)
    ]
    if hot_key_hashes:
        subsets.append((deduplicate_by_key(table.filter(is_hot_key), key), is_hot_key))
    return subsets


def _union_invalid_key_rows(
    deduped_df: DataFrame, table: DataFrame, key: list[str]
) -> DataFrame:
    """Materialize the deduplicated rows and union the conflict-free ones with source rows whose key is null or conflicting.

    The full table is shuffled once; only the invalid rows are shuffled a second time.
    """
    deduped_df = materialize(deduped_df, "collapsed")
    has_null_key = any_of(col(name).isNull() for name in key)
    conflicts = materialize_if_large(
        deduped_df.filter("conflict").select(*key, "conflict")
    )
    invalid_df = count_row_occurrences(
        skew_join(table, conflicts, key)
        .filter(has_null_key | col("conflict"))
        .drop("conflict")
    )
    reason = first_matching_label(
        {"null_key": has_null_key}, otherwise="conflicting_key"
    )
    return union_all(
        [
            deduped_df.filter(~col("conflict")).drop("conflict"),
            invalid_df.withColumn("reason", reason),
        ]
    )


def kept_rows(flagged_df: DataFrame) -> DataFrame:
    """Return the valid, deduplicated rows of a flagged table."""
    return flagged_df.filter(col("reason").isNull()).drop("copies", "reason")


def quarantined_rows(flagged_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the quarantined rows of all tables, each as a JSON `record` with its table name, reason and copy count."""

    def to_quarantine_records(table: DataFrame) -> DataFrame:
        record = to_json(
            struct(*kept_rows(table).columns), {"ignoreNullFields": "false"}
        )
        return table.filter(col("reason").isNotNull()).select(
            "reason", "copies", record.alias("record")
        )

    return union_labelled(
        {name: to_quarantine_records(table) for name, table in flagged_tables.items()},
        "table_name",
    )


def row_accounting(
    flagged_tables: Mapping[str, DataFrame], quarantine_df: DataFrame
) -> DataFrame:
    """Reconcile each table's input row count with its valid rows, rows in `quarantine_df` and dropped duplicates."""

    def count_rows(name: str) -> DataFrame:
        valid_df = flagged_tables[name].filter(col("reason").isNull())
        invalid_df = quarantine_df.filter(col("table_name") == name)
        return union_all([valid_df, invalid_df]).agg(
            zero_fill(F.sum("copies")).alias("input_rows"),
            count_if(col("reason").isNull()).alias("kept_rows"),
            count("reason").alias("quarantined_rows"),
            zero_fill(F.sum(col("copies") - 1)).alias("dropped_copies"),
        )

    return union_labelled(
        {name: count_rows(name) for name in flagged_tables}, "table_name"
    )
