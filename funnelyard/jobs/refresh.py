"""Incremental monthly refresh of revenue per campaign, applying corrections instead of doing a full recompute.

A journal records each transaction once. Each correction that takes effect adds a reversal of the previous
version and an entry for the new one. Each monthly summary is the previous summary plus that month's entries.
A customer counts as a campaign's buyer while their running transaction count is above zero, so the distinct
buyer count is also exact.
"""

import datetime
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_from_unix_date,
    explode,
    lit,
    struct,
    unix_date,
    when,
)

from funnelyard.functions.dates import month_start
from funnelyard.functions.numbers import from_cents, to_cents, zero_fill
from funnelyard.operators.frames import add_up, union_all
from funnelyard.operators.joins import skew_join
from funnelyard.operators.keys import latest_per_key
from funnelyard.schemas import CONTACT_KEY, DELETE
from funnelyard.sources.arrivals import received_since
from funnelyard.sources.batch_log import BatchLog
from funnelyard.sources.merge_table import MergeTable

# Months are stored as the epoch day of their first day, so the initial snapshot can use a sentinel that sorts first.
EPOCH_DATE = datetime.date(1970, 1, 1)
INITIAL_RUN = -(10**9)

_VERSION_SCHEMA = "changed_at timestamp_ntz, correction_id bigint, campaign_id string, customer_id string, live int, cents bigint"
_JOURNAL_SCHEMA = (
    f"transaction_id string, month int, sign int, version struct<{_VERSION_SCHEMA}>"
)
_SUMMARY_SCHEMA = "month int, campaign_id string, run int, transactions bigint, purchasing_customers bigint, cents bigint"
_SUMMARY_KEY = ["month", "campaign_id"]


class RevenueRefresh:
    """Maintain the transaction journal and monthly revenue summaries in one folder.

    Each run writes its journal batch and then its summaries. Only the summary write commits the run, so if a run
    fails in between, its journal batch is ignored and overwritten, and no correction is applied twice.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._journal = BatchLog(spark, f"{folder}/journal", _JOURNAL_SCHEMA)
        keep_latest_run = partial(latest_per_key, keys=_SUMMARY_KEY, version=["run"])
        self._summaries = MergeTable(
            spark, f"{folder}/summaries", _SUMMARY_SCHEMA, keep_latest_run
        )

    def open(self, transactions_df: DataFrame) -> None:
        """Write the initial snapshot, with one row per transaction. Do nothing if already initialized."""
        if not self._summaries.next_batch():
            version = _build_version_struct(
                lit(None).cast("timestamp_ntz"), lit(None).cast("long"), lit(True)
            )
            entries_df = transactions_df.select(
                "transaction_id",
                lit(INITIAL_RUN).alias("month"),
                lit(1).alias("sign"),
                version,
            )
            self._post(entries_df, run=0, since=INITIAL_RUN, months=[INITIAL_RUN])

    def refresh(self, corrections_df: DataFrame) -> None:
        """Add a summary for each new month in which corrections were received, in a single pass.

        The latest stored month is reprocessed because more corrections may have arrived in it. Earlier months
        are left unchanged and their corrections are not read.
        """
        run = self._summaries.next_batch()
        since = (
            self._summaries.read()
            .agg(coalesce(F.max("month"), lit(INITIAL_RUN)))
            .first()[0]
        )
        if since != INITIAL_RUN:
            corrections_df = corrections_df.filter(
                received_since(EPOCH_DATE + datetime.timedelta(days=since))
            )
        pending_df = corrections_df.select(
            "transaction_id",
            unix_date(month_start("received_at")).alias("month"),
            _build_version_struct(
                col("changed_at"), col("correction_id"), col("change_type") != DELETE
            ),
        )
        months = sorted(pending_df.agg(collect_set("month")).first()[0])
        if months:
            self._post(self._entries_for(pending_df, run), run, since, months)

    def summaries(self) -> DataFrame:
        """Return each campaign's transaction count, distinct buyers and net revenue as of each refresh."""
        summaries_df = self._summaries.read().filter(
            (col("month") > INITIAL_RUN) & (col("transactions") > 0)
        )
        return summaries_df.select(
            date_from_unix_date("month").alias("refresh_month"),
            "campaign_id",
            "transactions",
            "purchasing_customers",
            from_cents("cents").alias("net_revenue"),
        )

    def _entries_for(self, pending_df: DataFrame, run: int) -> DataFrame:
        """Build a reversal and a new entry for each month's latest correction, if newer than all prior versions."""
        corrected_ids_df = pending_df.select("transaction_id").distinct()
        history_df = skew_join(
            self._journal.read(before=run),
            corrected_ids_df,
            ["transaction_id"],
            "left_semi",
        )
        prior_window = (
            Window.partitionBy("transaction_id")
            .orderBy("month")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            union_all([pending_df, history_df.select("transaction_id", "version")])
            .groupBy("transaction_id", "month")
            .agg(F.max("version").alias("new"))
            .withColumn("old", F.max("new").over(prior_window))
            .filter(
                col("month").isNotNull()
                & (col("old").isNull() | (col("new") > col("old")))
            )
            .selectExpr(
                "transaction_id",
                "month",
                "stack(2, -1, old, 1, new) AS (sign, version)",
            )
            .filter(col("version").isNotNull())
        )

    def _post(
        self, entries_df: DataFrame, run: int, since: int, months: Sequence[int]
    ) -> None:
        """Write the entries to the journal, then apply them to the `since` summary to upsert summaries for `months`."""
        deltas_df = _compute_deltas(self._journal.write(entries_df, run))
        customers_df = deltas_df.select("customer_id").distinct()
        history_df = skew_join(
            _compute_deltas(self._journal.read(before=run)),
            customers_df,
            ["customer_id"],
            "left_semi",
        )
        running_count = F.sum("transactions").over(
            Window.partitionBy(*CONTACT_KEY).orderBy("month")
        )
        buyer_delta = (running_count > 0).cast("long") - (
            running_count > col("transactions")
        ).cast("long")
        changes_df = (
            union_all([deltas_df, history_df.drop("month")])
            .groupBy(*CONTACT_KEY, "month")
            .agg(
                F.sum("transactions").alias("transactions"),
                F.sum("cents").alias("cents"),
            )
            .withColumn(
                "purchasing_customers",
                when(col("customer_id").isNotNull(), buyer_delta).otherwise(0),
            )
            .filter(col("month").isNotNull())
            .drop("customer_id")
        )
        baseline_df = self._summaries.read().filter(col("month") == since).drop("run")
        affected_months = F.filter(
            lit(list(months)), lambda month: month >= col("month")
        )
        monthly_df = add_up(
            union_all([changes_df, baseline_df]), _SUMMARY_KEY
        ).withColumn("month", explode(affected_months))
        self._summaries.merge(
            add_up(monthly_df, _SUMMARY_KEY).withColumn("run", lit(run)), run
        )


def _build_version_struct(
    changed_at: Column, correction_id: Column, is_active: Column
) -> Column:
    """Build a struct of the transaction fields needed by the summaries, which sorts from oldest to newest version."""
    return struct(
        changed_at.alias("changed_at"),
        correction_id.alias("correction_id"),
        *CONTACT_KEY,
        is_active.cast("int").alias("live"),
        zero_fill(to_cents("net_amount")).alias("cents"),
    ).alias("version")


def _compute_deltas(entries_df: DataFrame) -> DataFrame:
    delta = col("sign") * col("version.live")
    key_cols = [f"version.{name}" for name in CONTACT_KEY]
    return entries_df.select(
        *key_cols,
        "month",
        delta.alias("transactions"),
        (delta * col("version.cents")).alias("cents"),
    )
