"""Running totals over events and transactions that may arrive out of order and arbitrarily late.

Exact distinct counts and deduplication without a watermark require keeping every key in state. That state is
partitioned by key across the executors; each batch then merges only its changes into a small stored table.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    max_by,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from funnelyard.functions import alias_columns
from funnelyard.functions.dates import parse_date_columns
from funnelyard.functions.labels import is_true
from funnelyard.functions.numbers import from_cents, sum_cents, to_cents, zero_fill
from funnelyard.operators.frames import add_up, union_all
from funnelyard.plans.measures import FUNNEL_COUNTS, is_refund, with_ratios
from funnelyard.schemas import RESPONSES, STAGES
from funnelyard.sources.batch_log import BatchLog
from funnelyard.sources.merge_table import MergeTable
from funnelyard.streaming.runner import (
    UNTIL_CAUGHT_UP,
    Schedule,
    with_materialized_batch,
    repartition_within_scan_tasks,
    deduplicate_stream,
    flag_new_keys,
)


class LivePerformanceJob:
    """Maintains `<base_dir>/performance`, whose latest batch has one row per campaign in `campaigns`."""

    _DISTINCT_IDS = {
        "transactions": "transaction_id",
        "purchasing_customers": "customer_id",
    }
    _COUNTS = ", ".join(f"{name} bigint" for name in (*FUNNEL_COUNTS, *_DISTINCT_IDS))

    def __init__(self, campaigns: DataFrame, base_dir: str):
        spark = campaigns.sparkSession
        self._budgets = campaigns.select("campaign_id", "budget")
        self._folder = base_dir
        totals_schema = (
            f"campaign_id string, {self._COUNTS}, cents bigint, rows_seen bigint"
        )
        self._totals = MergeTable(
            spark, f"{base_dir}/totals", totals_schema, self._fold
        )
        performance_schema = f"campaign_id string, {self._COUNTS}, net_revenue double, conversion_rate double, roas double"
        self._performance = BatchLog(
            spark, f"{base_dir}/performance", performance_schema
        )

    def start(
        self,
        events: DataFrame,
        transactions: DataFrame,
        schedule: Schedule = UNTIL_CAUGHT_UP,
    ) -> StreamingQuery:
        """Process both streams in one query, so that each stored batch is a consistent snapshot of the two.

        The state has one entry per campaign for its running sums, and one per id for the distinct counts.
        """
        id_structs = [
            struct(lit(metric).alias("counted_as"), col(id_column).alias("id"))
            for metric, id_column in self._DISTINCT_IDS.items()
        ]
        id_rows = transactions.select("campaign_id", inline(array(*id_structs))).filter(
            col("id").isNotNull()
        )
        facts = union_all(
            [
                events.select("campaign_id", lit(True).alias("sent"), *RESPONSES),
                transactions.select("campaign_id", "net_amount"),
                repartition_within_scan_tasks(id_rows, id_rows.columns),
            ]
        )
        running_aggs = {f"customers_{stage}": count_if(stage) for stage in STAGES}
        running_aggs |= {
            "cents": sum_cents("net_amount"),
            "rows_seen": count_if(col("counted_as").isNull()),
        }
        updates = flag_new_keys(
            facts.dropna(subset="campaign_id"),
            ["campaign_id", "counted_as", "id"],
            *alias_columns(running_aggs),
        )
        new_id_metric = when(col("is_new"), col("counted_as"))
        distinct_increments = {
            metric: new_id_metric.eqNullSafe(metric).cast("long")
            for metric in self._DISTINCT_IDS
        }
        changes = updates.select(
            "campaign_id", *running_aggs, *alias_columns(distinct_increments)
        )
        return schedule.for_each_batch(
            changes, with_materialized_batch(self._store), f"{self._folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return the performance table as of the latest batch, or all zeros before the first batch."""
        return (
            self._from_totals()
            if self._performance.last_batch() is None
            else self._performance.read_last()
        )

    def _fold(self, changes: DataFrame) -> DataFrame:
        """Per campaign, sum the distinct-count increments and keep the latest running sums (highest `rows_seen`)."""
        latest_sums = [
            max_by(name, "rows_seen").alias(name)
            for name in (*FUNNEL_COUNTS, "cents", "rows_seen")
        ]
        return changes.groupBy("campaign_id").agg(
            *latest_sums, *(F.sum(name).alias(name) for name in self._DISTINCT_IDS)
        )

    def _store(self, changes: DataFrame, batch_id: int) -> None:
        self._totals.merge(changes, batch_id)
        self._performance.write(self._from_totals(), batch_id)

    def _from_totals(self) -> DataFrame:
        counts = [
            zero_fill(name).alias(name)
            for name in (*FUNNEL_COUNTS, *self._DISTINCT_IDS)
        ]
        performance = self._budgets.join(
            self._totals.read(), "campaign_id", "left"
        ).select(
            "campaign_id",
            "budget",
            *counts,
            from_cents(zero_fill("cents")).alias("net_revenue"),
        )
        return with_ratios(performance, "conversion_rate", "roas").drop("budget")


class DailyRevenueJob:
    """Maintains revenue per campaign and day in `<base_dir>/days`.

    Duplicate rows are counted once, and late rows are attributed to their transaction date.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        schema = "campaign_id string, transaction_date date, transaction_rows bigint, refund_rows bigint, cents bigint"
        sum_by_day = partial(add_up, keys=["campaign_id", "transaction_date"])
        self._days = MergeTable(spark, f"{base_dir}/days", schema, sum_by_day)

    def start(
        self, transactions: DataFrame, schedule: Schedule = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start processing a transaction stream. Rows are deduplicated on their raw values, before date parsing."""
        increments = parse_date_columns(deduplicate_stream(transactions)).select(
            "campaign_id",
            "transaction_date",
            lit(1).alias("transaction_rows"),
            is_true(is_refund()).cast("int").alias("refund_rows"),
            zero_fill(to_cents("net_amount")).alias("cents"),
        )
        return schedule.for_each_batch(
            increments,
            with_materialized_batch(self._days.merge),
            f"{self._folder}/checkpoint",
        )

    def read(self) -> DataFrame:
        """Return the daily revenue table as of the latest batch."""
        return (
            self._days.read()
            .withColumn("net_revenue", from_cents("cents"))
            .drop("cents")
        )
