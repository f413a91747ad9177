"""Exports for downstream systems: source table extracts, monthly transaction partitions and dashboard datasets."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, when

from funnelyard.functions.numbers import sum_money, zero_fill
from funnelyard.operators.frames import union_labelled
from funnelyard.operators.keys import count_row_occurrences
from funnelyard.plans.performance import dashboard
from funnelyard.sources.files import (
    write_csv,
    write_csv_and_parquet,
    write_jsonl,
    write_partitioned,
)
from funnelyard.workspace import run_concurrently, materialize

JSON_LINES_TABLES = ("campaign_events",)
UNDATED_PARTITION = "undated"


def export_sources(
    tables: Mapping[str, DataFrame], out_dir: str
) -> dict[str, DataFrame]:
    """Export tables without cleaning (events as JSON Lines, the rest as CSV) and return the data as read back."""

    def export_table(name: str) -> DataFrame:
        writer = write_jsonl if name in JSON_LINES_TABLES else write_csv
        return writer(tables[name], f"{out_dir}/{name}")

    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(spark, (partial(export_table, name) for name in tables)),
            strict=True,
        )
    )


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute per-table totals for downstream reconciliation: rows, distinct rows, null cells and text length."""

    def summarize(df: DataFrame) -> DataFrame:
        null_count = sum(
            (col(name).isNull().cast("int") for name in df.columns), lit(0)
        )
        text_length = sum(
            (zero_fill(length(name)) for name, dtype in df.dtypes if dtype == "string"),
            lit(0),
        )
        return count_row_occurrences(df).agg(
            F.sum("copies").alias("row_count"),
            count("*").alias("distinct_rows"),
            F.sum(null_count * col("copies")).alias("null_cells"),
            F.sum(text_length * col("copies")).alias("text_length"),
        )

    return union_labelled(
        {name: summarize(df) for name, df in tables.items()}, "table_name"
    ).fillna(0)


def write_monthly_partitions(transactions_df: DataFrame, path: str) -> DataFrame:
    """Write transactions partitioned by `transaction_month` and read them back. Null dates get their own partition."""
    month = coalesce(
        col("transaction_date").cast("string").substr(1, len("yyyy-MM")),
        lit(UNDATED_PARTITION),
    )
    return write_partitioned(
        transactions_df.withColumn("transaction_month", month),
        path,
        "transaction_month",
    )


def compute_monthly_totals(partitioned_df: DataFrame) -> DataFrame:
    """Compute the row count, date range and revenue per month from the output of `write_monthly_partitions`."""
    return partitioned_df.groupBy("transaction_month").agg(
        count("*").alias("row_count"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        sum_money("net_amount").alias("net_revenue"),
    )


def publish_dashboard(
    campaigns_df: DataFrame,
    events_df: DataFrame,
    transactions_df: DataFrame,
    out_dir: str,
    channels: Sequence[str] | None = None,
    segments: Sequence[str] | None = None,
) -> DataFrame:
    """Write the five dashboard datasets as CSV and Parquet, and return control totals for the written data.

    The fact tables are read once and materialized as a snapshot at campaign grain. All five datasets derive from
    that snapshot, so they stay consistent even if the sources change during the run.
    """
    totals_df = materialize(
        dashboard.compute_filtered_totals(
            campaigns_df, events_df, transactions_df, channels, segments
        ),
        "dashboard",
    )
    datasets = {
        "kpi_summary": dashboard.kpi_summary(totals_df),
        "revenue_ranking": dashboard.revenue_ranking(totals_df),
        "roas_vs_target": dashboard.roas_vs_target(totals_df),
        "funnel_progression": dashboard.funnel_progression(totals_df),
        "target_performance": dashboard.target_performance(totals_df),
    }
    written_dfs = write_csv_and_parquet(datasets, out_dir)

    revenue = sum_money("net_revenue").alias("net_revenue")
    is_overall_sent = col("campaign_id").isNull() & (col("stage") == "sent")
    control_aggs = {
        "kpi_summary": [revenue, F.sum("customers_sent").alias("customers_sent")],
        "revenue_ranking": [revenue],
        "roas_vs_target": [revenue],
        "funnel_progression": [
            F.sum(when(is_overall_sent, col("stage_count"))).alias("customers_sent")
        ],
        "target_performance": [],
    }
    control_totals = {
        name: written_dfs[name].agg(count("*").alias("row_count"), *aggs)
        for name, aggs in control_aggs.items()
    }
    return union_labelled(control_totals, "dataset")
