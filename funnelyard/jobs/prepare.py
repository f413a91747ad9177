"""Main ETL job: load raw files into validated tables, create a SQL view and export the curated campaign report.

Within the output folder, the four source tables are stored in `tables` and the report is written to both
`curated/campaign_performance.csv` and `curated/campaign_performance.parquet`.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from funnelyard.errors import KeyValidationError
from funnelyard.functions.dates import parse_date_columns
from funnelyard.functions.numbers import sum_money
from funnelyard.operators.frames import inline_table, union_labelled
from funnelyard.plans.performance.campaigns import (
    VIEW_NAME,
    format_performance_report,
    build_performance_view_sql,
)
from funnelyard.plans.quality import quarantine
from funnelyard.plans.quality.checks import PRIMARY_KEYS, require_valid_keys
from funnelyard.schemas import DATE_COLUMNS
from funnelyard.sources.catalog import Warehouse, create_view
from funnelyard.sources.files import (
    write_csv,
    write_csv_and_parquet,
    write_parquet,
    write_single_files,
)
from funnelyard.sources.landing import LandingZone, LandingFolder
from funnelyard.workspace import run_concurrently, materialize

logger = logging.getLogger(__name__)

DEFAULT_DATABASE = "marketing"

Tables = Mapping[str, DataFrame]


class Preparation:
    """Load, validate and publish the source tables to an output folder and catalog database.

    `tables` arguments always map `customers`, `campaigns`, `campaign_events` and `transactions` to their DataFrames.
    Date columns may be parsed or still strings. With `single_files`, each report format is written as a single file
    instead of a folder of part files.
    """

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        database: str = DEFAULT_DATABASE,
        single_files: bool = False,
    ):
        self.spark = spark
        self.single_files = single_files
        self.out_dir = out_dir
        self.warehouse = Warehouse(spark, f"{out_dir}/tables", database)

    def run(self, landing: LandingZone, with_quarantine: bool = False) -> DataFrame:
        """Load the raw files, publish the report and return it as written.

        `with_quarantine` quarantines rows with invalid keys. A malformed file fails the job in either mode.
        """
        if with_quarantine:
            return self.run_with_quarantine(self._staged(landing))
        self.load(landing)
        return self.publish()

    def run_gated(self, tables: Tables) -> DataFrame:
        """Publish only if all six key checks pass. Return the check results instead of raising on violations."""
        try:
            violations, published = self.store(tables), True
        except KeyValidationError as exc:
            logger.warning("nothing is published: %s", exc)
            violations, published = exc.violations, False
        else:
            self.publish()
        check_results = [
            (name, count, count == 0, published) for name, count in violations.items()
        ]
        schema = (
            "check_name string, violations bigint, passed boolean, published boolean"
        )
        return inline_table(self.spark, check_results, schema)

    def run_with_quarantine(self, tables: Tables) -> DataFrame:
        """Publish the report from unvalidated sources, excluding rows that would fail the key checks.

        Invalid rows are written to `quarantine` with their table name and reason. `row_accounting` reconciles the
        row counts, showing that every input row was kept, quarantined or dropped as a duplicate.
        """
        flagged = quarantine.flag_rows_for_quarantine(tables)
        valid_tables = {name: quarantine.kept_rows(df) for name, df in flagged.items()}

        def write_quarantine() -> None:
            invalid_df = write_parquet(
                quarantine.quarantined_rows(flagged), f"{self.out_dir}/quarantine"
            )
            write_csv(
                quarantine.row_accounting(flagged, invalid_df),
                f"{self.out_dir}/row_accounting",
                single_file=True,
            )

        run_concurrently(
            self.spark, [lambda: self.store(valid_tables), write_quarantine]
        )
        return self.publish()

    def load(self, landing: LandingZone) -> None:
        """Overwrite the stored tables from the raw files. If any file is malformed, the tables are left unchanged."""
        self.store(self._staged(landing))

    def store(self, tables: Tables) -> dict[str, int]:
        """Run the six key checks, then overwrite the stored tables. On `KeyValidationError`, nothing is changed."""
        violations = require_valid_keys(tables)
        logger.info(
            "all key checks passed; replacing the tables in %s", self.warehouse.folder
        )
        self.warehouse.replace_tables(
            {name: parse_date_columns(tables[name]) for name in PRIMARY_KEYS}
        )
        return violations

    def publish(self) -> DataFrame:
        """Recreate the view of unrounded metrics over the stored tables and export the curated report."""
        logger.info("exporting the curated report to %s/curated", self.out_dir)
        report_df = format_performance_report(
            materialize(self.publish_view(), VIEW_NAME)
        )
        folder = f"{self.out_dir}/curated"
        if self.single_files:
            return write_single_files(report_df, folder, VIEW_NAME)
        return write_csv_and_parquet({VIEW_NAME: report_df}, folder)[VIEW_NAME]

    def publish_view(self) -> DataFrame:
        """Replace the `campaign_performance` view in the database."""
        query = build_performance_view_sql(self.warehouse.qualified, unique_ids=True)
        return create_view(
            self.spark, self.warehouse.qualified(VIEW_NAME), query, temporary=False
        )

    def reopen(self) -> None:
        """Register the tables and view from a previous run in this session's catalog."""
        self.warehouse.attach_tables(*PRIMARY_KEYS)
        self.publish_view()

    def control_totals(self) -> DataFrame:
        """Return each stored table's row count, null date count and, for transactions, total net amount."""

        def compute_totals(df: DataFrame) -> DataFrame:
            null_date_counts = (
                count_if(col(name).isNull())
                for name in df.columns
                if name in DATE_COLUMNS
            )
            net_amount_sum = (
                sum_money("net_amount")
                if "net_amount" in df.columns
                else lit(None).cast("double")
            )
            return df.agg(
                F.count("*").alias("row_count"),
                sum(null_date_counts, lit(0).cast("long")).alias("null_dates"),
                net_amount_sum.alias("net_amount_sum"),
            )

        return union_labelled(
            {name: compute_totals(self.warehouse.table(name)) for name in PRIMARY_KEYS},
            "table_name",
        )

    def _staged(self, landing: LandingZone) -> Tables:
        """Fully parse the files once and stage them as Parquet in the shared scratch folder for validation."""
        tables = landing.tables()
        staged_dfs = run_concurrently(
            self.spark, [partial(materialize, df, name) for name, df in tables.items()]
        )
        return dict(zip(tables, staged_dfs, strict=True))


def prepare_folder(
    spark: SparkSession,
    raw_dir: str,
    out_dir: str,
    database: str = DEFAULT_DATABASE,
    with_quarantine: bool = False,
) -> DataFrame:
    """Run the main job on the raw files in `raw_dir` and write the results to `out_dir`."""
    return Preparation(spark, out_dir, database).run(
        LandingFolder(spark, raw_dir), with_quarantine
    )
