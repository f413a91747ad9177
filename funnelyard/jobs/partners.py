"""Ingest partner deliveries, isolating invalid files so that they do not block other deliveries."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, col

from funnelyard.jobs.prepare import Preparation
from funnelyard.operators.joins import skew_join
from funnelyard.sources.files import write_csv, write_parquet
from funnelyard.sources.landing import DATASETS
from funnelyard.sources.screening import OK, ValidatedFiles
from funnelyard.sources.status import replacing


def load_transactions(files_df: DataFrame, folder: str) -> DataFrame:
    """Replace `<folder>/transactions` with the records of all sound transaction files, whatever their layouts.

    The other transaction files are listed with their verdicts in `<folder>/skipped_files`.
    """
    validated = ValidatedFiles(
        files_df.filter(col("dataset") == "transactions"), ["transactions"]
    )
    is_valid = col("verdict") == OK
    with replacing(files_df.sparkSession, folder):
        write_csv(
            validated.verdicts.filter(~is_valid).select("file_path", "verdict"),
            f"{folder}/skipped_files",
        )
        records_df = validated.records(
            "transactions", validated.verdicts.filter(is_valid)
        )
        return write_parquet(records_df, f"{folder}/transactions")


def prepare_deliveries(files_df: DataFrame, job: Preparation) -> DataFrame:
    """Publish the report from deliveries whose files are all valid, and return each file's validation result.

    Files from rejected deliveries are written unchanged to `rejected_files` in the output folder. The results of the
    six key checks on the accepted records are written to `key_checks`. Nothing is published unless all six pass.
    """
    validated = ValidatedFiles(files_df)
    folder = job.out_dir
    deliveries_df = validated.verdicts.groupBy("delivery_id").agg(
        bool_and(col("verdict") == OK).alias("accepted")
    )
    results_df = write_parquet(
        skew_join(validated.verdicts, deliveries_df, ["delivery_id"]),
        f"{folder}/verdicts",
    )
    rejected_df = results_df.filter(~col("accepted")).select("file_path", "verdict")
    write_parquet(files_df.join(rejected_df, "file_path"), f"{folder}/rejected_files")
    checks_df = job.run_gated(
        {
            name: validated.records(name, results_df.filter("accepted"))
            for name in DATASETS
        }
    )
    write_csv(checks_df, f"{folder}/key_checks", single_file=True)
    return results_df
