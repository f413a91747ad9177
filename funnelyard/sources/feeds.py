"""Validate lines from external push feeds. Invalid lines are labelled and quarantined instead of failing the load."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, col, lit, size, trim, when

from funnelyard import schemas
from funnelyard.functions.dates import parse_date_columns
from funnelyard.functions.labels import any_of, first_matching_label, is_true
from funnelyard.functions.records import split_csv_fields, get_field, parse_json_record
from funnelyard.operators.frames import (
    repartition_small_input,
    union_all,
    with_column_no_pushdown,
)
from funnelyard.sources.files import write_parquet
from funnelyard.workspace import cached, run_concurrently

OK = "ok"
_AMOUNT_PATTERN = r"\A-?\d+(?:\.\d+)?\z"


def validate_event_lines(lines: DataFrame) -> DataFrame:
    """Validate each JSON line, adding a `verdict` and populating the event columns where it is `ok`."""
    parsed_df = with_column_no_pushdown(
        repartition_small_input(lines),
        "record",
        parse_json_record("raw_line", schemas.EVENTS),
    )
    values = {name: col(f"record.values.{name}") for name in schemas.EVENTS.names}
    error_conditions = {
        "malformed": col("record").isNull(),
        "wrong_type": size("record.mistyped") > 0,
        "missing_key": any_of(
            ~is_true(values[key] != "") for key in schemas.CONTACT_KEY
        ),
    }
    return _judge(parsed_df, error_conditions, values)


def validate_transaction_lines(lines: DataFrame) -> DataFrame:
    """Validate each CSV line, adding a `verdict` and populating the transaction columns where it is `ok`."""
    schema = schemas.TRANSACTIONS
    parsed_df = with_column_no_pushdown(
        repartition_small_input(lines), "fields", split_csv_fields("raw_line")
    )
    raw_values = {
        name: get_field("fields", position)
        for position, name in enumerate(schema.names)
    }
    amounts = [
        raw_values[field.name] for field in schema if field.dataType == schemas.DOUBLE
    ]
    error_conditions = {
        "malformed": ~array_size("fields").eqNullSafe(len(schema)),
        "header": raw_values["transaction_id"] == "transaction_id",
        "bad_amount": any_of(~amount.rlike(_AMOUNT_PATTERN) for amount in amounts),
        "missing_key": raw_values["transaction_id"].isNull(),
    }
    values = {
        field.name: raw_values[field.name].try_cast(field.dataType) for field in schema
    }
    return parse_date_columns(_judge(parsed_df, error_conditions, values))


def _judge(
    df: DataFrame, error_conditions: Mapping[str, Column], values: Mapping[str, Column]
) -> DataFrame:
    is_blank = ~is_true(trim("raw_line") != "")
    validated_df = df.withColumn(
        "verdict",
        first_matching_label({"blank": is_blank, **error_conditions}, otherwise=OK),
    )
    is_valid = col("verdict") == OK
    columns = [when(is_valid, value).alias(name) for name, value in values.items()]
    return validated_df.select(
        "line_id", "verdict", *columns, "raw_line", "received_at"
    )


def write_validated_lines(validated_df: DataFrame, folder: str) -> DataFrame:
    """Write valid lines as a typed table to `accepted`, and invalid lines unchanged to `quarantine`.

    Returns every line's `verdict` and typed columns, read back from the two outputs.
    """
    is_valid = col("verdict") == OK
    valid_df = validated_df.filter(is_valid).drop("verdict", "raw_line", "received_at")
    invalid_df = validated_df.filter(~is_valid).select(
        "line_id", "verdict", "raw_line", "received_at"
    )
    with cached(validated_df):
        accepted_df, quarantine_df = run_concurrently(
            validated_df.sparkSession,
            [
                lambda: write_parquet(valid_df, f"{folder}/accepted"),
                lambda: write_parquet(invalid_df, f"{folder}/quarantine"),
            ],
        )
    return union_all(
        [
            quarantine_df.select("line_id", "verdict"),
            accepted_df.withColumn("verdict", lit(OK)),
        ]
    )
