"""Parse and validate partner files, tolerating schema drift and corrupt files without failing the job.

Columns are matched by exact name, in any order. Extra columns are kept as strings in `extra_names` and
`extra_values`, and dates are parsed with the sender's `date_format`. Each file is validated independently.
"""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_position,
    arrays_overlap,
    coalesce,
    col,
    count_if,
    explode_outer,
    from_json,
    get,
    is_valid_utf8,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    split,
    struct,
    when,
    zip_with,
)
from pyspark.sql.types import StructType

from funnelyard import schemas
from funnelyard.functions import alias_columns
from funnelyard.functions.dates import parse_timestamp
from funnelyard.functions.labels import any_of, is_true
from funnelyard.functions.records import (
    split_csv_fields,
    split_csv_records,
    decode_file_content,
    is_blank,
    parse_json_record,
    try_cast_field,
)
from funnelyard.operators.frames import union_all, with_column_no_pushdown
from funnelyard.operators.joins import skew_join
from funnelyard.sources.landing import DATASETS
from funnelyard.sources.sheet_cells import LISTED_ROW_SCHEMA, list_sheets
from funnelyard.sources.workbooks import cast_cell
from funnelyard.workspace import run_concurrently, materialize

OK, UNKNOWN_DATASET = "ok", "unknown_dataset"
# In priority order: a file's `verdict` is the first error type that applies to any of its rows.
ERROR_TYPES = ("unreadable", "bad_header", "bad_record")


class ValidatedFiles:
    """The files of the given `datasets`, parsed once and materialized to shared storage.

    `verdicts` has one row per file, with its validation result (`verdict`) and, if valid, its `record_count`.
    """

    def __init__(self, files: DataFrame, datasets: Sequence[str] = DATASETS):
        parsed_dfs = [
            _READERS[name](files.filter(col("dataset") == name)) for name in datasets
        ]
        staged_dfs = run_concurrently(
            files.sparkSession,
            [partial(materialize, df, "screened") for df in parsed_dfs],
        )
        self._rows = dict(zip(datasets, staged_dfs, strict=True))
        file_results = union_all(
            df.select("file_path", "fault", "is_record") for df in staged_dfs
        ).groupBy("file_path")
        file_results = file_results.agg(
            coalesce(get(lit(list(ERROR_TYPES)), F.min("fault")), lit(OK)).alias(
                "verdict"
            ),
            when(F.min("fault").isNull(), count_if("is_record")).alias("record_count"),
        )
        validated_df = files.select("file_path", "delivery_id", "dataset").join(
            file_results, "file_path", "left"
        )
        self.verdicts = materialize(
            validated_df.fillna({"verdict": UNKNOWN_DATASET}), "verdicts"
        )

    def records(self, dataset: str, files: DataFrame) -> DataFrame:
        """Return the typed records of the given files, each with its `file_path`."""
        records_df = self._rows[dataset].filter("is_record").drop("fault", "is_record")
        return skew_join(
            records_df, files.select("file_path"), ["file_path"], "left_semi"
        )


def _build_validation_rows(
    df: DataFrame,
    error_conditions: Sequence[Column],
    is_record: Column,
    values: Mapping[str, Column],
    fields: Column,
) -> DataFrame:
    """Select each row's error code, typed values and extra fields.

    `error_conditions` has one condition per entry in `ERROR_TYPES`. `fields` holds every field's `key` and string `value`.
    """
    error_code = coalesce(
        *(when(condition, index) for index, condition in enumerate(error_conditions))
    )
    extra_fields = sort_array(
        F.filter(fields, lambda field: ~field["key"].isin(*values))
    )
    df = df.select(
        "file_path",
        *alias_columns(
            {
                "fault": error_code,
                "is_record": is_record,
                **values,
                "extras": extra_fields,
            }
        )
    )
    return df.withColumns(
        {"extra_names": col("extras.key"), "extra_values": col("extras.value")}
    ).drop("extras")


def _is_valid_utf8() -> Column:
    return is_valid_utf8(col("file_bytes").cast("string"))


def _has_bad_header(schema: StructType) -> Column:
    has_required_columns = size(array_except(lit(schema.names), "header")) == 0
    return ~is_true(
        has_required_columns & (size(array_distinct("header")) == size("header"))
    )


def _get_field_by_header(name: str, fields_column: str) -> Column:
    return get(fields_column, array_position("header", name).cast("int") - 1)


def _zip_with_header(values: Column) -> Column:
    def to_entry(name: Column, value: Column) -> Column:
        return struct(name.alias("key"), coalesce(value, lit("")).alias("value"))

    return zip_with("header", values, to_entry)


def _read_csv(files: DataFrame, schema: StructType) -> DataFrame:
    files = with_column_no_pushdown(
        files,
        "records",
        when(_is_valid_utf8(), split_csv_records(decode_file_content("file_bytes"))),
    )
    header_record = get("records", 0)
    data_records = F.slice("records", 2, size("records"))
    files = with_column_no_pushdown(
        files,
        "header",
        coalesce(split_csv_fields(header_record), split(header_record, ",")),
    )
    files = files.withColumns(
        {
            "unreadable": col("records").isNull(),
            "misquoted": split_csv_fields(header_record).isNull(),
        }
    )
    df = with_column_no_pushdown(
        files.withColumn("record", explode_outer(data_records)),
        "fields",
        split_csv_fields("record"),
    )
    df = df.withColumns(
        {
            name: nullif(_get_field_by_header(name, "fields"), lit(""))
            for name in schema.names
        }
    )

    values = {
        field.name: try_cast_field(field.name, field.dataType) for field in schema
    }
    has_cast_error = any_of(
        col(name).isNotNull() & value.isNull() for name, value in values.items()
    )
    is_record = col("record").isNotNull()
    is_malformed = (
        col("misquoted")
        | has_cast_error
        | (is_record & ~size("fields").eqNullSafe(size("header")))
    )
    values |= {
        name: parse_timestamp(name, "date_format")
        for name in values
        if name in schemas.DATE_COLUMNS
    }
    error_conditions = [col("unreadable"), _has_bad_header(schema), is_malformed]
    return _build_validation_rows(
        df, error_conditions, is_record, values, _zip_with_header(col("fields"))
    )


def _read_event_files(files: DataFrame) -> DataFrame:
    lines = F.filter(
        split(decode_file_content("file_bytes"), "[\r\n]"), lambda line: ~is_blank(line)
    )
    line = explode_outer(when(_is_valid_utf8(), lines)).alias("line")
    df = with_column_no_pushdown(files, "is_text", _is_valid_utf8()).select(
        "file_path", "is_text", line
    )
    df = with_column_no_pushdown(
        df, "record", parse_json_record("line", schemas.EVENTS)
    )
    is_record = col("line").isNotNull()
    is_malformed = is_record & ~is_true(
        ~arrays_overlap("record.mistyped", lit(list(schemas.STAGES)))
    )
    values = {name: col("record.values")[name] for name in schemas.EVENTS.names}
    fields = map_entries(from_json("line", "map<string, string>"))
    return _build_validation_rows(
        df, [~col("is_text"), lit(False), is_malformed], is_record, values, fields
    )


def _read_campaign_workbooks(files: DataFrame) -> DataFrame:
    df = files.select("file_path", "file_bytes").mapInArrow(
        list_sheets, LISTED_ROW_SCHEMA
    )
    df = df.join(files.select("file_path", "date_format"), "file_path")
    df = df.withColumns(
        {name: _get_field_by_header(name, "cells") for name in schemas.CAMPAIGNS.names}
    )
    values = {
        field.name: cast_cell(field, col(field.name), col("date_format"))
        for field in schemas.CAMPAIGNS
    }
    numeric_columns = (
        field.name for field in schemas.CAMPAIGNS if field.dataType == schemas.DOUBLE
    )
    has_type_mismatch = any_of(col(name)["kind"] == "text" for name in numeric_columns)
    error_conditions = [
        col("header").isNull(),
        _has_bad_header(schemas.CAMPAIGNS),
        has_type_mismatch,
    ]
    return _build_validation_rows(
        df,
        error_conditions,
        col("cells").isNotNull(),
        values,
        _zip_with_header(col("cells.value")),
    )


_READERS = {
    "customers": partial(_read_csv, schema=schemas.CUSTOMERS),
    "campaigns": _read_campaign_workbooks,
    "campaign_events": _read_event_files,
    "transactions": partial(_read_csv, schema=schemas.TRANSACTIONS),
}
