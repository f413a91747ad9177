"""Read XLSX workbooks into a single typed DataFrame. Each task parses the workbooks in its own partition."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, format_string, lit, when
from pyspark.sql.types import StructField, StructType

from funnelyard.functions.dates import add_days, parse_date, parse_timestamp
from funnelyard.functions.labels import any_of
from funnelyard.operators.frames import assert_rows
from funnelyard.schemas import DATE_COLUMNS, DOUBLE
from funnelyard.sources.sheet_cells import ROW_SCHEMA, read_sheets

# Excel date serials count days from this epoch (1,462 days later in the 1904 date system), up to 9999-12-31.
EXCEL_EPOCH = "1899-12-30"
EPOCH_1904_OFFSET_DAYS = 1_462
MAX_DATE_SERIAL = 2_958_465


def read_workbooks(
    files_df: DataFrame,
    schema: StructType,
    sheet: int = 0,
    date_format: str | None = None,
) -> DataFrame:
    """Read the sheet at tab index `sheet` from every workbook in `files_df` (`file_path`, `file_bytes`).

    Row 1 is the header and must contain the columns of `schema`, in any order. Every later non-empty row is
    returned with its `file_path` and `sheet_row`. Invalid dates become null. An unreadable workbook, a missing
    column or text in a numeric column fails the job with an error that names the file. If `date_format` is
    set, dates stored as text are parsed with it and may include a time.
    """
    parse_sheets = partial(read_sheets, columns=schema.names, sheet=sheet)
    rows_df = files_df.select("file_path", "file_bytes").mapInArrow(
        parse_sheets, ROW_SCHEMA
    )
    cells = [(field, col("cells")[position]) for position, field in enumerate(schema)]
    has_type_mismatch = any_of(
        cell["kind"].eqNullSafe("text")
        for field, cell in cells
        if field.dataType == DOUBLE
    )
    message = format_string(
        "text in a number column of %s, row %d", "file_path", "sheet_row"
    )
    date_format_col = lit(date_format) if date_format else None
    return assert_rows(rows_df, ~has_type_mismatch, message).select(
        "file_path",
        "sheet_row",
        *(
            cast_cell(field, cell, date_format_col).alias(field.name)
            for field, cell in cells
        ),
    )


def cast_cell(field: StructField, cell: Column, date_format: Column | None) -> Column:
    """Cast a cell's value to its column's type, returning null if the cast fails."""
    kind, value = cell["kind"], cell["value"]
    if field.name not in DATE_COLUMNS:
        return value.try_cast(field.dataType)
    serial = value.try_cast("double") + when(kind == "days_1900", 0).when(
        kind == "days_1904", EPOCH_1904_OFFSET_DAYS
    )
    date_from_serial = when(
        (serial >= 0) & (serial < MAX_DATE_SERIAL + 1),
        add_days(lit(EXCEL_EPOCH).cast("date"), serial),
    )
    date_from_text = (
        parse_date(value)
        if date_format is None
        else parse_timestamp(value, date_format).cast("date")
    )
    return when(kind == "text", date_from_text).otherwise(date_from_serial)
