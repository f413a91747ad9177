"""Parsing of manually entered dates, and TIMESTAMP_NTZ arithmetic that is independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_add,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    raise_error,
    regexp_replace,
    trunc,
    try_to_date,
    when,
    year,
)

from funnelyard.functions import ColumnOrName, as_column
from funnelyard.schemas import DATE_COLUMNS

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_YEAR_MONTH_DAY_PATTERN = r"\A(?!0000)\d{4}-\d\d?-\d\d?\z"

_YEAR = r"(?<year>(?!0000)\d{4})"
_MONTH = r"(?<month>\d\d?)"
_DAY = r"(?<day>\d\d?)"
_TIME_PATTERN = r"(?<time>(?:[ T](?:[01]\d|2[0-3])(?::[0-5]\d){1,2})?)"
# Supported input date formats and their regexes. The first entry is the default.
DATE_FORMATS = {
    "yyyy-M-d": f"{_YEAR}-{_MONTH}-{_DAY}",
    "d/M/yyyy": f"{_DAY}/{_MONTH}/{_YEAR}",
    "M/d/yyyy": f"{_MONTH}/{_DAY}/{_YEAR}",
    "d.M.yyyy": rf"{_DAY}\.{_MONTH}\.{_YEAR}",
    "yyyyMMdd": rf"(?=\d{{8}}){_YEAR}{_MONTH}{_DAY}",
}


def parse_date(
    text: ColumnOrName, pattern: str | None = None, strict: bool = False
) -> Column:
    """Parse a date in yyyy-M-d format, or with the given Spark datetime `pattern`.

    Invalid input, including a trailing time or padding, returns null, or fails the job if `strict` is set.
    """
    text = as_column(text)
    if pattern is None:
        date = when(text.rlike(_YEAR_MONTH_DAY_PATTERN), text.try_cast("date"))
    else:
        date = try_to_date(text, pattern)
    if strict:
        return coalesce(
            date, when(text.isNotNull(), raise_error(concat(lit("not a date: "), text)))
        )
    return date


def parse_timestamp(text: ColumnOrName, date_format: ColumnOrName) -> Column:
    """Parse a date as TIMESTAMP_NTZ using `date_format`, or the default format if that is not in `DATE_FORMATS`.

    The date may be followed by a space or T and then HH:mm or HH:mm:ss. Any other input, including an invalid
    calendar date, returns null.
    """

    def normalize(date_pattern: str) -> Column:
        regex = rf"\A{date_pattern}{_TIME_PATTERN}\z"
        return when(
            as_column(text).rlike(regex),
            regexp_replace(text, regex, "${year}-${month}-${day}${time}"),
        )

    (_, default_pattern), *other_formats = DATE_FORMATS.items()
    normalized = normalize(default_pattern)
    for name, date_pattern in other_formats:
        normalized = when(
            as_column(date_format) == name, normalize(date_pattern)
        ).otherwise(normalized)
    return normalized.try_cast("timestamp_ntz")


def parse_date_columns(df: DataFrame) -> DataFrame:
    """Parse any of a source table's date columns that are still strings."""
    string_date_cols = [
        name for name, dtype in df.dtypes if name in DATE_COLUMNS and dtype == "string"
    ]
    return df.withColumns({name: parse_date(name) for name in string_date_cols})


def add_days(date: ColumnOrName, days: ColumnOrName) -> Column:
    """Add a per-row number of days to a date."""
    return date_add(date, as_column(days).cast("int"))


def month_start(timestamp: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(as_column(timestamp).cast("date"), "month")


def calendar_months_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return 12 * (year(end) - year(start)) + month(end) - month(start)


def hour_start(timestamp: ColumnOrName) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. Avoids `date_trunc`, which converts through the session time zone."""
    midnight = as_column(timestamp).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(timestamp))


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of microseconds from `start` to `end`."""
    seconds = (as_column(end) - as_column(start)).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("long")


def epoch_micros(timestamp: ColumnOrName) -> Column:
    """Return the microseconds since the Unix epoch for a TIMESTAMP_NTZ interpreted as UTC."""
    return micros_between(expr(_EPOCH), timestamp)


def from_epoch_micros(micros: int) -> Column:
    """Convert epoch microseconds to a constant TIMESTAMP_NTZ expression that allows predicate pushdown."""
    return expr(_EPOCH) + interval(micros)


def interval(micros: int) -> Column:
    """Return a fixed-length interval literal, to add to a timestamp or compare with a timestamp difference."""
    return expr(f"INTERVAL {micros} MICROSECONDS")
