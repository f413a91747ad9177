"""Column expressions for id formatting, conditional labels and small literal lookups."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, format_string, lit, raise_error, when

from funnelyard.functions import ColumnOrName, as_column


def format_id(prefix: str, number: ColumnOrName, width: int) -> Column:
    """Format a number as a prefixed, zero-padded id. Numbers longer than `width` digits are not truncated."""
    return when(
        as_column(number).isNotNull(),
        format_string(f"%s%0{width}d", lit(prefix), number),
    )


def map_lookup(
    key: ColumnOrName, mapping: Mapping[str, Any], strict: bool = False
) -> Column:
    """Look up a key in `mapping`. An unknown key returns null, or fails the job if `strict` is set."""
    key = as_column(key)
    value = coalesce(*(when(key == k, lit(v)) for k, v in mapping.items()), lit(None))
    if strict:
        return coalesce(value, raise_error(format_string("no entry for key '%s'", key)))
    return value


def first_matching_label(
    conditions: Mapping[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or `otherwise` if none match."""
    (first_label, condition), *rest = conditions.items()
    case_expr = when(condition, first_label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def is_true(flag: ColumnOrName) -> Column:
    """Return a boolean column with nulls treated as false."""
    return coalesce(flag, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty iterable evaluates to false."""
    return reduce(or_, conditions, lit(False))
