"""Column expressions. All use only built-in Spark functions and run in the JVM."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, as Spark's built-in functions do. A Column is returned unchanged."""
    return F.col(col) if isinstance(col, str) else col


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in `select` and `agg`."""
    return [column.alias(name) for name, column in columns.items()]
