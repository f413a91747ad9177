"""Column profiling for null counts, cardinality and skew, in a single pass over each table."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructField

from funnelyard import schemas
from funnelyard.functions.numbers import sum_where
from funnelyard.operators.frames import inline_table, union_all


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's row, null and exact distinct counts, top value frequency and maximum string length."""
    columns = [
        (name, field) for name, table in tables.items() for field in table.schema
    ]
    structs_by_table = {name: [] for name in tables}
    for column_index, (name, field) in enumerate(columns):
        structs_by_table[name].append(_encode_value(column_index, field))
    unpivoted = union_all(
        table.select(inline(array(*structs_by_table[name])))
        for name, table in tables.items()
    )

    is_not_null = col("text").isNotNull() | col("number").isNotNull()
    count_columns = ["row_count", "null_count", "distinct_count", "top_count"]
    column_stats = (
        unpivoted.groupBy("column_no", "text", "number")
        .count()
        .groupBy("column_no")
        .agg(
            F.sum("count").alias("row_count"),
            sum_where(~is_not_null, "count").alias("null_count"),
            count_if(is_not_null).alias("distinct_count"),
            F.max(when(is_not_null, col("count"))).alias("top_count"),
            F.max(length("text")).alias("length"),
        )
    )
    column_metadata = inline_table(
        unpivoted.sparkSession,
        [
            (column_index, name, field.name, field.dataType == schemas.STRING)
            for column_index, (name, field) in enumerate(columns)
        ],
        "column_no int, table_name string, column_name string, is_text boolean",
    )
    max_length = when(col("is_text"), col("length")).alias("max_length")
    profile = column_metadata.join(column_stats, "column_no", "left").fillna(
        0, subset=count_columns
    )
    return profile.select("table_name", "column_name", *count_columns, max_length)


def _encode_value(column_index: int, field: StructField) -> Column:
    """Encode any value as a common struct. Booleans and doubles are stored as numbers, which are cheaper than strings."""
    value, null_lit = col(field.name), lit(None)
    text, number = (
        (null_lit, value)
        if field.dataType in (schemas.BOOLEAN, schemas.DOUBLE)
        else (value, null_lit)
    )
    return struct(
        lit(column_index).alias("column_no"),
        text.cast("string").alias("text"),
        number.cast("double").alias("number"),
    )
