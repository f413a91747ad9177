"""Full-scan schema inference for text files in the landing zone, for loads without an explicit schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bool_and,
    coalesce,
    col,
    format_string,
    from_json,
    inline,
    lit,
    lower,
    map_entries,
    reverse,
    size,
    struct,
    transform,
    when,
    zip_with,
)

from funnelyard.functions.labels import first_matching_label
from funnelyard.functions.numbers import zero_fill
from funnelyard.functions.records import (
    NUMBER_PATTERN,
    is_json_object,
    get_json_type,
    blank_json_strings,
)
from funnelyard.operators.frames import (
    add_up,
    assert_rows,
    union_labelled,
    with_column_no_pushdown,
)
from funnelyard.sources.landing import LandingZone, split_csv_files

_RECORD_MARKER = "record"


def infer_schemas(
    landing: LandingZone, csv_datasets: Sequence[str], json_datasets: Sequence[str]
) -> DataFrame:
    """Return one row per dataset and column found in any file, with its narrowest type and non-null and null counts.

    The type is the first of boolean, bigint, double and string that fits every non-null value. Files
    may have different columns: a missing column counts as null.
    """
    cells = {name: _extract_csv_cells(landing.files(name)) for name in csv_datasets}
    cells |= {name: _extract_json_cells(landing.lines(name)) for name in json_datasets}
    type_counts = add_up(
        union_labelled(cells, "dataset"), ["dataset", "column_name", "kind"]
    )

    def all_types_in(*allowed_types: str) -> Column:
        return bool_and(col("kind").isin(*allowed_types))

    type_conditions = {
        "boolean": all_types_in("boolean"),
        "bigint": all_types_in("bigint"),
        "double": all_types_in("bigint", "double"),
    }
    column_stats = type_counts.groupBy("dataset", "column_name").agg(
        first_matching_label(type_conditions, otherwise="string").alias(
            "inferred_type"
        ),
        zero_fill(F.sum(when(col("kind").isNotNull(), col("count")))).alias(
            "filled_values"
        ),
    )
    is_record_count = col("column_name").isNull()
    record_count = F.max(when(is_record_count, col("filled_values"))).over(
        Window.partitionBy("dataset")
    )
    return column_stats.withColumn(
        "null_values", zero_fill(record_count) - col("filled_values")
    ).filter(~is_record_count)


def _cell(name: Column, value_type: Column) -> Column:
    return struct(name.alias("column_name"), value_type.alias("kind"))


def _explode_with_record_marker(cells: Column, is_record: Column) -> Column:
    """Explode a record's cells into rows, adding a marker with a null name so the same aggregation counts records."""
    return inline(
        array_append(
            cells, _cell(lit(None).cast("string"), when(is_record, _RECORD_MARKER))
        )
    )


def _extract_csv_cells(files: DataFrame) -> DataFrame:
    def infer_cell_type(name: Column, raw_value: Column) -> Column:
        type_conditions = {
            "boolean": lower(raw_value).isin("true", "false"),
            "string": (raw_value != "") & ~raw_value.rlike(NUMBER_PATTERN),
            "bigint": when(
                raw_value.rlike(r"\A[+-]?\d+\z"), raw_value.try_cast("bigint")
            ).isNotNull(),
            "double": raw_value != "",
        }
        return _cell(name, first_matching_label(type_conditions))

    cells = zip_with("header", coalesce("fields", array()), infer_cell_type)
    records = split_csv_files(files)
    return records.select(
        _explode_with_record_marker(cells, col("fields").isNotNull()),
        lit(1).alias("count"),
    )


def _extract_json_cells(lines: DataFrame) -> DataFrame:
    """Extract each JSON field's name and type. Lines that differ only in string values are grouped and parsed once."""

    def infer_cell_type(entry: Column) -> Column:
        json_type = get_json_type(entry["value"])
        type_conditions = {
            "boolean": json_type == "BOOLEAN",
            "bigint": json_type == "BIGINT",
            "double": json_type.rlike(r"\A(?:DOUBLE|DECIMAL)"),
            "string": json_type.isNotNull(),
        }
        return _cell(entry["key"], first_matching_label(type_conditions))

    line_counts = lines.groupBy(
        "file_path", blank_json_strings("line").alias("line")
    ).count()
    parsed_map = when(is_json_object("line"), from_json("line", "map<string, variant>"))
    parsed_df = with_column_no_pushdown(line_counts, "entries", map_entries(parsed_map))
    entries = col("entries")
    error_message = format_string("malformed line in %s: %.200s", "file_path", "line")
    reversed_keys = reverse(entries["key"])
    last_entry_per_key = F.filter(
        reverse(entries),
        lambda entry, i: array_position(reversed_keys, entry["key"]) == i + 1,
    )
    fields = when(
        size(array_distinct(entries["key"])) == size(entries), entries
    ).otherwise(last_entry_per_key)
    cells = _explode_with_record_marker(transform(fields, infer_cell_type), lit(True))
    return assert_rows(parsed_df, entries.isNotNull(), error_message).select(
        cells, "count"
    )
