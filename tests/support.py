"""Helpers for building small tables and comparing results."""

import datetime
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from funnelyard import schemas

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def day(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def at(text: str) -> datetime.datetime:
    return datetime.datetime.fromisoformat(text)


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Return the rows as sorted tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or only the given columns, as tuples ordered by `sort_rows`."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(
        zip(*(column.to_pylist() for column in table.columns), strict=True)
    )


def read_source_rows(data_dir: str, table_name: str) -> list[tuple]:
    """Read a source table's rows without Spark."""
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def write_table(path: Path, table_name: str, rows: Iterable[Sequence]) -> None:
    """Write literal rows of a source table as one Parquet file."""
    schema = schemas.TABLES[table_name]
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_dataset(data_dir: Path, **tables: Iterable[Sequence]) -> str:
    """Create a data directory from literal rows. Omitted tables are written empty."""
    for table_name in schemas.TABLES:
        write_table(
            data_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(data_dir)


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    """Run SQL with in-process DuckDB against the tables in a data directory."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal columns, types and rows, ignoring row order. Doubles may differ by floating-point summation error."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda field: field.type == "double")
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        if actual[name].type == "double":
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-10, atol=1e-9, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), f"values differ in {name}"


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    assert_same_table(actual, run_duckdb(sql, data_dir))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_executed_scans(df: DataFrame) -> int:
    """Execute a DataFrame and count the file scans in its final plan, after exchange reuse."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0].count("FileScan")


def get_file_mtimes(directory: Path) -> dict[Path, int]:
    """Map every file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


def parse_query_docs() -> dict[str, list[str]]:
    """Parse each query's purpose, options and columns from docs/queries.md."""
    lines = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = (
        [cell.strip(" `") for cell in line.strip("|").split("|")]
        for line in lines
        if line.startswith("| `")
    )
    return {name: cells for name, *cells in rows}
