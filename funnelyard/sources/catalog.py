"""Register tables and views in the Spark SQL catalog."""

from collections.abc import Mapping
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelyard.errors import FunnelyardError
from funnelyard.filesystem import qualify_path
from funnelyard.sources.files import write_parquet
from funnelyard.sources.status import BlueGreenFolder
from funnelyard.workspace import run_concurrently


def register_temp_views(tables: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views, replacing existing views with the same names."""
    for name, table in tables.items():
        table.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, statement: str | Path) -> DataFrame:
    """Run one Spark SQL statement, given as a string or as the path of a UTF-8 file."""
    return spark.sql(
        statement.read_text(encoding="utf-8")
        if isinstance(statement, Path)
        else statement
    )


def create_view(
    spark: SparkSession, name: str, query: str, temporary: bool = True
) -> DataFrame:
    """Create or replace a view. It stores only the query text, so it reflects reloaded tables."""
    run_sql(
        spark,
        f"CREATE OR REPLACE {'TEMPORARY ' if temporary else ''}VIEW {name} AS\n{query}",
    )
    return spark.table(name)


class Warehouse:
    """A catalog database of external Parquet tables stored in the active slot of a `BlueGreenFolder` at `folder`."""

    def __init__(self, spark: SparkSession, folder: str, database: str):
        if not database.isidentifier():
            raise ValueError(f"not a database name: {database!r}")
        self.spark = spark
        # The catalog would resolve a relative path against its own default location.
        self.folder = qualify_path(spark, folder)
        self.database = database
        self._sides = BlueGreenFolder(spark, self.folder)

    def qualified(self, name: str) -> str:
        """Return the database-qualified SQL name of a table or view."""
        return f"`{self.database}`.`{name}`"

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self.qualified(name))

    def replace_tables(self, tables: Mapping[str, DataFrame]) -> None:
        """Create or fully replace tables.

        The catalog is updated only after all tables are fully written, so queries keep reading the
        previous versions during the write or if it is interrupted.
        """
        with self._sides.replacing() as slot_path:
            writes = (
                partial(write_parquet, df, f"{slot_path}/{name}")
                for name, df in tables.items()
            )
            written_dfs = run_concurrently(self.spark, writes)
        self._point_at(
            slot_path,
            {name: df.schema for name, df in zip(tables, written_dfs, strict=True)},
        )

    def attach_tables(self, *names: str) -> None:
        """Register tables fully written by an earlier session, for catalogs that do not persist across sessions."""
        slot_path = self._sides.current()
        if slot_path is None:
            raise FunnelyardError(
                f"{self.folder} holds no complete set of tables; run its job to the end"
            )
        self._point_at(
            slot_path,
            {
                name: self.spark.read.parquet(f"{slot_path}/{name}").schema
                for name in names
            },
        )

    def _point_at(self, slot_path: str, schemas: Mapping[str, StructType]) -> None:
        catalog = self.spark.catalog
        run_sql(
            self.spark,
            f"CREATE DATABASE IF NOT EXISTS `{self.database}` LOCATION {_quote_sql_string(self.folder)}",
        )
        for name, schema in schemas.items():
            table = self.qualified(name)
            location = f"{slot_path}/{name}"
            if catalog.tableExists(table):
                if catalog.getTable(table).tableType != "EXTERNAL":
                    raise FunnelyardError(
                        f"{table} exists and is not one of this job's tables"
                    )
                if self.table(name).schema == schema:
                    run_sql(
                        self.spark,
                        f"ALTER TABLE {table} SET LOCATION {_quote_sql_string(location)}",
                    )
                    continue
                # Dropping an external table removes only its catalog entry, not its data files.
                run_sql(self.spark, f"DROP TABLE {table}")
            catalog.createTable(table, location, "parquet", schema)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
