"""Read source files from the landing zone into typed DataFrames.

There are four datasets: `customers` and `transactions` (CSV with a header), `campaign_events`
(JSON Lines) and `campaigns` (XLSX). They are stored either in a `LandingFolder` or, one file per row, in
a `FileArchive`. Both apply the same rules: empty fields and invalid dates become null, while a header
mismatch, a wrong field count or a type mismatch fails the job.
"""

from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import urlparse

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    bool_or,
    coalesce,
    col,
    explode,
    explode_outer,
    format_string,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    to_json,
    url_decode,
)
from pyspark.sql.types import StructField, StructType

from funnelyard import schemas
from funnelyard.errors import FunnelyardError
from funnelyard.filesystem import qualify_uri, glob_recursive, glob_paths
from funnelyard.functions import alias_columns
from funnelyard.functions.dates import parse_timestamp, parse_date_columns
from funnelyard.functions.labels import any_of
from funnelyard.functions.records import (
    split_csv_fields,
    split_csv_records,
    get_field,
    decode_file_content,
    is_blank,
    parse_json_record,
    try_cast_field,
)
from funnelyard.operators.frames import (
    repartition_small_input,
    assert_rows,
    union_all,
    with_column_no_pushdown,
)
from funnelyard.sources.workbooks import read_workbooks

DATASETS = ("customers", "campaigns", "campaign_events", "transactions")

_EXTENSION_GLOB = "{csv,json,jsonl,xlsx}"
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnPruning": False,
}


class LandingZone(ABC):
    """Base class for source file locations. Each reader returns the source `file_path` as its first column.

    If `date_format` (one of `DATE_FORMATS`) is set, date strings are parsed with it and any time part is ignored.
    """

    date_format: str | None = None

    @abstractmethod
    def files(self, dataset: str) -> DataFrame:
        """Return one row per file, with `file_path` and `file_bytes`."""

    @abstractmethod
    def lines(self, dataset: str) -> DataFrame:
        """Return one row per non-blank line, with `file_path` and `line`."""

    @abstractmethod
    def csv_rows(self, dataset: str, header: Sequence[str]) -> DataFrame:
        """Return one row per CSV record, with `file_path` and a string column for each name in `header`."""

    def customers(self) -> DataFrame:
        return self._typed_csv("customers", schemas.CUSTOMERS)

    def transactions(self) -> DataFrame:
        return self._typed_csv("transactions", schemas.TRANSACTIONS)

    def campaigns(self) -> DataFrame:
        return read_workbooks(
            self.files("campaigns"), schemas.CAMPAIGNS, date_format=self.date_format
        )

    def events(self) -> DataFrame:
        parsed_df = with_column_no_pushdown(
            self.lines("campaign_events"),
            "record",
            parse_json_record("line", schemas.EVENTS),
        )
        has_valid_flags = ~arrays_overlap("record.mistyped", lit(list(schemas.STAGES)))
        message = format_string("malformed line in %s: %.200s", "file_path", "line")
        return assert_rows(parsed_df, has_valid_flags, message).select(
            "file_path", "record.values.*"
        )

    def tables(self) -> dict[str, DataFrame]:
        """Return the four datasets by name, without the file metadata columns."""
        return {
            "customers": self.customers().drop("file_path"),
            "campaigns": self.campaigns().drop("file_path", "sheet_row"),
            "campaign_events": self.events().drop("file_path"),
            "transactions": self.transactions().drop("file_path"),
        }

    def _typed_csv(self, dataset: str, schema: StructType) -> DataFrame:
        typed_columns = {
            field.name: try_cast_field(field.name, field.dataType) for field in schema
        }
        non_string_columns = [
            field.name for field in schema if field.dataType != schemas.STRING
        ]
        has_cast_error = any_of(
            col(name).isNotNull() & typed_columns[name].isNull()
            for name in non_string_columns
        )
        values_json = to_json(struct(*non_string_columns))
        message = format_string(
            "value of the wrong type in %s: %.200s", "file_path", values_json
        )
        validated_df = assert_rows(
            self.csv_rows(dataset, schema.names), ~has_cast_error, message
        )
        if self.date_format:
            date_columns = [
                name for name in schema.names if name in schemas.DATE_COLUMNS
            ]
            typed_columns |= {
                name: parse_timestamp(name, lit(self.date_format)).cast("date")
                for name in date_columns
            }
        return parse_date_columns(validated_df.withColumns(typed_columns))


@dataclass(frozen=True)
class LandingFolder(LandingZone):
    """A folder that holds each dataset as one file, `customers.csv`, or as a subfolder, `customers/`.

    Text files are read by Spark's own readers and may be of any size. With `files_per_batch`, the
    tables are streams that take in files as they arrive. With `by_name`, the columns of CSV files may come
    in any order, and further ones are kept as text, null for the files that lack them.
    """

    spark: SparkSession
    folder: str
    files_per_batch: int | None = None
    by_name: bool = False
    date_format: str | None = None

    def files(self, dataset: str, file_filter: Column | None = None) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        return self._read(dataset, "binaryFile", schema, file_filter).select(
            "file_path", col("content").alias("file_bytes")
        )

    def lines(self, dataset: str) -> DataFrame:
        return self._read(dataset, "text", "line string").filter(~is_blank("line"))

    def csv_rows(self, dataset: str, header: Sequence[str]) -> DataFrame:
        """Read CSV records, splitting each file across tasks unless it has multiline quoted fields.

        A stream cannot pre-scan files for such fields, so it always parses whole files.
        """
        if self.files_per_batch:
            return _parse_whole_csv_files(self.files(dataset), header)
        layouts = self._layouts(dataset, header)
        has_default_layout = ~col("_metadata.file_path").isin(
            [path for paths in layouts.values() for path in paths]
        )
        dfs = [self._split_file_rows(dataset, header, has_default_layout)]
        for (column_names, is_multiline), paths in layouts.items():
            file_filter = col("_metadata.file_path").isin(paths)
            if is_multiline:
                dfs.append(
                    _parse_whole_csv_files(
                        self.files(dataset, file_filter), column_names
                    )
                )
            else:
                dfs.append(self._split_file_rows(dataset, column_names, file_filter))
        return union_all(dfs)

    def campaigns(self) -> DataFrame:
        """Read the campaign plan from CSV files with a header if there are any, otherwise from workbooks."""
        if glob_paths(self.spark, f"{self.folder}/{{campaigns.csv,campaigns/*.csv}}"):
            return self._typed_csv("campaigns", schemas.CAMPAIGNS)
        return super().campaigns()

    def _layouts(
        self, dataset: str, header: Sequence[str]
    ) -> dict[tuple[tuple[str, ...], bool], list[str]]:
        """Group the files that need a separate reader by column names and whether they have multiline fields.

        This collects no more paths to the driver than Spark's own file listing already holds.
        """
        line = col("line")
        expected_header = lit(list(header))
        has_unclosed_quote = line.contains('"') & (
            regexp_count(line, lit('"')) % 2 == 1
        )
        lines_df = self._scan(dataset, "text", "line string").select(
            col("_metadata.file_path").alias("path"),
            struct("_metadata.file_block_start", monotonically_increasing_id()).alias(
                "place"
            ),
            "line",
        )
        column_names = (
            coalesce(split_csv_fields(min_by(line, "place")), expected_header)
            if self.by_name
            else expected_header
        )
        files = lines_df.filter(
            ~is_blank(line) if self.by_name else has_unclosed_quote
        ).groupBy("path")
        files = files.agg(
            column_names.alias("names"), bool_or(has_unclosed_quote).alias("breaks")
        )
        layouts = defaultdict(list)
        for path, column_names, is_multiline in sorted(
            files.filter(col("breaks") | (col("names") != expected_header)).collect()
        ):
            distinct_names = {name.lower() for name in ("", "file_path", *column_names)}
            if (
                not set(header) <= set(column_names)
                or len(distinct_names) < len(column_names) + 2
            ):
                raise FunnelyardError(
                    f"the header of {path} lacks a column, or has a repeated, empty or reserved name"
                )
            layouts[tuple(column_names), is_multiline].append(path)
        return layouts

    def _split_file_rows(
        self, dataset: str, column_names: Sequence[str], file_filter: Column
    ) -> DataFrame:
        schema = StructType(
            [StructField(name, schemas.STRING) for name in column_names]
        )
        return self._read(dataset, "csv", schema, file_filter, **_STRICT_CSV_OPTIONS)

    def _read(
        self,
        dataset: str,
        file_format: str,
        schema: StructType | str,
        file_filter: Column | None = None,
        **options: object,
    ) -> DataFrame:
        """Read a dataset's files. `file_filter` is a predicate on `_metadata`, so Spark prunes files without opening them."""
        if hidden_files := glob_recursive(
            self.spark, f"{self.folder}/{dataset}", f"_*.{_EXTENSION_GLOB}"
        ):
            raise FunnelyardError(
                f"Spark skips files whose names start with an underscore; rename {hidden_files[0]}"
            )
        df = self._scan(dataset, file_format, schema, **options)
        return (df if file_filter is None else df.filter(file_filter)).select(
            self._relative_path().alias("file_path"), "*"
        )

    def _scan(
        self,
        dataset: str,
        file_format: str,
        schema: StructType | str,
        **options: object,
    ) -> DataFrame:
        paths = f"{self.folder}/{{{dataset},{dataset}.{_EXTENSION_GLOB}}}"
        if self.files_per_batch:
            reader = self.spark.readStream.option(
                "maxFilesPerTrigger", self.files_per_batch
            )
        elif paths := glob_paths(self.spark, paths):
            reader = self.spark.read
        else:
            raise FunnelyardError(f"{self.folder} has no file or folder for {dataset}")
        return (
            reader.format(file_format)
            .schema(schema)
            .options(recursiveFileLookup=True, **options)
            .load(paths)
        )

    def _relative_path(self) -> Column:
        """Return the path of each row's source file, relative to the landing folder."""
        depth = (
            urlparse(qualify_uri(self.spark, self.folder)).path.rstrip("/").count("/")
        )
        relative_path = regexp_replace(
            "_metadata.file_path", rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/", ""
        )
        return url_decode(replace(relative_path, lit("+"), lit("%2B")))


@dataclass(frozen=True)
class FileArchive(LandingZone):
    """A table or stream with one row per source file: `file_path`, `dataset` and `file_bytes`.

    Packing many small files into a table avoids the overhead of listing and opening each one. Files are
    split into records in the task that reads them.
    """

    table: DataFrame

    def files(self, dataset: str) -> DataFrame:
        return self.table.filter(col("dataset") == dataset).select(
            "file_path", "file_bytes"
        )

    def lines(self, dataset: str) -> DataFrame:
        lines = split(
            replace(decode_file_content("file_bytes"), lit("\r"), lit("\n")), "\n"
        )
        lines_df = self.files(dataset).select("file_path", explode(lines).alias("line"))
        return repartition_small_input(lines_df.filter(~is_blank("line")))

    def csv_rows(self, dataset: str, header: Sequence[str]) -> DataFrame:
        return _parse_whole_csv_files(self.files(dataset), header)


def _parse_whole_csv_files(files_df: DataFrame, header: Sequence[str]) -> DataFrame:
    fields = {
        name: get_field("fields", position) for position, name in enumerate(header)
    }
    return (
        split_csv_files(files_df, header)
        .filter(col("record").isNotNull())
        .select("file_path", *alias_columns(fields))
    )


def split_csv_files(
    files_df: DataFrame, expected_header: Sequence[str] | None = None
) -> DataFrame:
    """Split whole CSV files into one row per record, with `file_path`, `header`, `record` and `fields`.

    A header-only file produces one row with a null `record`. The job fails on a header that differs from
    `expected_header`, invalid quoting, or a record whose field count does not match its header.
    """
    records = col("records")
    files_df = with_column_no_pushdown(
        files_df, "records", split_csv_records(decode_file_content("file_bytes"))
    ).drop("file_bytes")
    files_df = with_column_no_pushdown(
        files_df, "header", split_csv_fields(get(records, 0))
    )
    is_valid_header = (
        col("header") == lit(list(expected_header))
        if expected_header
        else col("header").isNotNull()
    )
    files_df = assert_rows(
        files_df, is_valid_header, format_string("wrong header in %s", "file_path")
    )

    data_record = explode_outer(F.slice(records, 2, size(records)))
    records_df = with_column_no_pushdown(
        files_df.select("file_path", "header", data_record.alias("record")),
        "fields",
        split_csv_fields("record"),
    )
    is_valid_record = col("record").isNull() | (size("fields") == size("header"))
    message = format_string("malformed record in %s: %.200s", "file_path", "record")
    return assert_rows(records_df, is_valid_record, message)
