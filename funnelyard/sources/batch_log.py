"""A Parquet table written incrementally in numbered batches."""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice, takewhile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract
from pyspark.sql.types import StructType

from funnelyard.filesystem import is_write_complete, list_folder
from funnelyard.sources.files import read_parquet_folders, write_parquet

_PREFIX = "batch="


@dataclass(frozen=True)
class BatchLog:
    """A table with one folder per batch. A replayed batch overwrites its own folder, so rows are stored exactly once."""

    spark: SparkSession
    folder: str
    schema: StructType | str

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and read it back."""
        return write_parquet(rows, self._path(batch_id))

    def has(self, batch_id: int) -> bool:
        """Check whether a batch is committed (fully written). Only committed batches are ever read."""
        return is_write_complete(self.spark, self._path(batch_id))

    def last_batch(self, before: float = math.inf) -> int | None:
        """Return the latest committed batch id less than `before`, or None if there is none."""
        return next(self.newest_first(before), None)

    def read(self, before: float = math.inf, since: int = 0) -> DataFrame:
        """Read the committed batches with `since <= batch_id < before`, or all of them by default."""
        return self._read(
            takewhile(lambda batch_id: batch_id >= since, self.newest_first(before))
        )

    def read_last(self, before: float = math.inf) -> DataFrame:
        """Read only the latest committed batch with an id less than `before`, for tables where each batch is a snapshot."""
        return self._read(islice(self.newest_first(before), 1))

    @staticmethod
    def batch_of_row() -> Column:
        """Return a column with the batch id extracted from each row's source file path."""
        return regexp_extract(
            "_metadata.file_path", rf"/{_PREFIX}(\d+)/[^/]*$", 1
        ).cast("long")

    def newest_first(self, before: float) -> Iterator[int]:
        """Iterate over committed batch ids less than `before` in descending order, checking each commit lazily."""
        folder_names = (
            name
            for name in list_folder(self.spark, self.folder)
            if name.startswith(_PREFIX)
        )
        batch_ids = sorted(
            (int(name.removeprefix(_PREFIX)) for name in folder_names), reverse=True
        )
        return (
            batch_id
            for batch_id in batch_ids
            if batch_id < before and self.has(batch_id)
        )

    def _read(self, batches: Iterable[int]) -> DataFrame:
        return read_parquet_folders(
            self.spark, [self._path(batch_id) for batch_id in batches], self.schema
        )

    def _path(self, batch_id: int) -> str:
        return f"{self.folder}/{_PREFIX}{batch_id}"
