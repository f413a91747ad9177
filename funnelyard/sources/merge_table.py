"""A merge-on-read Parquet table that applies batches of changes without a full rewrite."""

import logging
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from funnelyard.filesystem import is_write_complete, list_folder
from funnelyard.sources.files import read_parquet_folders, write_parquet

logger = logging.getLogger(__name__)

MAX_PARTS = 16

MergeFunction = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class MergeTable:
    """A table stored as a few parts that are merged on read. Each part is a folder named after its batch range.

    `fold` reduces rows of `schema` to one per key, for example by keeping the latest record or summing,
    and must give the same result however its input is grouped. A part becomes visible only once Spark
    has committed it, so readers never see a partial batch. Parts superseded by compaction are no longer
    read, and their cleanup is left to the owner's retention policy.
    """

    spark: SparkSession
    folder: str
    schema: StructType | str
    fold: MergeFunction

    def next_batch(self) -> int:
        """The number after that of the last merged batch; 0 for a table that does not exist yet."""
        return max((part.stop for part in self._parts()), default=0)

    def create(self, rows: DataFrame) -> None:
        """Write the initial rows, one per key, as batch 0, unless the table already exists."""
        if not self._parts():
            self._write(rows, range(1))

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> None:
        """Merge a batch of changes. An already merged `batch_id` is skipped, so replays are idempotent."""
        start = self.next_batch()
        if new_part := range(start, (start if batch_id is None else batch_id) + 1):
            self._write(self.fold(changes_df), new_part)
        parts = self._parts()
        if len(parts) > MAX_PARTS:
            # Compact a part only with at least as many newer batches as it holds, so old rows are rarely rewritten.
            compactable_indexes = [
                index
                for index, part in enumerate(parts)
                if len(part) <= parts[-1].stop - part.stop
            ]
            self._combine(parts[min(compactable_indexes, default=-2) :])

    def compact(self) -> None:
        """Compact all parts into one, which any tool can read as a plain Parquet table."""
        self._combine(self._parts())

    def read(self) -> DataFrame:
        """Read the table as of its latest batch."""
        return self._read(self._parts())

    def _parts(self) -> list[range]:
        """Return the largest committed parts that together cover every batch exactly once, oldest first.

        Superseded parts are never opened, so they do not slow down a batch as they accumulate.
        """
        matches = (
            re.fullmatch(r"(\d+)-(\d+)", name)
            for name in list_folder(self.spark, self.folder)
        )
        all_parts = [
            range(int(match[1]), int(match[2]) + 1) for match in matches if match
        ]
        parts: list[range] = []
        for part in sorted(all_parts, key=lambda part: (part.start, -part.stop)):
            if part.start == (parts[-1].stop if parts else 0) and is_write_complete(
                self.spark, self._path(part)
            ):
                parts.append(part)
        return parts

    def _combine(self, parts: Sequence[range]) -> None:
        if len(parts) > 1:
            self._write(self._read(parts), range(parts[0].start, parts[-1].stop))

    def _read(self, parts: Sequence[range]) -> DataFrame:
        df = read_parquet_folders(
            self.spark, [self._path(part) for part in parts], self.schema
        )
        return self.fold(df).select(*df.columns) if len(parts) > 1 else df

    def _write(self, rows: DataFrame, part: range) -> None:
        write_parquet(rows, self._path(part))
        logger.info("stored %s", self._path(part))

    def _path(self, part: range) -> str:
        return f"{self.folder}/{part[0]:010d}-{part[-1]:010d}"
