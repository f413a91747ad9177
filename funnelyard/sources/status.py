"""Marker files that tell readers whether related outputs all come from the same run.

Spark overwrites one table at a time, so a job that fails partway leaves a mix of old and new tables.
The `_STATUS` file in their folder contains `replacing` until a run has written them all, then `complete`.
Use `BlueGreenFolder` instead for outputs that must stay readable during a write.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from funnelyard.filesystem import read_text_file, write_text_file

STATUS_FILE = "_STATUS"
REPLACING = "replacing"
COMPLETE = "complete"
CURRENT_FILE = "_CURRENT"


@contextmanager
def replacing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Set a folder's status to `replacing` on entry, and to `complete` if the block succeeds."""
    write_text_file(spark, f"{folder}/{STATUS_FILE}", REPLACING)
    yield
    write_text_file(spark, f"{folder}/{STATUS_FILE}", COMPLETE)


@dataclass(frozen=True)
class BlueGreenFolder:
    """A folder with two slots, the subfolders `a` and `b`, and a `_CURRENT` file that points to the active one.

    Writes overwrite the inactive slot, so readers see the old data until the new data is complete.
    """

    spark: SparkSession
    folder: str

    def current(self) -> str | None:
        """Return the path of the active slot, or None if no write has completed yet."""
        slot = read_text_file(self.spark, f"{self.folder}/{CURRENT_FILE}")
        return f"{self.folder}/{slot}" if slot in ("a", "b") else None

    def spare(self) -> str:
        """Return the path of the inactive slot."""
        slot_a_path = f"{self.folder}/a"
        return f"{self.folder}/b" if self.current() == slot_a_path else slot_a_path

    @contextmanager
    def replacing(self) -> Iterator[str]:
        """Yield the inactive slot's path for writing, and activate the slot if the block succeeds."""
        inactive_path = self.spare()
        yield inactive_path
        write_text_file(self.spark, f"{self.folder}/{CURRENT_FILE}", inactive_path[-1])
