"""Deduplication of redelivered touches across batches, with no limit on lateness."""

from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from funnelyard import schemas
from funnelyard.filesystem import read_text_file, write_text_file
from funnelyard.functions.dates import from_epoch_micros
from funnelyard.sources.batch_log import BatchLog


class DeduplicatedTouchStore:
    """Stores each touch once, under the batch in which it first appeared.

    Each batch records a high-water mark: the maximum `received_at` seen so far. A redelivery keeps its original
    `received_at`, so it can only match batches whose mark is at or after that time. An ordered feed therefore looks
    back one batch at most, and an out-of-order feed only as far as needed. Times are epoch microseconds.
    """

    def __init__(self, spark: SparkSession, base_dir: str):
        self._spark, self._folder = spark, base_dir
        self._touches = BatchLog(spark, f"{base_dir}/touches", schemas.TOUCHES)

    def admit(
        self,
        touches: DataFrame,
        batch_id: int,
        min_received_at: int,
        max_received_at: int,
    ) -> DataFrame:
        """Deduplicate a batch spanning the given `received_at` range, then store and return its new touches."""
        existing = self.received_between(
            min_received_at, max_received_at, before=batch_id
        )
        previous_batch_id = self._touches.last_batch(before=batch_id)
        high_water_mark = (
            max_received_at
            if previous_batch_id is None
            else max(max_received_at, self._reached(previous_batch_id))
        )
        write_text_file(
            self._spark, f"{self._folder}/reached/{batch_id}", str(high_water_mark)
        )
        return self._touches.write(
            touches.distinct().join(existing, "touch_id", "left_anti"), batch_id
        )

    def first_batch_reaching(self, timestamp: int, before: int) -> int:
        """Return the first batch whose high-water mark is at least `timestamp`, or `before` if no earlier one is."""
        batch_ids = takewhile(
            lambda batch_id: self._reached(batch_id) >= timestamp,
            self._touches.newest_first(before),
        )
        return min(batch_ids, default=before)

    def received_between(
        self, min_received_at: int, max_received_at: int, before: int
    ) -> DataFrame:
        """Return the touches of earlier batches whose `received_at` is in the given range, inclusive."""
        touches = self._touches.read(
            before, since=self.first_batch_reaching(min_received_at, before)
        )
        return touches.filter(
            col("received_at").between(
                from_epoch_micros(min_received_at), from_epoch_micros(max_received_at)
            )
        )

    def _reached(self, batch_id: int) -> int:
        return int(read_text_file(self._spark, f"{self._folder}/reached/{batch_id}"))
