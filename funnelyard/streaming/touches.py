"""Streaming jobs over touches (timestamped funnel events)."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import partial
from itertools import accumulate
from operator import and_
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    floor,
    lit,
    size,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from funnelyard import schemas
from funnelyard.errors import FunnelyardError
from funnelyard.functions.dates import (
    MICROS_PER_DAY,
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    epoch_micros,
    hour_start,
    interval,
)
from funnelyard.functions.labels import is_true
from funnelyard.operators.frames import add_up, union_all
from funnelyard.operators.joins import skew_join
from funnelyard.operators.timeline import (
    NextValue,
    find_timeline_hot_keys,
    scan_timeline,
)
from funnelyard.plans.attribution.delays import get_stage_timestamps
from funnelyard.schemas import CONTACT_KEY, RESPONSES, STAGES
from funnelyard.sources.batch_log import BatchLog
from funnelyard.sources.files import write_parquet
from funnelyard.sources.merge_table import MergeTable
from funnelyard.streaming.ledger import DeduplicatedTouchStore
from funnelyard.streaming.replay import replay_in_arrival_order
from funnelyard.streaming.runner import UNTIL_CAUGHT_UP, Schedule
from funnelyard.workspace import computed, run_concurrently

# Maximum difference between the device clock and the collector clock for a touch to be valid.
MAX_CLOCK_SKEW = MICROS_PER_DAY
# How long finalization waits for touches that arrive out of `received_at` order. Later touches reopen results.
MAX_OUT_OF_ORDERNESS = MICROS_PER_HOUR
CONVERSION_WINDOW = MICROS_PER_DAY
SESSION_GAP = 30 * MICROS_PER_MINUTE


class ContactProgressJob:
    """Maintains each contact's earliest timestamp per stage in `<base_dir>/contacts`, from touches in any order.

    The minimum is unaffected by ordering and duplicates, so the stored table is the only state.
    """

    _TIMES = [f"{stage}_at" for stage in STAGES]

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        timestamp_fields = ", ".join(f"{name} timestamp_ntz" for name in self._TIMES)
        schema = f"campaign_id string, customer_id string, {timestamp_fields}"
        self._contacts = MergeTable(
            spark, f"{base_dir}/contacts", schema, self._earliest
        )

    def start(
        self, touches: DataFrame, schedule: Schedule = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start processing a touch stream."""
        return schedule.for_each_batch(
            touches, self._store, f"{self._folder}/checkpoint"
        )

    def read(self) -> DataFrame:
        """Return the contacts as of the latest batch. `funnel_depth` counts the stages before the first missing one."""
        consecutive_stage_flags = accumulate(
            (col(name).isNotNull() for name in self._TIMES), and_
        )
        return self._contacts.read().withColumn(
            "funnel_depth", sum(flag.cast("int") for flag in consecutive_stage_flags)
        )

    def _store(self, touches: DataFrame, batch_id: int) -> None:
        self._contacts.merge(get_stage_timestamps(touches), batch_id)

    def _earliest(self, contacts: DataFrame) -> DataFrame:
        return contacts.groupBy(*CONTACT_KEY).agg(
            *(F.min(name).alias(name) for name in self._TIMES)
        )


def _is_within_clock_skew() -> Column:
    return is_true(
        F.abs(col("received_at") - col("occurred_at")) <= interval(MAX_CLOCK_SKEW)
    )


class TimelyTouchJob(ABC):
    """Base class for jobs on deduplicated touches with valid timestamps. Results do not depend on arrival order.

    Touches with a missing timestamp or excessive clock skew are quarantined in `<base_dir>/set_aside`. The rest are
    filtered to the job's `stages`. Both groups are recorded in `<base_dir>/ledger` for deduplication.
    """

    stages: ClassVar[Sequence[str]]

    def __init__(self, spark: SparkSession, base_dir: str):
        self._folder = base_dir
        self._ledger = DeduplicatedTouchStore(spark, f"{base_dir}/ledger")
        self.set_aside = BatchLog(spark, f"{base_dir}/set_aside", schemas.TOUCHES)

    def start(
        self, touches: DataFrame, schedule: Schedule = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        """Start processing a touch stream. The closer it is to `received_at` order, the less history a batch reads."""
        relevant_touches = touches.filter(
            col("stage").isin(*self.stages) | ~_is_within_clock_skew()
        )
        return schedule.for_each_batch(
            relevant_touches, self._divide, f"{self._folder}/checkpoint"
        )

    def follow(
        self, read_log: Callable[[], DataFrame], every: str | None = None
    ) -> None:
        """Replay the new records of a stored log in arrival order, either once or polling at the `every` interval."""
        replay_in_arrival_order(read_log, self.start, f"{self._folder}/replay", every)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of the latest batch."""

    @abstractmethod
    def _count(
        self,
        touches: DataFrame,
        batch_id: int,
        min_received_at: int,
        max_received_at: int,
    ) -> None:
        """Process the new, valid touches of a batch spanning the given `received_at` range."""

    def _divide(self, touches: DataFrame, batch_id: int) -> None:
        min_received_at, max_received_at = touches.agg(
            *(epoch_micros(agg_fn("received_at")) for agg_fn in (F.min, F.max))
        ).first()
        if max_received_at is None:
            return
        new_touches = self._ledger.admit(
            touches, batch_id, min_received_at, max_received_at
        )
        tasks = [
            lambda: self.set_aside.write(
                new_touches.filter(~_is_within_clock_skew()), batch_id
            ),
            lambda: self._count(
                new_touches.filter(_is_within_clock_skew()),
                batch_id,
                min_received_at,
                max_received_at,
            ),
        ]
        run_concurrently(touches.sparkSession, tasks)


class HourlyEngagementJob(TimelyTouchJob):
    """Maintains touch counts per hour, channel and stage in `<base_dir>/hours`."""

    stages = STAGES

    def __init__(self, campaigns: DataFrame, base_dir: str):
        super().__init__(campaigns.sparkSession, base_dir)
        self._channels = campaigns.select("campaign_id", "channel")
        schema = "hour_start timestamp_ntz, channel string, " + ", ".join(
            f"{stage} bigint" for stage in STAGES
        )
        sum_by_hour = partial(add_up, keys=["hour_start", "channel"])
        self._hours = MergeTable(
            campaigns.sparkSession, f"{base_dir}/hours", schema, sum_by_hour
        )

    def read(self) -> DataFrame:
        return self._hours.read()

    def _count(
        self,
        touches: DataFrame,
        batch_id: int,
        min_received_at: int,
        max_received_at: int,
    ) -> None:
        counts = touches.groupBy(
            hour_start("occurred_at").alias("hour_start"), "campaign_id"
        ).agg(*(count_if(col("stage") == stage).alias(stage) for stage in STAGES))
        self._hours.merge(
            counts.join(self._channels, "campaign_id", "left").drop("campaign_id"),
            batch_id,
        )


class FinalizingJob(TimelyTouchJob):
    """Base class for jobs that write each result to `<base_dir>/settled` once an ordered feed can no longer change it.

    Pending state, about two days of the feed, is carried between batches in `<base_dir>/pending`.
    Unlike the state of a stream-stream join or session window, it is processed by batch operators that split
    a hot key over many tasks, and it can be read and finalized without waiting for later touches.
    A late touch reopens the finalized results it affects; these retractions are recorded in `<base_dir>/withdrawn`.
    """

    keys: ClassVar[Sequence[str]]

    _CLOSING_BATCH = 2**62

    def __init__(
        self,
        spark: SparkSession,
        base_dir: str,
        result_schema: str,
        pending_schema: str,
    ):
        super().__init__(spark, base_dir)
        self.settled = BatchLog(spark, f"{base_dir}/settled", result_schema)
        self.withdrawn = BatchLog(spark, f"{base_dir}/withdrawn", result_schema)
        self.pending = BatchLog(spark, f"{base_dir}/pending", pending_schema)

    def start(
        self, touches: DataFrame, schedule: Schedule = UNTIL_CAUGHT_UP
    ) -> StreamingQuery:
        if self._is_closed():
            raise FunnelyardError(f"the feed of {self._folder} was closed")
        return super().start(touches, schedule)

    def follow(
        self, read_log: Callable[[], DataFrame], every: str | None = None
    ) -> None:
        """Replay the log, then write a snapshot of the pending results to `<base_dir>/provisional`."""
        super().follow(read_log, every)
        write_parquet(
            self._results(self.pending.read_last(), lit(True)),
            f"{self._folder}/provisional",
        )

    def close(self) -> None:
        """Mark the feed as ended and finalize all pending results."""
        if (
            self.settled.last_batch(before=self._CLOSING_BATCH)
            != self.pending.last_batch()
        ):
            raise FunnelyardError(
                f"the job in {self._folder} stopped within a batch; resume it before closing"
            )
        self.settled.write(
            self._results(self.pending.read_last(), lit(True)), self._CLOSING_BATCH
        )

    def read(self) -> DataFrame:
        """Return the finalized results that were not retracted, plus the pending ones until the feed is closed."""
        if self._is_closed():
            return self._standing(self._CLOSING_BATCH + 1)
        last_batch_ids = [self.settled.last_batch(), self.pending.last_batch()]
        first_incomplete_batch = (
            0 if None in last_batch_ids else min(last_batch_ids) + 1
        )
        return union_all(
            [
                self._standing(first_incomplete_batch),
                self._results(
                    self.pending.read_last(first_incomplete_batch), lit(True)
                ),
            ]
        )

    @abstractmethod
    def _absorb(self, touches: DataFrame, pending: DataFrame) -> DataFrame:
        """Merge a batch of touches into the pending rows."""

    @abstractmethod
    def _open_until(self) -> Column:
        """Return the latest event time at which another touch could affect a pending row."""

    @abstractmethod
    def _results(self, pending: DataFrame, is_final: Column) -> DataFrame:
        """Compute results for the pending rows that match `is_final`."""

    @abstractmethod
    def _is_affected(self) -> Column:
        """Return whether late touches from `first_late` to `last_late` could change a finalized result of their key."""

    @abstractmethod
    def _reopen(
        self, retracted: DataFrame, late_ranges: DataFrame, prior_touches: DataFrame
    ) -> DataFrame:
        """Convert `retracted` results to pending rows, adding any `prior_touches` that they or late touches need."""

    def _is_closed(self) -> bool:
        return self.settled.has(self._CLOSING_BATCH)

    def _standing(self, before: int, since: int = 0) -> DataFrame:
        """Return the results finalized in a range of batches and not retracted later in that range."""
        finalized = self.settled.read(before, since)
        if (self.withdrawn.last_batch(before) or 0) <= since:
            return finalized
        result_struct = struct(*finalized.columns).alias("result")
        retracted = self.withdrawn.read(before, since).select(
            result_struct, BatchLog.batch_of_row().alias("withdrawn_in")
        )
        finalized = finalized.select(
            result_struct, BatchLog.batch_of_row().alias("settled_in")
        )
        is_retracted = (finalized["result"] == retracted["result"]) & (
            col("settled_in") < col("withdrawn_in")
        )
        return finalized.join(retracted, is_retracted, "left_anti").select("result.*")

    def _count(
        self,
        touches: DataFrame,
        batch_id: int,
        min_received_at: int,
        max_received_at: int,
    ) -> None:
        pending = self.pending.read_last(before=batch_id)
        first_affected_batch = self._ledger.first_batch_reaching(
            min_received_at + MAX_OUT_OF_ORDERNESS, before=batch_id
        )
        if first_affected_batch < batch_id:
            range_aggs = F.min("occurred_at").alias("first_late"), F.max(
                "occurred_at"
            ).alias("last_late")
            late_ranges = touches.groupBy(*self.keys).agg(*range_aggs)
            finalized = self._standing(batch_id, since=first_affected_batch)
            affected = skew_join(
                finalized, late_ranges, self.keys, "left_semi", self._is_affected()
            )
            margin = 2 * MAX_CLOCK_SKEW + CONVERSION_WINDOW
            prior_touches = self._ledger.received_between(
                min_received_at - margin, max_received_at + margin, before=batch_id
            )
            pending = union_all(
                [
                    pending,
                    self._reopen(
                        self.withdrawn.write(affected, batch_id),
                        late_ranges,
                        prior_touches,
                    ),
                ]
            )
        # In an ordered feed, no valid touch that arrives later can have an event time before this watermark.
        watermark = max_received_at - MAX_OUT_OF_ORDERNESS - MAX_CLOCK_SKEW
        is_final = epoch_micros(self._open_until()) < watermark
        pending = self._absorb(touches, pending)
        writes = [
            lambda: self.settled.write(self._results(pending, is_final), batch_id),
            lambda: self.pending.write(pending.filter(~is_final), batch_id),
        ]
        with computed(pending):
            run_concurrently(touches.sparkSession, writes)


class ClickOutcomes(FinalizingJob):
    """Matches each click with the contact's first conversion within a day, or marks it abandoned."""

    stages = ("clicked", "converted")
    keys = CONTACT_KEY

    def __init__(self, spark: SparkSession, base_dir: str):
        id_fields = "touch_id bigint, campaign_id string, customer_id string"
        outcome_schema = f"{id_fields}, clicked_at timestamp_ntz, converted_at timestamp_ntz, abandoned boolean"
        super().__init__(
            spark,
            base_dir,
            outcome_schema,
            f"{id_fields}, stage string, occurred_at timestamp_ntz",
        )

    def _is_affected(self) -> Column:
        return col("clicked_at").between(
            col("first_late") - interval(CONVERSION_WINDOW), col("last_late")
        )

    def _reopen(
        self, retracted: DataFrame, late_ranges: DataFrame, prior_touches: DataFrame
    ) -> DataFrame:
        window = interval(CONVERSION_WINDOW)
        is_candidate = col("occurred_at").between(
            col("first_late") - window, col("last_late") + window
        )
        conversions = skew_join(
            prior_touches.filter(col("stage") == "converted"),
            late_ranges,
            self.keys,
            "left_semi",
            is_candidate,
        )
        clicks = retracted.withColumns(
            {"stage": lit("clicked"), "occurred_at": col("clicked_at")}
        )
        return union_all([clicks, conversions]).select(
            "touch_id", *CONTACT_KEY, "stage", "occurred_at"
        )

    def _absorb(self, touches: DataFrame, pending: DataFrame) -> DataFrame:
        return union_all(
            [touches.dropna(subset=CONTACT_KEY).select(*pending.columns), pending]
        )

    def _open_until(self) -> Column:
        return col("occurred_at") + interval(CONVERSION_WINDOW)

    def _results(self, pending: DataFrame, is_final: Column) -> DataFrame:
        is_conversion = col("stage") == "converted"
        # On equal timestamps "clicked" sorts before "converted", so a simultaneous conversion matches the click.
        matched = scan_timeline(
            pending.filter(is_final | is_conversion),
            CONTACT_KEY,
            ["occurred_at", "stage", "touch_id"],
            find_timeline_hot_keys(pending, CONTACT_KEY),
            conversion=NextValue(when(is_conversion, col("occurred_at"))),
        )
        converted_at = when(col("conversion") <= self._open_until(), col("conversion"))
        return matched.filter(~is_conversion).select(
            "touch_id",
            *CONTACT_KEY,
            col("occurred_at").alias("clicked_at"),
            converted_at.alias("converted_at"),
            converted_at.isNull().alias("abandoned"),
        )


class EngagementSessions(FinalizingJob):
    """Groups each customer's opens, clicks and conversions into sessions with a 30-minute inactivity timeout."""

    stages = RESPONSES
    keys = ["customer_id"]

    def __init__(self, spark: SparkSession, base_dir: str):
        session_fields = "customer_id string, session_start timestamp_ntz, session_end timestamp_ntz, touches bigint"
        detail_fields = "converted boolean, campaigns array<string>"
        super().__init__(
            spark,
            base_dir,
            f"{session_fields}, campaign_count bigint, {detail_fields}",
            f"{session_fields}, {detail_fields}",
        )

    def read(self) -> DataFrame:
        """Return the sessions without the `campaigns` column, which is stored only so a session can be reopened."""
        return super().read().drop("campaigns")

    def _is_affected(self) -> Column:
        starts_within_gap = col("session_start") <= col("last_late") + interval(
            SESSION_GAP
        )
        return starts_within_gap & (self._open_until() >= col("first_late"))

    def _reopen(
        self, retracted: DataFrame, late_ranges: DataFrame, prior_touches: DataFrame
    ) -> DataFrame:
        return retracted.drop("campaign_count")

    def _absorb(self, touches: DataFrame, pending: DataFrame) -> DataFrame:
        """Merge touches into the pending sessions.

        A customer's touches in one 30-minute bucket always share a session, so they are pre-aggregated before sorting.
        """
        partial_sessions = (
            touches.dropna(subset="customer_id")
            .groupBy("customer_id", floor(epoch_micros("occurred_at") / SESSION_GAP))
            .agg(
                F.min("occurred_at").alias("session_start"),
                F.max("occurred_at").alias("session_end"),
                count("*").alias("touches"),
                collect_set("campaign_id").alias("campaigns"),
                bool_or(col("stage") == "converted").alias("converted"),
            )
        )
        customer_window = Window.partitionBy("customer_id").orderBy("session_start")
        previous_expiry = F.max(self._open_until()).over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            union_all([partial_sessions.select(*pending.columns), pending])
            .withColumn("after_gap", col("session_start") > previous_expiry)
            .withColumn("session_no", count_if("after_gap").over(customer_window))
            .groupBy("customer_id", "session_no")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("touches").alias("touches"),
                array_distinct(flatten(collect_list("campaigns"))).alias("campaigns"),
                bool_or("converted").alias("converted"),
            )
            .drop("session_no")
        )

    def _open_until(self) -> Column:
        return col("session_end") + interval(SESSION_GAP)

    def _results(self, pending: DataFrame, is_final: Column) -> DataFrame:
        campaign_count = size("campaigns").cast("long").alias("campaign_count")
        session_columns = ("customer_id", "session_start", "session_end", "touches")
        return pending.filter(is_final).select(
            *session_columns, campaign_count, "converted", "campaigns"
        )
