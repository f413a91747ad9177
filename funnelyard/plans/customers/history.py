"""Customer segment and membership history. The customer master holds the initial state, before any updates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    last,
    lit,
    struct,
    when,
)

from funnelyard.functions.dates import month_start
from funnelyard.functions.labels import first_matching_label, is_true
from funnelyard.functions.numbers import from_cents, sum_cents
from funnelyard.operators.frames import union_all
from funnelyard.operators.keys import latest_per_key
from funnelyard.operators.skew import HotKeys
from funnelyard.operators.timeline import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    find_timeline_hot_keys,
    scan_timeline,
)
from funnelyard.schemas import CUSTOMER_ATTRIBUTES, DELETE
from funnelyard.workspace import materialize


def _state_struct(exists: Column) -> Column:
    """Pack a customer's state into one comparable struct. All deleted customers have the same value."""
    attributes = [
        when(exists, col(attribute)).alias(attribute)
        for attribute in CUSTOMER_ATTRIBUTES
    ]
    return struct(exists.alias("known"), *attributes)


def _get_master_states(customers: DataFrame) -> DataFrame:
    return customers.select("customer_id", _state_struct(lit(True)).alias("state"))


def _get_updated_ids(updates: DataFrame) -> DataFrame:
    return updates.select("customer_id").distinct()


def _get_updated_states(updates: DataFrame) -> DataFrame:
    state = _state_struct(col("change_type") != DELETE)
    return updates.select(
        "customer_id", "changed_at", "update_id", state.alias("state")
    )


def _get_state_changes(
    customers: DataFrame, updates: DataFrame, hot_keys: HotKeys | None
) -> DataFrame:
    """For customers with updates, return the rows where `state` differs from `before`, including the master state."""
    master = customers.join(_get_updated_ids(updates), "customer_id", "left_semi")
    deduplicated_updates = latest_per_key(
        _get_updated_states(updates), ["customer_id", "changed_at"], ["update_id"]
    )
    states = union_all(
        [deduplicated_updates.drop("update_id"), _get_master_states(master)]
    )
    if hot_keys:
        # Materialize because the timeline scans read hot-key rows several times.
        states = materialize(states, "states")
    states_with_previous = scan_timeline(
        states,
        ["customer_id"],
        ["changed_at"],
        hot_keys,
        before=PreviousValue(col("state")),
    )
    return states_with_previous.filter(~col("state").eqNullSafe(col("before")))


def segment_history(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with one version per period a customer existed with the same segment and membership.

    `valid_from` is inclusive and null for the master state; `valid_to` is exclusive and null for the current version.
    """
    hot_keys = find_timeline_hot_keys(updates, ["customer_id"])
    periods = scan_timeline(
        _get_state_changes(customers, updates, hot_keys).drop("before"),
        ["customer_id"],
        ["changed_at"],
        hot_keys,
        valid_to=NextValue(col("changed_at")),
        earlier_periods=PrecedingSum(col("state.known").cast("int")),
    )
    never_updated = _get_master_states(
        customers.join(_get_updated_ids(updates), "customer_id", "left_anti")
    )
    return union_all(
        [
            periods.filter("state.known"),
            never_updated.withColumn("earlier_periods", lit(0)),
        ]
    ).select(
        "customer_id",
        (col("earlier_periods") + 1).cast("int").alias("version_no"),
        *(f"state.{attribute}" for attribute in CUSTOMER_ATTRIBUTES),
        col("changed_at").alias("valid_from"),
        "valid_to",
    )


def compute_segment_migration(customers: DataFrame, updates: DataFrame) -> DataFrame:
    """Count monthly segment movements: `joined` (new customer), `left` (deleted) and `moved` (changed segment).

    The `customers` column counts distinct customers, while `changes` counts every such change in the month.
    """
    was_known = is_true("before.known")
    is_known = col("state.known")
    from_segment = col("before.customer_segment")
    to_segment = col("state.customer_segment")
    movements = {
        "joined": is_known & ~was_known,
        "left": was_known & ~is_known,
        "moved": ~from_segment.eqNullSafe(to_segment),
    }
    return (
        _get_state_changes(
            customers, updates, find_timeline_hot_keys(updates, ["customer_id"])
        )
        .select(
            "customer_id",
            month_start("changed_at").alias("change_month"),
            first_matching_label(movements).alias("movement"),
            from_segment.alias("from_segment"),
            to_segment.alias("to_segment"),
        )
        .dropna(subset=["change_month", "movement"])
        .groupBy("change_month", "movement", "from_segment", "to_segment")
        .agg(
            count_distinct("customer_id").alias("customers"),
            count("*").alias("changes"),
        )
    )


def revenue_by_segment_at_purchase(
    transactions: DataFrame, customers: DataFrame, updates: DataFrame
) -> DataFrame:
    """Aggregate monthly revenue by each buyer's state as of the end of the purchase date.

    Purchases and updates are each reduced to one row per customer and day, then unioned and forward-filled. This
    bounds each window partition by the number of dates and avoids joining every purchase to all earlier updates.
    """
    purchases = (
        transactions.groupBy("customer_id", col("transaction_date").alias("day"))
        .agg(count("*").alias("rows"), sum_cents("net_amount").alias("cents"))
        .filter(col("day").isNotNull())
    )
    dated_states = _get_updated_states(updates).withColumn(
        "day", col("changed_at").cast("date")
    )
    end_of_day_states = latest_per_key(
        dated_states, ["customer_id", "day"], ["changed_at", "update_id"]
    )
    updates_first_window = Window.partitionBy("customer_id").orderBy(
        "day", asc_nulls_first("rows")
    )
    state = coalesce("state", "master_state")
    return (
        union_all([purchases, end_of_day_states])
        .withColumn("state", last("state", ignorenulls=True).over(updates_first_window))
        .filter(col("rows").isNotNull())
        .join(
            _get_master_states(customers).withColumnRenamed("state", "master_state"),
            "customer_id",
            "left",
        )
        .groupBy(
            month_start("day").alias("purchase_month"),
            is_true(state["known"]).alias("known"),
            *(state[attribute].alias(attribute) for attribute in CUSTOMER_ATTRIBUTES),
        )
        .agg(
            F.sum("rows").alias("transaction_rows"),
            from_cents(F.sum("cents")).alias("net_revenue"),
        )
    )
