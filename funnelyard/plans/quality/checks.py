"""The six uniqueness and referential integrity checks run before publishing, and diagnostics for failures.

These functions take raw source tables, any of which may have duplicate or missing keys.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from funnelyard.errors import KeyValidationError
from funnelyard.functions import alias_columns
from funnelyard.functions.numbers import sum_where, zero_fill
from funnelyard.operators import keys
from funnelyard.operators.frames import union_all, union_labelled
from funnelyard.operators.grouping import aggregate_partitioned
from funnelyard.operators.joins import flag_unmatched
from funnelyard.schemas import CONTACT_KEY, RESPONSES

# The columns that define the grain of each stored table.
PRIMARY_KEYS = {
    "customers": ["customer_id"],
    "campaigns": ["campaign_id"],
    "campaign_events": CONTACT_KEY,
    "transactions": ["transaction_id"],
}
_TABLE_INDEX = {name: index for index, name in enumerate(PRIMARY_KEYS)}


def build_validation_report(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Validate the four tables in `PRIMARY_KEYS`, returning one row per check with `violations` and `passed`.

    A null id is a regular value for uniqueness checks, but never a valid foreign key. Dates, amounts, stage
    order and transaction foreign keys are deliberately not checked. All checks share one aggregation, which
    counts, for each key, the rows that have it as their primary key and the events that reference it.
    """

    def build_key_struct(table_name: str, is_primary: bool) -> Column:
        id_0, id_1 = [*map(col, PRIMARY_KEYS[table_name]), lit(None).cast("string")][:2]
        role_flags = {
            "owners": lit(int(is_primary)),
            "referrers": lit(int(not is_primary)),
        }
        return struct(
            *alias_columns(
                {
                    "subject": lit(_TABLE_INDEX[table_name]),
                    "id_0": id_0,
                    "id_1": id_1,
                    **role_flags,
                }
            )
        )

    def extract_keys(table_name: str) -> DataFrame:
        """Extract a table's primary key and checked foreign keys in a single scan."""
        foreign_keys = [
            build_key_struct(parent, False)
            for parent in ("customers", "campaigns")
            if table_name == "campaign_events"
        ]
        return tables[table_name].select(
            inline(array(build_key_struct(table_name, True), *foreign_keys))
        )

    def count_duplicates(table_name: str) -> Column:
        return sum_where(
            col("subject") == _TABLE_INDEX[table_name],
            greatest(col("owners") - 1, lit(0)),
        )

    def count_orphans(table_name: str) -> Column:
        is_orphan = (col("owners") == 0) | col("id_0").isNull()
        return sum_where(
            (col("subject") == _TABLE_INDEX[table_name]) & is_orphan, "referrers"
        )

    checks = {
        "customer_id_unique": count_duplicates("customers"),
        "campaign_id_unique": count_duplicates("campaigns"),
        "transaction_id_unique": count_duplicates("transactions"),
        "event_pair_unique": count_duplicates("campaign_events"),
        "event_customer_known": count_orphans("customers"),
        "event_campaign_known": count_orphans("campaigns"),
    }
    role_counts = [F.sum(role).alias(role) for role in ("owners", "referrers")]
    totals = aggregate_partitioned(
        union_all(map(extract_keys, PRIMARY_KEYS)),
        ["subject", "id_0", "id_1"],
        *role_counts
    ).agg(*alias_columns(checks))
    return totals.unpivot([], None, "check_name", "violations").withColumn(
        "passed", col("violations") == 0
    )


def require_valid_keys(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Run all six checks and return their violation counts. Raise `KeyValidationError` if any is nonzero."""
    violations = {
        check.check_name: check.violations
        for check in build_validation_report(tables).collect()
    }
    if any(violations.values()):
        raise KeyValidationError(violations)
    return violations


def find_duplicate_ids(tables: Mapping[str, tuple[DataFrame, str]]) -> DataFrame:
    """Return the duplicate ids in each table. `tables` maps table names to (DataFrame, id column) pairs."""
    duplicates_by_table = {
        name: keys.profile_duplicate_keys(table, [key]).withColumnRenamed(
            key, "key_value"
        )
        for name, (table, key) in tables.items()
    }
    return union_labelled(duplicates_by_table, "table_name")


def duplicate_contacts(events: DataFrame) -> DataFrame:
    """Return campaign-customer pairs with multiple event rows, and their total, distinct and converted row counts.

    Each flag is false, true or null, so a pair's distinct rows fit in three bitmaps and are counted in one shuffle.
    """
    response_code = sum(
        coalesce(col(stage).cast("int"), lit(2)) * 3**i
        for i, stage in enumerate(RESPONSES)
    )
    response_bit = call_function("shiftleft", lit(1), response_code)
    bitmaps = [
        bit_or(when(col("sent").eqNullSafe(sent), response_bit))
        for sent in (False, True, None)
    ]
    counts = {
        "row_count": count("*"),
        "distinct_rows": sum(bit_count(zero_fill(bitmap)) for bitmap in bitmaps).cast(
            "long"
        ),
        "converted_rows": count_if("converted"),
    }
    return aggregate_partitioned(events, CONTACT_KEY, *alias_columns(counts)).filter(
        col("row_count") > 1
    )


def flag_orphans(
    events: DataFrame,
    customers: DataFrame,
    campaigns: DataFrame,
    like: DataFrame | None = None,
) -> DataFrame:
    """Add `unknown_customer` and `unknown_campaign` flags to every event. See `skew_join` for `like`."""
    like = events if like is None else like
    flagged = flag_unmatched(events, customers, "customer_id", "unknown_customer", like)
    return flag_unmatched(flagged, campaigns, "campaign_id", "unknown_campaign", like)


def find_orphan_events(
    events: DataFrame, customers: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """The events whose customer or campaign does not exist."""
    return flag_orphans(events, customers, campaigns).filter(
        col("unknown_customer") | col("unknown_campaign")
    )


def find_missing_ids(
    facts: Mapping[str, DataFrame], dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the distinct fact table ids missing from their dimension. `dimensions` is keyed by id column."""
    missing_by_key = {
        key: keys.missing_keys(facts, dimension, key).toDF("fact_table", "key_value")
        for key, dimension in dimensions.items()
    }
    return union_labelled(missing_by_key, "key_column").select(
        "fact_table", "key_column", "key_value"
    )
