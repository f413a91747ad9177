"""Split a log into batches by arrival time."""

import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx

ARRIVAL_BATCHES = 3


def received_since(start_date: datetime.date) -> Column:
    """Return a predicate for rows received on or after `start_date`. It can be pushed down to the scan."""
    return col("received_at") >= lit(start_date.isoformat()).cast("timestamp_ntz")


def split_by_arrival_time(
    log_df: DataFrame, num_batches: int = ARRIVAL_BATCHES
) -> list[Column]:
    """Return `received_at` predicates that split a log into up to `num_batches` similarly sized batches, earliest first.

    Each is a range filter that can be pushed down to the scan. An empty log yields no predicates.
    """
    if num_batches < 1:
        raise ValueError("there must be at least one batch")
    quantiles = [i / num_batches for i in range(1, num_batches + 1)]
    # Collect the bounds as strings to avoid time zone conversion on the round trip through Python.
    bounds = log_df.agg(
        percentile_approx("received_at", quantiles, 100 * num_batches).cast(
            "array<string>"
        )
    ).first()[0]
    if bounds is None:
        return []
    cutoff_filters = [
        col("received_at") <= lit(bound).cast("timestamp_ntz")
        for bound in list(dict.fromkeys(bounds))[:-1]
    ]
    return [
        ~up_to_start & up_to_end
        for up_to_start, up_to_end in pairwise([lit(False), *cutoff_filters, lit(True)])
    ]
