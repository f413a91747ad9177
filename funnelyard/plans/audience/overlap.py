"""Audience overlap between campaigns. A campaign's audience is every customer with an event for it."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from funnelyard.functions.numbers import zero_fill
from funnelyard.operators.baskets import MAX_BASKET, shared_owners
from funnelyard.operators.components import find_connected_components
from funnelyard.operators.cooccurrence import symmetrize_pairs, with_item_totals
from funnelyard.operators.frames import union_all
from funnelyard.operators.joins import skew_join
from funnelyard.schemas import CONTACT_KEY
from funnelyard.workspace import materialize

MIN_LINK_JACCARD = Fraction(1, 10)
# Accounts with more events than this are treated as link scanners. This affects performance only, never the groups.
SCANNER_EVENTS = MAX_BASKET


def compute_audience_overlap(events: DataFrame) -> DataFrame:
    """Compute the exact shared customer count and Jaccard similarity for each pair of overlapping campaigns."""
    pairs = with_item_totals(_count_shared_customers(events)).filter(
        col("item_a") < col("item_b")
    )
    return pairs.select(
        col("item_a").alias("campaign_a"),
        col("item_b").alias("campaign_b"),
        col("total_a").cast("long").alias("audience_a"),
        col("total_b").cast("long").alias("audience_b"),
        col("shared").cast("long").alias("shared_customers"),
        (col("shared") / (col("total_a") + col("total_b") - col("shared"))).alias(
            "jaccard"
        ),
    )


def group_campaigns_by_overlap(
    events: DataFrame, min_jaccard: Fraction = MIN_LINK_JACCARD
) -> DataFrame:
    """Group campaigns into connected components of overlaps of at least `min_jaccard`, and add each group's size.

    The result is exact but avoids enumerating pairs for the many campaigns that share only a link scanner. Campaigns
    with the same set of scanners are represented by the one with the smallest audience, since any campaign linked to
    one of them through scanners alone is also linked to that representative.
    """
    contacts = _flag_scanner_contacts(events)
    audiences = _summarize_audiences(contacts)
    components = find_connected_components(
        _build_overlap_edges(contacts, audiences, min_jaccard)
    ).toDF("campaign_id", "leader")
    groups = audiences.join(components, "campaign_id", "left")
    groups = materialize(
        groups.select(
            "campaign_id", coalesce("leader", "campaign_id").alias("group_id")
        ),
        "groups",
    )
    customer_counts = (
        skew_join(events, groups, ["campaign_id"], "inner")
        .groupBy("group_id")
        .agg(count_distinct("customer_id").alias("group_customers"))
    )
    group_sizes = (
        groups.groupBy("group_id")
        .agg(count("*").alias("group_campaigns"))
        .join(customer_counts, "group_id")
    )
    return groups.join(group_sizes, "group_id").select(
        "campaign_id", *group_sizes.columns
    )


def _count_shared_customers(events: DataFrame) -> DataFrame:
    """Count shared customers for every pair of campaigns that has any, including self-pairs."""
    return shared_owners(events, col("customer_id"), col("campaign_id"))


def _flag_scanner_contacts(events: DataFrame) -> DataFrame:
    """Return each event's campaign and customer IDs with a `scanner` flag, dropping rows where either ID is null."""
    contacts = events.select(*CONTACT_KEY).dropna()
    accounts = contacts.groupBy("customer_id").agg(
        (count("*") > SCANNER_EVENTS).alias("scanner")
    )
    scanners = materialize(accounts.filter("scanner"), "scanners")
    return skew_join(contacts, scanners, ["customer_id"]).fillna(False, "scanner")


def _summarize_audiences(contacts: DataFrame) -> DataFrame:
    """Return each `campaign_id` with its audience `size` and its representative campaign, `stand_in`.

    Sets of scanners are compared by a 128-bit fingerprint.
    """
    hashes = (
        when(col("scanner"), xxhash64(lit(seed), "customer_id")).otherwise(0)
        for seed in (1, 2)
    )
    fingerprint = array(*map(bit_xor, hashes)).alias("print")
    audience_stats = (
        contacts.distinct()
        .groupBy("campaign_id")
        .agg(count("*").alias("size"), fingerprint)
    )
    audience_stats = materialize(audience_stats, "audiences")
    representatives = audience_stats.groupBy("print").agg(
        min_by("campaign_id", struct("size", "campaign_id")).alias("stand_in")
    )
    return materialize(
        skew_join(audience_stats, representatives, ["print"]).drop("print"), "audiences"
    )


def _build_overlap_edges(
    contacts: DataFrame, audiences: DataFrame, min_jaccard: Fraction
) -> DataFrame:
    """Build a reduced edge list with the same connected components as the graph of all pairs meeting `min_jaccard`."""
    representatives = audiences.filter(col("campaign_id") == col("stand_in")).select(
        "campaign_id"
    )
    scanner_overlap = skew_join(
        contacts.filter("scanner"), representatives, ["campaign_id"], "left_semi"
    )
    scanner_overlap = materialize(
        symmetrize_pairs(_count_shared_customers(scanner_overlap)), "pairs"
    )
    non_scanner_overlap = materialize(
        _count_shared_customers(contacts.filter(~col("scanner"))), "pairs"
    )
    scanner_pairs = _join_audience_stats(scanner_overlap, audiences)
    non_scanner_pairs = _join_audience_stats(non_scanner_overlap, audiences)
    join_keys = ["stand_in_a", "stand_in_b"]
    combined_pairs = skew_join(
        non_scanner_pairs, scanner_overlap.toDF(*join_keys, "scanners"), join_keys
    )
    combined_pairs = combined_pairs.withColumn(
        "shared", col("shared") + zero_fill("scanners")
    )

    # Jaccard threshold in integer form: given `shared`, a campaign links to `item_b` if numerator * size <= size_bound.
    numerator = min_jaccard.numerator
    size_bound = col("shared").cast("long") * (
        numerator + min_jaccard.denominator
    ) - numerator * col("size_b")
    direct_edges = union_all([scanner_pairs, combined_pairs]).filter(
        numerator * col("size_a") <= size_bound
    )
    max_size_bounds = scanner_pairs.groupBy(col("item_a").alias("stand_in")).agg(
        F.max(size_bound).alias("room")
    )
    representative_edges = skew_join(
        audiences,
        max_size_bounds,
        ["stand_in"],
        "inner",
        numerator * col("size") <= col("room"),
    )
    return direct_edges.select("item_a", "item_b").union(
        representative_edges.select("campaign_id", "stand_in")
    )


def _join_audience_stats(pairs: DataFrame, audiences: DataFrame) -> DataFrame:
    stats_a, stats_b = (
        audiences.toDF(f"item_{side}", f"size_{side}", f"stand_in_{side}")
        for side in "ab"
    )
    return skew_join(
        skew_join(pairs, stats_a, ["item_a"]), stats_b, ["item_b"], like=pairs
    )
