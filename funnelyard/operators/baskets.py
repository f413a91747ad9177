"""Collect each owner's distinct items into bounded-size arrays (baskets) and compute item co-occurrence.

Most owners have only a few items, but outliers such as link scanners can have any number. Their items are
hash-partitioned into bands so that they are never collected into a single array.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    collect_set,
    concat,
    count_distinct,
    explode,
    flatten,
    lit,
    pmod,
    when,
)

from funnelyard.functions.labels import is_true
from funnelyard.operators.cooccurrence import (
    BLOCK_WIDTH,
    symmetrize_pairs,
    compute_cooccurrence,
)
from funnelyard.operators.frames import add_up, union_all
from funnelyard.operators.joins import skew_join
from funnelyard.operators.matrix import MatVec
from funnelyard.sizes import get_total_cores
from funnelyard.workspace import materialize

MAX_BASKET = BLOCK_WIDTH


def build_baskets(
    rows: DataFrame, owner: Column, item: Column, mark: Column
) -> DataFrame:
    """Collect each non-null owner's distinct non-null `items`, and the `marked` subset where `mark` is ever true.

    An owner with more than `MAX_BASKET` items is split across rows of up to roughly that size. Every row also
    carries owner-level aggregates: the item count (`degree`), the marked item count (`marks`) and whether
    any of the owner's input rows is marked (`has_mark`).
    """
    links = _select_owner_items(rows, owner, item, mark)
    return _aggregate_baskets(links, _count_bands(links)).drop("band")


def shared_owners(rows: DataFrame, owner: Column, item: Column) -> DataFrame:
    """Compute item co-occurrence counts for `rows`, with no limit on the number of items per owner.

    For oversized owners, each pair of bands forms a separate block, and the blocks are distributed across tasks.
    """
    links = _select_owner_items(rows, owner, item, lit(False))
    bands = _count_bands(links)
    baskets = _aggregate_baskets(links, bands)
    if bands <= 1:
        return compute_cooccurrence(baskets, "items")

    baskets = materialize(baskets.select("owner", "degree", "band", "items"), "baskets")
    oversized_df = baskets.filter(_is_oversized()).select("owner", "band", "items")
    blocks = (
        oversized_df.join(
            oversized_df.toDF("owner", "other_band", "other_items"), "owner"
        )
        .filter(col("band") < col("other_band"))
        .repartition(get_total_cores(rows.sparkSession), "owner", "band", "other_band")
        .sortWithinPartitions("band", "other_band")
        .select(concat("items", "other_items").alias("items"))
    )
    cross_band_pairs = compute_cooccurrence(blocks, "items").filter(
        _band("item_a", bands) != _band("item_b", bands)
    )
    return add_up(
        union_all([compute_cooccurrence(baskets, "items"), cross_band_pairs]),
        ["item_a", "item_b"],
    )


def make_cooccurrence_matvec(baskets: DataFrame) -> MatVec:
    """Return a function that multiplies the weighted co-occurrence matrix by a vector over all items.

    `baskets` should be materialized and have `owner`, `items`, `degree` and a positive per-owner `weight`. The
    matrix is precomputed for regular owners. Oversized owners stay in owner-item form and are applied with two
    joins per multiplication.
    """
    matrix = materialize(
        symmetrize_pairs(
            compute_cooccurrence(baskets.filter(~_is_oversized()), "items", "weight")
        ),
        "matrix",
    )
    oversized_df = baskets.filter(_is_oversized())
    has_oversized_owners = not oversized_df.isEmpty()

    def multiply(vector: DataFrame) -> DataFrame:
        factors = vector.select("item", "factor")
        entries = skew_join(
            matrix.withColumnRenamed("item_b", "item"), factors, ["item"], "inner"
        )
        terms = entries.select("item_a", col("shared") * col("factor"))
        if has_oversized_owners:
            links = skew_join(
                oversized_df.withColumn("item", explode("items")),
                factors,
                ["item"],
                "inner",
            )
            owner_sums = links.groupBy("owner").agg(
                F.sum(col("factor") * col("weight")).alias("gathered")
            )
            terms = terms.union(
                oversized_df.join(owner_sums, "owner").select(
                    explode("items"), "gathered"
                )
            )
        # Carry the vector's columns through the aggregation to avoid joining them back.
        return add_up(
            union_all(
                [vector.withColumn("product", lit(0.0)), terms.toDF("item", "product")]
            ),
            ["item"],
        )

    return multiply


def _select_owner_items(
    rows: DataFrame, owner: Column, item: Column, mark: Column
) -> DataFrame:
    return rows.filter(owner.isNotNull()).select(
        owner.alias("owner"), item.alias("item"), is_true(mark).alias("mark")
    )


def _count_bands(links: DataFrame) -> int:
    return math.ceil(links.agg(count_distinct("item")).first()[0] / MAX_BASKET)


def _band(item_column: str, bands: int) -> Column:
    return pmod(F.hash(item_column), lit(bands))


def _aggregate_baskets(links: DataFrame, bands: int) -> DataFrame:
    """Group items by owner. Unless all distinct items fit in one basket, aggregate per band first to bound array size."""
    aggregations = [
        collect_set("item").alias("items"),
        collect_set(when(col("mark"), col("item"))).alias("marked"),
        bool_or("mark").alias("has_mark"),
    ]
    sizes = {"degree": F.size("items"), "marks": F.size("marked")}
    if bands <= 1:
        return links.groupBy("owner").agg(*aggregations).withColumns(sizes)

    owner_window = Window.partitionBy("owner")
    totals = {name: F.sum(size).over(owner_window) for name, size in sizes.items()}
    totals["has_mark"] = bool_or("has_mark").over(owner_window)
    return (
        links.groupBy("owner", _band("item", bands).alias("band"))
        .agg(*aggregations)
        .withColumns(totals)
        .groupBy("owner", *totals, when(_is_oversized(), col("band")).alias("band"))
        .agg(*(flatten(collect_list(name)).alias(name) for name in ("items", "marked")))
    )


def _is_oversized() -> Column:
    return col("degree") > MAX_BASKET
