import math
import random
from collections import Counter
from fractions import Fraction
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    first,
    last,
    lit,
    spark_partition_id,
)

from funnelyard.errors import DuplicateKeyError
from funnelyard.operators.baskets import (
    MAX_BASKET,
    make_cooccurrence_matvec,
    build_baskets,
)
from funnelyard.operators.components import find_connected_components
from funnelyard.operators.cooccurrence import BLOCK_WIDTH, compute_cooccurrence
from funnelyard.operators.joins import lookup_join, skew_join
from funnelyard.operators.keys import latest_per_key, deduplicate_and_drop_conflicts
from funnelyard.operators.matrix import compute_expected_visits
from funnelyard.operators.ranking import (
    exact_quantiles,
    with_group_row_number,
    with_sequence_ids,
    top_k_per_group,
    with_rank,
)
from funnelyard.operators.sampling import (
    sample_per_group,
    flag_stratified_sample,
    assign_by_weight,
)
from funnelyard.operators.skew import find_hot_keys
from funnelyard.operators.timeline import (
    NextValue,
    PreviousValue,
    PrecedingSum,
    scan_timeline,
)
from funnelyard.workspace import configured
from tests.support import (
    NO_BROADCAST_CONF,
    get_physical_plan,
    collect_sorted_rows,
    count_executed_scans,
)

NO_COALESCE_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def test_deduplicates_identical_rows_and_drops_conflicting_keys(table):
    rows = [
        ("a", 1.0),
        ("a", 1.0),
        ("b", 1.0),
        ("b", None),
        ("c", None),
        ("d", 0.0),
        ("d", -0.0),
        (None, 1.0),
    ]
    assert collect_sorted_rows(
        deduplicate_and_drop_conflicts(table(rows, "id string, x double"), "id")
    ) == [("a", 1), ("c", None), ("d", 0)]


def test_latest_per_key_treats_null_version_as_oldest(table):
    df = table(
        [("a", None, "z"), ("a", 1, "y"), ("a", 2, None), ("b", None, "x")],
        "id string, v int, x string",
    )
    assert collect_sorted_rows(latest_per_key(df, ["id"], ["v"])) == [
        ("a", 2, None),
        ("b", None, "x"),
    ]


def test_lookup_join_rejects_duplicate_key_even_if_unmatched(table):
    fact = table([("a",)], "id string")
    dimension = table([("a", 1), ("b", 2), ("b", 2)], "id string, x int")
    with pytest.raises(DuplicateKeyError, match="'b'"):
        lookup_join(fact, dimension, "id", ["x"])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("hot", ["7", "NULL"])
def test_salted_join_matches_unsalted_join(spark, how, hot):
    df = spark.range(0, 6_000, 1, 8).selectExpr(
        "id", f"if(id % 3 = 0, {hot}, id % 500) AS key"
    )
    lookup = spark.range(800).selectExpr("nullif(id % 400, 1) AS key", "id AS partner")
    with configured(spark, NO_BROADCAST_CONF):
        joined = skew_join(df, lookup, ["key"], how)
        assert "_salt" in get_physical_plan(joined)
        assert collect_sorted_rows(joined) == collect_sorted_rows(
            df.join(lookup, "key", how), *joined.columns
        )


def test_skew_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(0, 96_000, 1, 32).selectExpr("if(id % 3 = 0, 0, id) AS key")
    with configured(spark, NO_BROADCAST_CONF | NO_COALESCE_CONF):
        joined = skew_join(
            df, spark.range(96_000).selectExpr("id AS key", "id AS partner"), ["key"]
        )
        partition_sizes = Counter(
            collect_sorted_rows(joined.select(spark_partition_id()))
        )
    assert max(partition_sizes.values()) < 96_000 / 8


def test_hot_key_partition_count_scales_with_key_frequency(spark):
    df = spark.range(200_000).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 10 = 1 THEN 1 ELSE id END AS key"
    )
    with configured(spark, NO_COALESCE_CONF):
        hot_keys = find_hot_keys(df, ["key"])
    partitions_by_key = dict(
        collect_sorted_rows(
            spark.range(3).toDF("key").withColumn("partitions", hot_keys.fill(["key"]))
        )
    )
    assert partitions_by_key == {
        0: pytest.approx(17, abs=1),
        1: pytest.approx(4, abs=1),
        2: None,
    }


def test_skew_join_broadcasts_lookup_only_within_threshold(spark):
    df = spark.range(100).withColumn("x", lit(1))
    small_lookup, large_lookup = (
        spark.range(size).selectExpr("id", "id AS y") for size in (100, 10**10)
    )
    assert "Broadcast" in get_physical_plan(skew_join(df, small_lookup, ["id"]))
    assert "Broadcast" not in get_physical_plan(skew_join(df, large_lookup, ["id"]))


def test_sequence_ids_are_consecutive_for_any_key_distribution(table):
    keys = sorted(
        {
            -(2**63),
            2**63 - 1,
            *range(65_530, 65_540),
            *(sign * 3**n for sign in (1, -1) for n in range(39)),
        }
    )
    numbered = with_sequence_ids(
        table([(key,) for key in keys], "key long").repartition(5), "id", "key", "T", 2
    )
    assert collect_sorted_rows(numbered) == [
        (key, f"T{number:02d}") for number, key in enumerate(keys, start=1)
    ]


def test_sequence_ids_compute_block_counts_once(spark, small_dir):
    checkouts = spark.read.parquet(f"{small_dir}/checkouts.parquet")
    assert (
        count_executed_scans(with_sequence_ids(checkouts, "id", "checkout_id", "T", 2))
        == 2
    )


@pytest.mark.parametrize(
    "settings", [{}, NO_BROADCAST_CONF], ids=["few rows", "many rows"]
)
def test_rank_is_one_plus_count_of_greater_values(spark, table, settings):
    values = [
        0.0,
        -0.0,
        5e-324,
        1.0,
        1.0,
        1.0 + 2**-52,
        1.5,
        -1.0,
        -1.0 - 2**-52,
        1e308,
        -1e308,
        *range(-40, 40, 7),
    ]
    with configured(spark, settings):
        ranked = collect_sorted_rows(
            with_rank(
                table([(value,) for value in [None, *values]], "value double"),
                "rank",
                "value",
            )
        )
    assert ranked == [
        (None, None),
        *(
            (value, 1 + sum(other > value for other in values))
            for value in sorted(values)
        ),
    ]


def test_group_row_numbers_are_consecutive_and_independent_of_partitioning(spark):
    df = spark.range(9_000).selectExpr(
        "string(id) AS key", "string(least(id % 5, 2)) AS team"
    )
    numbered = collect_sorted_rows(
        with_group_row_number(df, "number", "team", "key"), "team", "number", "key"
    )
    assert [number for _, number, _ in numbered] == [
        *range(1, 1801),
        *range(1, 1801),
        *range(1, 5401),
    ]
    assert (
        collect_sorted_rows(
            with_group_row_number(df.repartition(3), "number", "team", "key"),
            "team",
            "number",
            "key",
        )
        == numbered
    )


@pytest.mark.parametrize("k", [3, 1_500])
def test_top_k_per_group(spark, k):
    top = top_k_per_group(
        spark.range(4_000).withColumn("team", col("id") % 2),
        "n",
        ["team"],
        [desc("id")],
        k,
    )
    assert collect_sorted_rows(top, "team", "n", "id") == [
        (t, n, 4_000 + t - 2 * n) for t in (0, 1) for n in range(1, k + 1)
    ]


def test_small_top_k_applies_partial_limit_before_shuffle(spark):
    top = top_k_per_group(
        spark.range(100).withColumn("team", col("id") % 2), "n", ["team"], ["id"], 10
    )
    assert "Partial" in get_physical_plan(top).split("Exchange")[1]


def test_quantiles_are_exact(table):
    rng = random.Random(0)
    group_specs = [
        ("one", 5, 1),
        ("ties", 3, 50),
        (None, 2**50, 70),
        ("ten", 10**6, 10),
    ]
    groups = {
        name: sorted(rng.randrange(-bound, bound) for _ in range(size))
        for name, bound, size in group_specs
    }
    histogram = [
        (name, *entry)
        for name, values in groups.items()
        for entry in Counter(values).items()
    ]
    probabilities = {
        "low": Fraction(1, 10),
        "middle": Fraction(1, 2),
        "high": Fraction(7, 10),
        "top": Fraction(1),
    }
    actual = exact_quantiles(
        table(histogram, "name string, value long, count long"),
        ["name"],
        "value",
        probabilities,
    )
    assert {name: quantiles for name, *quantiles in collect_sorted_rows(actual)} == {
        name: [
            values[math.ceil(probability * len(values)) - 1]
            for probability in probabilities.values()
        ]
        for name, values in groups.items()
    }


@pytest.mark.parametrize("split", [True, False])
def test_timeline_scan_matches_window_partitioned_by_key(spark, split):
    df = spark.range(3_000).selectExpr(
        "id",
        "least(id % 60, 30) AS key",
        "TIMESTAMP_NTZ '1969-12-30 00:00:00' + make_dt_interval(0, 0, nullif(pmod(hash(id), 400), 0) * 20) AS time",
        "if(id % 41 = 0, id, NULL) AS value",
    )
    value = col("value")
    scans = {"a": PreviousValue(value), "b": NextValue(value), "c": PrecedingSum(value)}
    scanned = scan_timeline(
        df,
        ["key"],
        ["time", "id"],
        find_hot_keys(df, ["key"]) if split else None,
        **scans,
    )
    assert ("_stretch" in get_physical_plan(scanned)) == split
    window = Window.partitionBy("key").orderBy("time", "id")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    following = window.rowsBetween(1, Window.unboundedFollowing)
    expected = df.select(
        "id",
        last(value, True).over(preceding),
        first(value, True).over(following),
        coalesce(F.sum(value).over(preceding), lit(0)),
    )
    assert collect_sorted_rows(scanned, "id", "a", "b", "c") == collect_sorted_rows(
        expected
    )


def test_timeline_scan_distributes_hot_key_with_identical_timestamps(spark):
    df = spark.range(32_000).selectExpr(
        "id", "0 AS key", "TIMESTAMP_NTZ '2026-01-01 10:00:00' AS time"
    )
    with configured(spark, NO_COALESCE_CONF):
        scanned = scan_timeline(
            df,
            ["key"],
            ["time", "id"],
            find_hot_keys(df, ["key"]),
            before=PrecedingSum(lit(1)),
        )
        actual = collect_sorted_rows(
            scanned.select("id", "before", spark_partition_id())
        )
    assert [row[:2] for row in actual] == [(number, number) for number in range(32_000)]
    assert (
        max(Counter(partition_id for *_, partition_id in actual).values()) < 32_000 / 4
    )


def test_cooccurrence_across_multiple_blocks(table):
    rng = random.Random(0)
    items = [str(number) for number in range(3 * BLOCK_WIDTH)]
    baskets = [rng.sample(items, rng.randint(0, 5)) for _ in range(1_500)] + [
        items[: BLOCK_WIDTH + 9]
    ]
    expected = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    actual = compute_cooccurrence(
        table([(basket,) for basket in baskets], "items array<string>").coalesce(2),
        "items",
    ).toArrow()
    assert {
        (a, b): count for a, b, count in zip(*actual.to_pydict().values(), strict=True)
    } == expected


def test_cooccurrence_matvec_keeps_items_absent_from_all_baskets(table):
    baskets = [
        ("x", ["a", "b"], 2, 0.5),
        ("y", ["b", "c"], 2, 2.0),
        ("z", ["b"], 1, 1.0),
    ]
    matvec = make_cooccurrence_matvec(
        table(baskets, "owner string, items array<string>, degree int, weight double")
    )
    vector = table(zip("abcd", [100.0, 10.0, 1.0, 5.0]), "item string, factor double")
    assert dict(
        collect_sorted_rows(matvec(vector), "item", "product")
    ) == pytest.approx({"a": 55, "b": 87, "c": 22, "d": 0})


def test_expected_visits_for_large_markov_chain(spark):
    states = spark.range(6_000).selectExpr("id AS origin")
    transitions = states.selectExpr(
        "origin",
        "inline(array(struct(origin, 0d), struct(origin ^ 1 AS origin, 0.5d)))",
    )
    visits = compute_expected_visits(
        transitions.toDF("origin", "target", "chance")
    ).selectExpr("origin = target", "visits")
    assert (
        collect_sorted_rows(visits)
        == [(False, pytest.approx(2 / 3))] * 6_000
        + [(True, pytest.approx(4 / 3))] * 6_000
    )


def test_oversized_basket_is_split_without_changing_results(table):
    items = [str(number) for number in range(40 * MAX_BASKET)]
    indices_by_owner = {
        "scanner": range(len(items)),
        "full": range(MAX_BASKET),
        "few": [5, 30_000],
    }
    edges = [
        (owner, items[i], i == 5)
        for owner, indices in indices_by_owner.items()
        for i in indices
    ]
    df = table(
        [*edges, *edges[:9], ("few", None, None), (None, "7", True)],
        "who string, what string, mark boolean",
    )
    baskets = build_baskets(df, *map(col, df.columns)).withColumn(
        "weight", 1 / col("degree")
    )
    assert (
        max(collect_sorted_rows(baskets.select(F.size("items"))))[0] < 1.2 * MAX_BASKET
    )
    assert set(collect_sorted_rows(baskets, "owner", "degree", "marks")) == {
        (owner, len(indices), 1) for owner, indices in indices_by_owner.items()
    }

    vector = np.random.default_rng(0).random(len(items))
    expected = np.zeros(len(items))
    for indices in indices_by_owner.values():
        expected[indices] += vector[indices].mean()
    factors = table(zip(items, vector), "item string, factor double")
    actual = dict(
        collect_sorted_rows(
            make_cooccurrence_matvec(baskets)(factors), "item", "product"
        )
    )
    np.testing.assert_allclose([actual[item] for item in items], expected)


def test_connected_components_handle_long_paths_and_star_graphs(table):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *pairwise(path),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    expected = (
        [(node, 0) for node in range(1, 60)]
        + [(node, 100) for node in [*range(101, 150), 199]]
        + [(401, 400)]
    )
    assert (
        collect_sorted_rows(find_connected_components(table(edges, "a int, b int")))
        == expected
    )


def test_sample_per_group_caps_size_and_is_deterministic_per_seed(spark):
    df = spark.range(1_003).selectExpr("id", "id < 3 AS small")
    sample = collect_sorted_rows(
        sample_per_group(df, ["small"], "id", 10), "small", "draw_no", "id"
    )
    assert [draw_no for _, draw_no, _ in sample] == [*range(1, 11), 1, 2, 3]
    assert (
        collect_sorted_rows(
            sample_per_group(df.repartition(3), ["small"], "id", 10),
            "small",
            "draw_no",
            "id",
        )
        == sample
    )
    assert (
        collect_sorted_rows(
            sample_per_group(df, ["small"], "id", 10, seed=7), "small", "draw_no", "id"
        )
        != sample
    )


def test_weighted_assignment_matches_weights_and_is_independent_of_other_rows(spark):
    weights = {"A": 1, "never": 0, "B": 3}
    assignments = dict(
        collect_sorted_rows(
            assign_by_weight(spark.range(20_000), "cell", "id", weights)
        )
    )
    assert Counter(assignments.values()) == pytest.approx(
        {"A": 5_000, "B": 15_000}, abs=300
    )
    assert (
        dict(
            collect_sorted_rows(
                assign_by_weight(spark.range(50, 90), "cell", "id", weights)
            )
        ).items()
        <= assignments.items()
    )
    with pytest.raises(ValueError):
        assign_by_weight(spark.range(1), "cell", "id", {"A": -1, "B": 2})


def test_stratified_sample_matches_rate_per_stratum(spark):
    df = spark.range(40_000).selectExpr(
        "id", "array('none', 'some', 'all', NULL)[int(id % 4)] AS stratum"
    )
    rates = {"none": 0, "some": 0.3, "all": 1}
    sampled_counts = (
        flag_stratified_sample(df, "stratum", "id", rates)
        .groupBy("stratum")
        .agg(F.sum(col("sampled").cast("int")))
    )
    assert collect_sorted_rows(sampled_counts) == [
        (None, 0),
        ("all", 10_000),
        ("none", 0),
        ("some", pytest.approx(3_000, abs=230)),
    ]
    with pytest.raises(PySparkException, match="no entry for key"):
        flag_stratified_sample(df, "stratum", "id", rates, strict=True).toArrow()
