import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from funnelyard.functions.dates import (
    epoch_micros,
    hour_start,
    micros_between,
    parse_date,
)
from funnelyard.functions.draws import seeded_uniform
from funnelyard.functions.labels import format_id, map_lookup
from funnelyard.functions.numbers import round_half_even, safe_ratio, sum_money
from tests.support import at, day, collect_sorted_rows


@pytest.fixture
def evaluate(table):
    """Return a helper that evaluates an expression on a `value` column built from the given values."""
    return lambda expression, values, data_type: (
        table([(value,) for value in values], f"value {data_type}")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


def test_round_half_even_matches_numpy_on_ten_percent_of_prices(spark):
    cents = np.arange(-25_000, 25_000)
    rounded = (
        spark.range(-25_000, 25_000)
        .select(round_half_even(col("id") / 100 * 0.10, 2))
        .toArrow()[0]
    )
    assert np.array_equal(rounded, (cents / 100 * 0.10).round(2))


def test_round_half_even_rounds_ties_to_even_and_normalizes_negative_zero(evaluate):
    rounded = evaluate(
        round_half_even("value", 4).cast("string"),
        [13 / 32, -0.00001, -0.0, None],
        "double",
    )
    assert rounded == ["0.4062", "0.0", "0.0", None]


def test_sum_money_is_exact(table):
    amounts_df = table([(0.1,)] * 3 + [(1e12,), (None,), (-1e12,)], "amount double")
    assert collect_sorted_rows(amounts_df.agg(sum_money("amount"))) == [(0.3,)]


def test_safe_ratio_returns_null_for_zero_or_null_denominator(evaluate):
    assert evaluate(safe_ratio(lit(1), "value"), [4.0, 0.0, -0.0, None], "double") == [
        0.25,
        None,
        None,
        None,
    ]


def test_parse_date_accepts_only_valid_year_month_day_dates(evaluate):
    valid = ["2026-03-01", "2026-3-2", "2024-2-29"]
    invalid = [
        "03/04/2026",
        "2026-03",
        "2026-03-01 10:00:00",
        "2026-02-30",
        "0000-01-01",
        "20260301",
        "26-3-1",
    ]
    invalid += [" 2026-03-01", "2026-03-01\n", "2026-003-01", "٢٠٢٦-03-01", "", None]
    dates = evaluate(parse_date("value"), valid + invalid, "string")
    assert dates == [day("2026-03-01"), day("2026-03-02"), day("2024-02-29")] + [
        None
    ] * len(invalid)


def test_parse_date_with_custom_pattern(evaluate):
    assert evaluate(parse_date("value", "d/M/yyyy"), ["3/4/2026", "tbd"], "string") == [
        day("2026-04-03"),
        None,
    ]


def test_strict_parse_date_raises_on_invalid_date_but_allows_null(evaluate):
    assert evaluate(parse_date("value", strict=True), ["2026-3-1", None], "string") == [
        day("2026-03-01"),
        None,
    ]
    with pytest.raises(PySparkException, match="not a date: tbd"):
        evaluate(parse_date("value", strict=True), ["tbd"], "string")


def test_timestamp_arithmetic_ignores_session_time_zone_dst_gap(evaluate):
    dst_gap_timestamps = [at("2025-10-05 02:30:00.000001")]
    assert evaluate(hour_start("value"), dst_gap_timestamps, "timestamp_ntz") == [
        at("2025-10-05 02:00")
    ]
    assert evaluate(
        micros_between(hour_start("value"), "value"),
        dst_gap_timestamps,
        "timestamp_ntz",
    ) == [1_800_000_001]
    assert evaluate(
        epoch_micros("value"), [at("1969-12-31 23:59:59")], "timestamp_ntz"
    ) == [-1_000_000]


def test_format_id_pads_without_truncating(evaluate):
    assert evaluate(format_id("TRX-", "value", 6), [7, 1234567, None], "long") == [
        "TRX-000007",
        "TRX-1234567",
        None,
    ]


def test_map_lookup_returns_null_for_unknown_key_unless_strict(evaluate):
    assert evaluate(
        map_lookup("value", {"New": 0.1}), ["New", "new", None], "string"
    ) == [0.1, None, None]
    assert evaluate(map_lookup("value", {"SMS": [0.8, 0.3]}), ["SMS"], "string") == [
        [0.8, 0.3]
    ]
    with pytest.raises(PySparkException, match="no entry for key 'new'"):
        evaluate(map_lookup("value", {"New": 0.1}, strict=True), ["new"], "string")


def test_seeded_uniform_is_uniform_and_independent_across_seeds_and_salts(spark):
    random_cols = [
        seeded_uniform(1, "a", "id"),
        seeded_uniform(2, "a", "id"),
        seeded_uniform(1, "b", "id"),
    ]
    values = np.array(spark.range(20_000).select(*random_cols).toArrow().columns)
    assert 0 <= values.min() and values.max() < 1
    assert np.abs(np.sort(values) - np.linspace(0, 1, 20_000)).max() < 0.015
    assert np.abs(np.corrcoef(values) - np.eye(3)).max() < 0.03
