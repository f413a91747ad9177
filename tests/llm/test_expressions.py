from itertools import accumulate

from pyspark.sql.functions import col

from funnelyard.llm import frames
from funnelyard.llm.expressions import (
    SPANS_SCHEMA,
    merge_spans,
    running_sums,
    text_slices,
)
from funnelyard.workspace import configured
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows


def spans(*pairs):
    return [{"start": start, "end": end} for start, end in pairs]


def test_merges_overlapping_nested_and_adjacent_spans(table):
    df = table(
        [(spans((9, 10), (0, 6), (1, 2), (6, 7), (9, 10)),), ([],)],
        f"spans {SPANS_SCHEMA}",
    )
    assert collect_sorted_rows(df.select(merge_spans(col("spans")))) == [
        ([],),
        (spans((0, 7), (9, 10)),),
    ]


def test_running_sums_carry_across_chunk_boundaries(table):
    arrays = [list(range(size)) for size in (0, 1, 64, 65, 1_000)]
    sums_df = table([(numbers,) for numbers in arrays], "numbers array<int>").select(
        running_sums(col("numbers"))
    )
    assert collect_sorted_rows(sums_df) == [
        (list(accumulate(numbers)),) for numbers in arrays
    ]


def test_text_slices_use_code_point_offsets_and_preserve_byte_order_marks(table):
    df = table(
        [("\ufeffa😀\ufffeé", spans((0, 2), (2, 3), (3, 5), (5, 5)))],
        f"text string, spans {SPANS_SCHEMA}",
    )
    assert collect_sorted_rows(df.select(text_slices(col("text"), col("spans")))) == [
        (["\ufeffa", "😀", "\ufffeé", ""],)
    ]


def test_join_with_bitset_prefilter_matches_left_join(spark, monkeypatch):
    monkeypatch.setattr(frames, "FILTER_WORDS", 4)
    left_df = spark.range(900).selectExpr("id % 600 AS key")
    right_df = spark.range(0, 600, 5).selectExpr("id AS key", "-id AS found")
    with configured(spark, NO_BROADCAST_CONF):
        assert collect_sorted_rows(
            frames.join_by_key(left_df, right_df)
        ) == collect_sorted_rows(left_df.join(right_df, "key", "left"))
