"""Column expressions for text and spans. All run in time linear in the text length, regardless of the span count.

A span is a struct of zero-based `start` (inclusive) and `end` (exclusive) offsets.
"""

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    coalesce,
    col,
    concat,
    crc32,
    decode,
    element_at,
    encode,
    flatten,
    get,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    substring,
    transform,
    translate,
    zip_with,
)

SPANS_SCHEMA = "array<struct<start: int, end: int>>"
PREFIX_SUM_BLOCK_SIZE = 64
UTF32_BOM = b"\x00\x00\xfe\xff"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase only A-Z, which preserves string length."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(n_folds: int) -> Column:
    """Return true for about one in `n_folds` documents, based on the CRC32 of `doc_id`, and false for null ids."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`. Spark would otherwise recompute it per element in array functions."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def span(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def empty_spans() -> Column:
    return F.array().cast(SPANS_SCHEMA)


def total_span_length(spans: Column) -> Column:
    """Return the total length of `spans`, which must not overlap."""
    return aggregate(
        spans, lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: (i == size(ends) - 1) | (get(starts, i + 1) > end)
        )
        return zip_with(merged_starts, merged_ends, span)

    sorted_bounds = F.array(sort_array(spans["start"]), sort_array(spans["end"]))
    return let(sorted_bounds, lambda bounds: merge(bounds[0], bounds[1]))


def gaps_between(spans: Column, length: Column) -> Column:
    """Return the gaps before, between and after sorted, disjoint `spans`. There is always one more gap than spans."""
    return zip_with(
        concat(F.array(lit(0)), spans["end"]),
        concat(spans["start"], F.array(length)),
        span,
    )


def byte_slices(content: Column, spans: Column, width: int = 1) -> Column:
    """Extract the bytes covered by each span, with offsets measured in units of `width` bytes."""

    def slice_span(data: Column, s: Column) -> Column:
        return substring(data, s["start"] * width + 1, (s["end"] - s["start"]) * width)

    return let(content, lambda data: transform(spans, lambda s: slice_span(data, s)))


def text_slices(text: Column, spans: Column) -> Column:
    """Extract the code points covered by each span. Encoding as UTF-32 allows constant-time access by offset."""
    slices = byte_slices(encode(text, "UTF-32"), spans, width=4)
    return transform(
        slices, lambda part: decode(concat(lit(UTF32_BOM), part), "UTF-32")
    )


def running_sums(values: Column) -> Column:
    """Return the inclusive prefix sums of an integer array."""

    def append_sum(sums: Column, value: Column) -> Column:
        return array_append(sums, element_at(sums, -1) + value)

    def scan_block(offset: Column, block: Column) -> Column:
        return F.slice(
            aggregate(block, F.array(offset), append_sum), 2, PREFIX_SUM_BLOCK_SIZE
        )

    def scan_all_blocks(blocks: Column) -> Column:
        block_totals = transform(
            blocks, lambda block: aggregate(block, lit(0), lambda acc, x: acc + x)
        )
        offsets = F.slice(
            aggregate(block_totals, F.array(lit(0)), append_sum), 1, size(blocks)
        )
        return flatten(zip_with(offsets, blocks, scan_block))

    def split_into_blocks(array: Column) -> Column:
        # Each append copies the array, so compute prefix sums in small blocks rather than over the whole input.
        starts = sequence(lit(1), size(array) + 1, lit(PREFIX_SUM_BLOCK_SIZE))
        return transform(
            starts, lambda start: F.slice(array, start, PREFIX_SUM_BLOCK_SIZE)
        )

    return let(let(values, split_into_blocks), scan_all_blocks)
