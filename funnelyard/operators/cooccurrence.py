"""Item co-occurrence counts, computed as a matrix product instead of a self-join.

If X is the binary owner-by-item matrix, the counts are the entries of X'X. Each task multiplies its own
block of owners and Spark sums the partial results, so per-owner item pairs are never exploded or shuffled.
"""

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    greatest,
    inline,
    least,
    lit,
    struct,
    when,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maximum owners (rows) and items (columns) per block, about 80 MB as a dense matrix.
BLOCK_HEIGHT = 10_000
BLOCK_WIDTH = 1_024


def compute_cooccurrence(
    baskets: DataFrame, items_column: str, weight_column: str | None = None
) -> DataFrame:
    """Return one row per co-occurring pair `item_a` <= `item_b`, with the number of common owners in `shared`.

    `baskets` has one row per owner, and `items_column` is an array of distinct, non-null strings. Each owner
    contributes 1, or its positive `weight_column` value. Diagonal entries hold each item's total.
    """
    weights = col(weight_column) if weight_column else lit(1)
    return (
        baskets.select(
            col(items_column).alias("items"), weights.cast("double").alias("weight")
        )
        .mapInArrow(_multiply_batches, "one string, other string, shared double")
        .groupBy(
            least("one", "other").alias("item_a"),
            greatest("one", "other").alias("item_b"),
        )
        .agg(F.sum("shared").alias("shared"))
    )


def with_item_totals(pairs: DataFrame) -> DataFrame:
    """Add each item's diagonal entry as `total_a` and `total_b`. A window partition holds at most one matrix row."""
    diagonal = when(col("item_a") == col("item_b"), col("shared"))
    return pairs.withColumns(
        {
            f"total_{side}": F.max(diagonal).over(Window.partitionBy(f"item_{side}"))
            for side in "ab"
        }
    )


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Expand the upper-triangular output of `compute_cooccurrence` into a full symmetric matrix."""
    item_a, item_b = col("item_a"), col("item_b")
    mirrored_pairs = array(
        struct(item_a, item_b), struct(item_b.alias("item_a"), item_a.alias("item_b"))
    )
    value_columns = [name for name in pairs.columns if name not in ("item_a", "item_b")]
    return pairs.select(inline(array_distinct(mirrored_pairs)), *value_columns)


def _multiply_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BLOCK_HEIGHT):
            yield from _multiply_block(batch.slice(start, BLOCK_HEIGHT))


def _multiply_block(block: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero upper-triangular entries of X'X for one block, halving it if it has too many items."""
    encoded_items = block["items"].flatten().dictionary_encode()
    labels = encoded_items.dictionary
    if len(labels) > BLOCK_WIDTH and block.num_rows > 1:
        yield from _multiply_block(block.slice(0, block.num_rows // 2))
        yield from _multiply_block(block.slice(block.num_rows // 2))
        return

    owner_indices = np.repeat(
        np.arange(block.num_rows), block["items"].value_lengths().to_numpy()
    )
    matrix = np.zeros((block.num_rows, len(labels)))
    matrix[owner_indices, encoded_items.indices.to_numpy()] = np.sqrt(
        block["weight"].to_numpy()
    )[owner_indices]
    for start in range(0, len(labels), BLOCK_WIDTH):
        stripe = np.triu(matrix[:, start : start + BLOCK_WIDTH].T @ matrix[:, start:])
        row_indices, col_indices = np.nonzero(stripe)
        columns = [
            labels.take(row_indices + start),
            labels.take(col_indices + start),
            pa.array(stripe[row_indices, col_indices]),
        ]
        yield pa.record_batch(columns, names=["one", "other", "shared"])
