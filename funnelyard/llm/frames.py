"""Helpers for materializing intermediate corpus DataFrames and joining per-text results back to their source rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    getbit,
    length,
    lit,
    pmod,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from funnelyard.llm.expressions import text_or_empty
from funnelyard.operators.frames import union_all
from funnelyard.operators.joins import skew_join
from funnelyard.sizes import fits_broadcast
from funnelyard.workspace import configured, materialize

MATERIALIZE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Limit the batch size: text rows are wide, and the JVM and Python each buffer one or two batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Shuffle files are never reread after materialization, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}
# Maximum size of the join key Bloom filter in 64-bit words, regardless of the number of keys.
FILTER_WORDS = 2**20


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize `rows` to shared storage so that they survive executor loss and generated row ids stay stable."""
    with configured(rows.sparkSession, MATERIALIZE_CONF):
        return materialize(rows, label)


def content_hash(content: Column) -> Column:
    """Return a 128-bit hash (truncated SHA-256) of a string or binary column."""
    return unhex(substring(sha2(content, 256), 1, 32))


def join_by_key(rows: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Left-join wide `rows` to the materialized `lookup_df` on `key`, shuffling only the rows that may match.

    If `lookup_df` is too large to broadcast, a single-hash Bloom filter of its keys is broadcast instead.
    The filter saturates at a few hundred million keys, at which point all rows are shuffled.
    """
    if fits_broadcast(lookup_df):
        return skew_join(rows, lookup_df, ["key"])
    word_index = pmod(xxhash64("key"), lit(FILTER_WORDS))
    bit_index = pmod(F.hash("key"), lit(64))
    mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bloom_filter_df = lookup_df.groupBy(word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    probed_df = rows.join(broadcast(bloom_filter_df), word_index == col("word"), "left")
    may_match = getbit("bits", bit_index).eqNullSafe(1)
    candidates_df, unmatched_df = (
        probed_df.filter(condition).select(*rows.columns)
        for condition in (may_match, ~may_match)
    )
    return union_all([skew_join(candidates_df, lookup_df, ["key"]), unmatched_df])


def join_by_content_hash(
    docs: DataFrame, lookup_df: DataFrame, otherwise: Mapping[str, Column]
) -> DataFrame:
    """Left-join `docs` to `lookup_df` on the content hash of `text`. `lookup_df` must have one row per `key`.

    `otherwise` maps each column to add to its default value for unmatched rows. Joining on content makes the result
    independent of null or duplicate ids. Existing columns of `docs` with the same names are overwritten.
    """
    keyed_df = docs.drop(*otherwise).select(
        struct("*").alias("row"), content_hash(text_or_empty()).alias("key")
    )
    lookup_columns = (
        coalesce(name, default).alias(name) for name, default in otherwise.items()
    )
    return join_by_key(keyed_df, lookup_df).select("row.*", *lookup_columns)


def replace_doc_text(rows: DataFrame, doc_col: str, text: Column) -> DataFrame:
    """Expand the struct column `doc_col`, overwriting its text field wherever `text` is not null.

    If the struct has an `n_chars` field, it is updated to match the new text.
    """
    updated_doc = col(doc_col).withField("text", coalesce("edit", f"{doc_col}.text"))
    if "n_chars" in rows.schema[doc_col].dataType.names:
        updated_doc = updated_doc.withField(
            "n_chars", coalesce(length("edit"), f"{doc_col}.n_chars")
        )
    return (
        rows.select(doc_col, text.alias("edit"))
        .select(updated_doc.alias(doc_col))
        .select(f"{doc_col}.*")
    )
