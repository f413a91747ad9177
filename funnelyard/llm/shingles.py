"""TF-IDF vectors over word shingles, with exact document frequencies.

A corpus has about as many distinct shingles as words, so one row per shingle would be several times the corpus size.
Texts are grouped into blocks instead. Each block pre-aggregates its counts and shuffles them packed by hash range, and
gets back global counts only for shingles in at least two texts. A frequent shingle is shuffled once per block.
A second aggregation, over texts that share most of their shingles, discounts near-duplicates from those counts.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, monotonically_increasing_id, octet_length

from funnelyard.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    pack_column,
    compute_prefix_hashes,
    concat_ranges,
    find_run_starts,
    splitmix64,
    split_words,
    unpack_column,
    normalize_texts,
)
from funnelyard.llm.frames import stored

Batches = Iterator[pa.RecordBatch]
CountFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

BLOCK_BYTES = 2**21
TEXT_BYTES_PER_RANGE = 2**22
COUNTS_SCHEMA = "block long, hashes binary, counts binary"
OVERLAPS_SCHEMA = "block long, node long, shingles binary, counts binary, holders binary, own long, copies long"
VECTORS_SCHEMA = (
    "node long, shingles binary, weights binary, shared double, total double"
)
# The relative error from summing the same weights in a different order is far below this tolerance.
ROUNDING_TOLERANCE = 1e-9
# Fractional document counts use fixed-point precision, so their sum is exact in any order.
FIXED_POINT_SCALE = 2**26


class Shingles(NamedTuple):
    """A block's sorted, distinct `hashes`, and the `count` of each pair of `text` index and hash index (`entry`)."""

    hashes: np.ndarray
    text: np.ndarray
    entry: np.ndarray
    count: np.ndarray


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Materialize rows, whose `text` must be non-null, adding a unique `node` ID, a `block` ID and the size in `bytes`."""

    def add_block_ids(batches: Batches) -> Batches:
        for block_id, chunk in enumerate(
            iter_chunks(batches, "text", BLOCK_BYTES),
            TaskContext.get().partitionId() << 32,
        ):
            yield chunk.append_column("block", pa.array(np.full(len(chunk), block_id)))

    blocks = texts.mapInArrow(
        add_block_ids, texts.withColumn("block", lit(None).cast("long")).schema
    )
    with_ids = blocks.withColumns(
        {"node": monotonically_increasing_id(), "bytes": octet_length("text")}
    )
    return stored(with_ids, "texts")


def build_tfidf_vectors(
    texts: DataFrame, words: int, min_shared_ratio: float
) -> DataFrame:
    """Build vectors for the texts from `assign_blocks` that share at least `min_shared_ratio` of their weight with others.

    A shingle's weight is its count times 1 + ln((1 + texts) / (1 + frequency)), where frequency is its document
    frequency, at least 1. A text contributes only 1/k to that frequency if over half of its distinct shingles each occur
    in k or more texts. A cluster of near-duplicates therefore counts about once, so that in a large cluster the edits do
    not outweigh the shared content.

    `shingles` and `weights` list the shingles that also occur in another text, in ascending hash order. `shared` is
    their combined weight, and `total` is the weight of all the text's shingles.
    """
    num_texts, num_bytes = texts.agg(F.count("*"), F.sum("bytes")).first()
    doc_freqs = _aggregate_global_counts(
        texts.select("block", "text"),
        partial(_count_document_frequencies, words=words),
        num_bytes,
        np.uint32,
        above=1,
    )
    blocks = (
        texts.select("block", "node", "text")
        .groupBy("block")
        .cogroup(doc_freqs.groupBy("block"))
    )
    overlaps = blocks.applyInArrow(
        lambda block, global_counts: _find_overlaps(
            block, global_counts, words, min_shared_ratio
        ),
        OVERLAPS_SCHEMA,
    )
    overlaps = stored(overlaps, "overlaps")

    num_bytes = overlaps.agg(F.sum(octet_length("shingles"))).first()[0]
    excess_counts = _aggregate_global_counts(
        overlaps.select("block", "shingles", "copies"),
        _count_duplicate_excess,
        num_bytes,
        np.float64,
        above=0,
    )
    blocks = overlaps.groupBy("block").cogroup(excess_counts.groupBy("block"))
    return blocks.applyInArrow(
        lambda block, global_counts: _compute_block_weights(
            block, global_counts, num_texts, min_shared_ratio
        ),
        VECTORS_SCHEMA,
    )


def extract_shingles(texts: pa.Array, words: int) -> Shingles:
    """Hash every word n-gram of length `words`, ignoring ASCII case and punctuation. A shorter text is one shingle."""
    tokens = split_words(normalize_texts(texts))
    prefix_hashes, offsets = compute_prefix_hashes(tokens.vocabulary)
    word_counts = np.bincount(tokens.text, minlength=len(texts))
    starts = sizes_to_offsets(np.maximum(word_counts, words))
    padded_hashes = np.zeros(starts[-1] + words, np.uint64)
    padded_hashes[concat_ranges(starts[:-1], word_counts)] = splitmix64(
        prefix_hashes[offsets[1:] - 1]
    )[tokens.entry]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(words):
        rolling_hashes = (
            rolling_hashes * 0x9E3779B97F4A7C15
            + padded_hashes[shift : shift + len(rolling_hashes)]
        )
    shingle_counts = np.where(
        word_counts > 0, np.maximum(word_counts - words + 1, 1), 0
    )
    hashes, hash_idx = np.unique(
        rolling_hashes[concat_ranges(starts[:-1], shingle_counts)], return_inverse=True
    )
    pair_keys, term_freqs = np.unique(
        np.repeat(np.arange(len(texts)), shingle_counts) << 32 | hash_idx,
        return_counts=True,
    )
    return Shingles(hashes, pair_keys >> 32, pair_keys & (2**32 - 1), term_freqs)


def _aggregate_global_counts(
    rows: DataFrame, tally: CountFunction, size: int | None, dtype: type, above: int
) -> DataFrame:
    """Sum the counts from `tally` across blocks, and return each block's hashes whose global count exceeds `above`."""
    count_blocks = partial(
        _count_blocks,
        tally=tally,
        dtype=dtype,
        hash_ranges=math.ceil((size or 1) / TEXT_BYTES_PER_RANGE),
    )
    partial_counts = rows.mapInArrow(
        count_blocks, f"range long, {COUNTS_SCHEMA}"
    ).groupBy("range")
    return stored(
        partial_counts.applyInArrow(
            lambda sent: _aggregate_hash_range(sent, dtype, above), COUNTS_SCHEMA
        ),
        "shingles",
    )


def _count_blocks(
    batches: Batches, tally: CountFunction, dtype: type, hash_ranges: int
) -> Batches:
    for batch in batches:
        block_ids = batch["block"].to_numpy()
        for low, high in pairwise([*find_run_starts(block_ids), len(block_ids)]):
            hashes, counts = tally(batch[low:high])
            range_ids = ((hashes >> 32) * hash_ranges >> 32).view(np.int64)
            offsets = np.append(find_run_starts(range_ids), len(range_ids))
            columns = {
                "range": range_ids[offsets[:-1]],
                "block": np.full(len(offsets) - 1, block_ids[low]),
                "hashes": pack_column(hashes, offsets),
                "counts": pack_column(counts.astype(dtype), offsets),
            }
            yield pa.record_batch(columns)


def _count_document_frequencies(
    texts: pa.RecordBatch, words: int
) -> tuple[np.ndarray, np.ndarray]:
    shingles = extract_shingles(texts["text"], words)
    return shingles.hashes, np.bincount(shingles.entry)


def _count_duplicate_excess(overlaps: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return how much each shingle's document frequency is inflated by counting every near-duplicate in full."""
    shingles, offsets = unpack_column(overlaps["shingles"], np.uint64)
    hashes, hash_idx = np.unique(shingles, return_inverse=True)
    excess = 1 - FIXED_POINT_SCALE // overlaps["copies"].to_numpy() / FIXED_POINT_SCALE
    return hashes, np.bincount(hash_idx, np.repeat(excess, np.diff(offsets)))


def _aggregate_hash_range(sent: pa.Table, dtype: type, above: int) -> pa.Table:
    hashes, offsets = unpack_column(sent["hashes"], np.uint64)
    hash_idx = np.unique(hashes, return_inverse=True)[1]
    totals = np.bincount(hash_idx, unpack_column(sent["counts"], dtype)[0])[hash_idx]
    selected_idx = np.flatnonzero(totals > above)
    selected_offsets = np.searchsorted(selected_idx, offsets)
    columns = {
        "block": sent["block"],
        "hashes": pack_column(hashes[selected_idx], selected_offsets),
        "counts": pack_column(totals[selected_idx], selected_offsets),
    }
    return pa.table(columns).filter(np.diff(selected_offsets) > 0)


def _lookup_global_counts(
    hashes: np.ndarray, global_counts: pa.Table, otherwise: float
) -> np.ndarray:
    counts = np.full(len(hashes), otherwise, np.float64)
    counts[
        np.searchsorted(hashes, unpack_column(global_counts["hashes"], np.uint64)[0])
    ] = unpack_column(global_counts["counts"], np.float64)[0]
    return counts


def _find_overlaps(
    block: pa.Table, global_counts: pa.Table, words: int, min_shared_ratio: float
) -> pa.Table:
    """Return the shared shingles of each text that may reach `min_shared_ratio` or has near-duplicates (`copies` > 1).

    `own` counts the occurrences of shingles unique to the text. These have the highest IDF, so the shared ratio by
    count is an upper bound on the shared ratio by weight.
    """
    shingles = extract_shingles(block["text"], words)
    doc_freqs = _lookup_global_counts(shingles.hashes, global_counts, 1).astype(
        np.int64
    )[shingles.entry]
    distinct_counts = np.bincount(shingles.text, minlength=len(block))
    copies = np.ones(len(block), np.int64)
    median_idx = (sizes_to_offsets(distinct_counts)[:-1] + (distinct_counts - 1) // 2)[
        distinct_counts > 0
    ]
    copies[distinct_counts > 0] = np.sort(shingles.text << 40 | doc_freqs)[
        median_idx
    ] & (2**40 - 1)
    shared_idx = np.flatnonzero(doc_freqs > 1)
    total_counts = np.bincount(shingles.text, shingles.count, len(block)).astype(
        np.int64
    )
    shared_counts = np.bincount(
        shingles.text[shared_idx], shingles.count[shared_idx], len(block)
    ).astype(np.int64)
    offsets = sizes_to_offsets(
        np.bincount(shingles.text[shared_idx], minlength=len(block))
    )
    columns = {
        "block": block["block"],
        "node": block["node"],
        "shingles": pack_column(shingles.hashes[shingles.entry[shared_idx]], offsets),
        "counts": pack_column(shingles.count[shared_idx].astype(np.uint32), offsets),
        "holders": pack_column(doc_freqs[shared_idx], offsets),
        "own": total_counts - shared_counts,
        "copies": copies,
    }
    return pa.table(columns).filter(
        (copies > 1)
        | (shared_counts > total_counts * (min_shared_ratio - ROUNDING_TOLERANCE))
    )


def _compute_block_weights(
    block: pa.Table, excess_counts: pa.Table, num_texts: int, min_shared_ratio: float
) -> pa.Table:
    def idf(doc_freq: np.ndarray | int) -> np.ndarray:
        return 1 + np.log((1 + num_texts) / (1 + np.maximum(doc_freq, 1)))

    shingles, offsets = unpack_column(block["shingles"], np.uint64)
    hashes, hash_idx = np.unique(shingles, return_inverse=True)
    doc_freqs = (
        unpack_column(block["holders"], np.int64)[0]
        - _lookup_global_counts(hashes, excess_counts, 0)[hash_idx]
    )
    weights = unpack_column(block["counts"], np.uint32)[0] * idf(doc_freqs)
    shared_weight = np.bincount(
        np.repeat(np.arange(len(block)), np.diff(offsets)), weights, len(block)
    ).astype(np.float64)
    total_weight = shared_weight + block["own"].to_numpy() * idf(1)
    columns = {
        "node": block["node"],
        "shingles": pack_column(shingles, offsets),
        "weights": pack_column(weights, offsets),
        "shared": shared_weight,
        "total": total_weight,
    }
    return pa.table(columns).filter(
        shared_weight > total_weight * (min_shared_ratio - ROUNDING_TOLERANCE)
    )
