"""Near-duplicate detection using improved consistent weighted sampling (weighted MinHash) over TF-IDF shingles.

See Ioffe, "Improved Consistent Sampling, Weighted Minhash and L1 Sketching" (2010). Two texts produce the same sample
with probability equal to their weighted Jaccard similarity. Texts that match on a full band of samples share an LSH
bucket, and get an edge if their exact similarity meets the threshold. Duplicate groups are the connected components.

Pairs within a bucket are never materialized. Each member is first compared with the bucket's pivot, which resolves a
group of any size in linear time. Members outside the pivot's group are then compared with the other members tile by
tile, and each task returns only the edges that merge two groups. No connection within a bucket is missed.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    inline,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from funnelyard.llm.batches import (
    sizes_to_offsets,
    concat_ranges,
    splitmix64,
    unpack_column,
)
from funnelyard.llm.expressions import text_or_empty
from funnelyard.llm.frames import content_hash, join_by_key, stored
from funnelyard.llm.shingles import (
    ROUNDING_TOLERANCE,
    assign_blocks,
    build_tfidf_vectors,
)
from funnelyard.operators.components import find_connected_components
from funnelyard.operators.joins import skew_join

Batches = Iterator[pa.RecordBatch]

SHINGLE_BATCH_SIZE = 128
TILE_SHINGLES = 2**18


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate detection settings. At the default threshold, the default bands miss one pair in 14,000."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return `doc_id`, `group_id` and `kept` for each row of `docs`.

    `group_id` is the smallest id among the row's exact and near duplicates, and `kept` is true if the row has that id.
    Null text is treated as empty, and texts without words are grouped only if identical. Null ids sort last.
    Exact duplicates count once in the document frequencies, so repeating a row does not change any group.
    Only `doc_id` and `text` are read.
    """
    hashed_docs = docs.select("doc_id", content_hash(text_or_empty()).alias("key"))
    group_id = coalesce("keeper.doc_id", "doc_id")
    return skew_join(
        hashed_docs, _select_canonical_docs(docs, similarity), ["key"]
    ).select(
        "doc_id",
        group_id.alias("group_id"),
        group_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep only the row with the smallest id in each group from `find_near_duplicate_groups`, with all its columns.

    Ties between rows with the same id are broken deterministically by row content.
    """
    hashed_docs = docs.select(
        struct("*").alias("row"), content_hash(text_or_empty()).alias("key")
    )
    canonical_docs = _select_canonical_docs(docs, similarity)
    is_canonical = (col("key") == col("keeper.key")) & col("row.doc_id").eqNullSafe(
        col("keeper.doc_id")
    )
    deduped = join_by_key(hashed_docs, canonical_docs).filter(
        col("keeper").isNull() | is_canonical
    )
    if not docs.groupBy("doc_id").count().filter(col("count") > 1).isEmpty():
        row_number = F.row_number().over(
            Window.partitionBy("key").orderBy(xxhash64(col("row").cast("string")))
        )
        deduped = deduped.withColumn("place", row_number).filter(col("place") == 1)
    return deduped.select("row.*")


def consistent_weighted_sample(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Draw `count` samples from one vector. Each is a hash of the selected feature and its quantized weight."""
    seeds = splitmix64(np.arange(1, 5 * count // 2 + 2, dtype=np.uint64))
    min_log_a = np.full(count, np.inf)
    samples = np.zeros(count, np.uint64)
    sample_idx = np.arange(count)
    for start in range(0, len(features), SHINGLE_BATCH_SIZE):
        chunk = features[start : start + SHINGLE_BATCH_SIZE]
        chunk_weights = weights[start : start + SHINGLE_BATCH_SIZE]
        bits = splitmix64(chunk[:, None] + seeds).view(np.int32)[:, : 5 * count] & (
            2**23 - 1
        )
        uniform = (
            ((bits.astype(np.float32) + 0.5) / 2**23)
            .reshape(len(chunk), 5, count)
            .transpose(1, 0, 2)
        )
        # Notation follows the paper: r and c are drawn from Gamma(2, 1), and beta is uniform.
        r = -np.log(uniform[0] * uniform[1])
        c = -np.log(uniform[2] * uniform[3])
        beta = uniform[4]
        t = np.floor(np.log(chunk_weights).astype(np.float32)[:, None] / r + beta)
        log_a = np.log(c) - r * (t - beta + 1)
        min_idx = log_a.argmin(axis=0)
        chunk_samples = splitmix64(chunk[min_idx]) + t[min_idx, sample_idx].astype(
            np.int64
        ).view(np.uint64)
        samples = np.where(
            log_a[min_idx, sample_idx] < min_log_a, chunk_samples, samples
        )
        min_log_a = np.minimum(min_log_a, log_a[min_idx, sample_idx])
    return samples


def _select_canonical_docs(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Map the content `key` of each text in a multi-row group to `keeper`, the canonical row's `doc_id` and `key`."""
    texts = docs.groupBy(text_or_empty().alias("text")).agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )
    texts = assign_blocks(texts.withColumn("key", content_hash(col("text"))))
    # A text's similarity to any other is bounded by the fraction of its weight that it shares with other texts.
    vectors = stored(
        build_tfidf_vectors(texts, similarity.shingle_words, similarity.threshold),
        "vectors",
    )
    non_root_nodes = _find_connected_components(vectors, similarity)
    components = non_root_nodes.union(
        non_root_nodes.select("leader", "leader").distinct()
    )
    members = (
        texts.join(components, "node", "left")
        .filter(col("leader").isNotNull() | (col("copies") > 1))
        .select("key", "doc_id", coalesce("leader", "node").alias("group"))
    )
    members = stored(members, "members")
    min_doc = F.min(
        struct(col("doc_id").isNull().alias("last"), "doc_id", "key")
    ).alias("keeper")
    canonical_docs = skew_join(
        members, members.groupBy("group").agg(min_doc), ["group"], "inner"
    )
    return stored(canonical_docs.select("key", "keeper"), "keepers")


def _find_connected_components(
    vectors: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each connected `node` with the root of its component, `leader`. Roots have no row of their own."""
    compute_buckets = partial(
        _compute_lsh_buckets,
        bands=similarity.bands,
        samples_per_band=similarity.samples_per_band,
    )
    buckets = vectors.mapInArrow(
        compute_buckets, "node long, shared double, total double, bucket long"
    )
    buckets = stored(buckets, "buckets")
    # The text with the lowest fraction of unique weight is most likely the original, and so closest to all the others.
    pivot = max_by("node", struct(col("shared") / col("total"), "node")).alias("pivot")
    pivots = (
        buckets.groupBy("bucket")
        .agg(pivot, F.count("*").alias("size"))
        .filter(col("size") > 1)
    )
    pairs = skew_join(buckets, pivots, ["bucket"], "inner").filter(
        col("node") != col("pivot")
    )
    pairs = _with_similarity(
        stored(pairs.select("node", "pivot").distinct(), "spokes"), vectors
    )

    threshold = similarity.threshold - ROUNDING_TOLERANCE
    groups = find_connected_components(
        pairs.filter(col("similarity") >= threshold).select("node", "pivot")
    )
    tiles = _build_unresolved_tiles(pairs, groups, vectors, threshold).groupBy(
        "pivot", "row", "column"
    )
    extra_edges = stored(
        tiles.applyInArrow(
            lambda tile: _link_tile(tile, threshold), "one long, other long"
        ),
        "links",
    )
    return (
        groups
        if extra_edges.isEmpty()
        else find_connected_components(groups.union(extra_edges))
    )


def _with_similarity(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """Add the exact weighted Jaccard `similarity` of each `node` and `pivot`, and the node's `size` in shingles."""
    vectors = vectors.select("node", struct("shingles", "weights", "total"))
    joined = pairs.join(vectors.toDF("node", "left"), "node")
    joined = skew_join(
        joined, vectors.toDF("pivot", "right"), ["pivot"], "inner", like=pairs
    )
    return stored(
        joined.mapInArrow(
            _compute_similarities, "node long, pivot long, size long, similarity double"
        ),
        "similarities",
    )


def _build_unresolved_tiles(
    pairs: DataFrame, groups: DataFrame, vectors: DataFrame, threshold: float
) -> DataFrame:
    """Partition the vectors paired with each pivot into a grid of tiles.

    Each node outside the pivot's group is a probe (`seeks`) that shares exactly one tile with each candidate member.
    """
    labeled = skew_join(
        pairs.join(groups, "node", "left"),
        groups.toDF("pivot", "centre"),
        ["pivot"],
        like=pairs,
    )
    labeled = labeled.withColumn("group", coalesce("leader", "node"))
    members = stored(
        labeled.withColumn("outside", col("group") != coalesce("centre", "pivot")),
        "members",
    )

    def when_outside(col_name: str) -> Column:
        return when(col("outside"), col(col_name))

    # By the triangle inequality, a member more similar to the pivot than this cannot match any node outside the group.
    upper_bound = F.max(when_outside("similarity")) + 1 - threshold
    any_within_bound = F.min(when(~col("outside"), col("similarity"))) <= upper_bound
    grids = members.groupBy("pivot").agg(
        (
            any_within_bound
            | (F.min(when_outside("group")) < F.max(when_outside("group")))
        ).alias("unsettled"),
        upper_bound.alias("reach"),
        ceil(F.sum(when_outside("size")) / TILE_SHINGLES).alias("rows"),
        ceil(F.sum("size") / TILE_SHINGLES).alias("columns"),
    )

    def assign_tile(row: Column, column: Column, is_probe: bool) -> Column:
        return struct(
            row.alias("row"), column.alias("column"), lit(is_probe).alias("seeks")
        )

    node_row, node_column = (
        pmod(xxhash64("node"), col(dimension)) for dimension in ("rows", "columns")
    )
    build_tiles = transform(
        sequence(lit(0), col("rows") - 1),
        lambda row: assign_tile(row, node_column, False),
    )
    probe_tiles = transform(
        sequence(lit(0), col("columns") - 1),
        lambda column: assign_tile(node_row, column, True),
    )
    tiles = when(col("outside"), concat(build_tiles, probe_tiles)).otherwise(
        build_tiles
    )
    candidates = skew_join(
        members,
        grids.filter("unsettled"),
        ["pivot"],
        "inner",
        col("similarity") <= col("reach"),
    )
    return candidates.join(vectors, "node").select(
        "pivot", "group", "similarity", *vectors.columns, inline(tiles)
    )


def _link_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare each probe row with the build-side rows not yet in its group, and return the edges that merge groups."""
    (shingles, offsets), weights = (
        unpack_column(tile["shingles"], np.uint64),
        unpack_column(tile["weights"], np.float64)[0],
    )
    unique_shingles, shingle_idx = np.unique(shingles, return_inverse=True)
    col_names = ("seeks", "group", "similarity", "shared", "total")
    is_probe, group, pivot_sim, shared, total = (
        tile[name].to_numpy() for name in col_names
    )
    sizes = np.diff(offsets)
    probe_weights = np.zeros(len(unique_shingles))
    edges = []
    for i in np.flatnonzero(is_probe):
        min_overlap = threshold / (1 + threshold) * (total[i] + total)
        can_match = (np.minimum(shared[i], shared) >= min_overlap) & (
            np.abs(pivot_sim[i] - pivot_sim) <= 1 - threshold
        )
        candidates = np.flatnonzero(can_match & ~is_probe & (group != group[i]))
        probe_idx = slice(offsets[i], offsets[i + 1])
        build_idx = concat_ranges(offsets[candidates], sizes[candidates])
        probe_weights[shingle_idx[probe_idx]] = weights[probe_idx]
        overlap = np.add.reduceat(
            np.minimum(probe_weights[shingle_idx[build_idx]], weights[build_idx]),
            sizes_to_offsets(sizes[candidates])[:-1],
        )
        probe_weights[shingle_idx[probe_idx]] = 0
        for matched_group in np.unique(
            group[candidates[overlap >= min_overlap[candidates]]]
        ):
            edges.append({"one": group[i], "other": matched_group})
            group = np.where(
                group == max(group[i], matched_group),
                min(group[i], matched_group),
                group,
            )
    return pa.Table.from_pylist(
        edges, pa.schema({"one": pa.int64(), "other": pa.int64()})
    )


def _compute_lsh_buckets(
    batches: Batches, bands: int, samples_per_band: int
) -> Batches:
    num_samples = bands * samples_per_band
    position_salts = splitmix64(np.arange(num_samples, dtype=np.uint64))
    for batch in batches:
        shingles, offsets = unpack_column(batch["shingles"], np.uint64)
        weights = unpack_column(batch["weights"], np.float64)[0]
        unique_weight = np.maximum(
            batch["total"].to_numpy() - batch["shared"].to_numpy(), ROUNDING_TOLERANCE
        )
        samples = np.empty((len(batch), num_samples), np.uint64)
        for row, (start, end) in enumerate(pairwise(offsets)):
            # Shingles unique to this text never match, so represent them as one feature with their combined weight.
            unique_feature = splitmix64(
                shingles[start:end].sum(keepdims=True)
                + unique_weight[row : row + 1].view(np.uint64)
            )
            samples[row] = consistent_weighted_sample(
                np.append(shingles[start:end], unique_feature),
                np.append(weights[start:end], unique_weight[row]),
                num_samples,
            )
        buckets = (
            splitmix64(samples + position_salts)
            .reshape(-1, samples_per_band)
            .sum(axis=1)
            .view(np.int64)
        )
        rows = batch.select(["node", "shared", "total"]).take(
            np.repeat(np.arange(len(batch)), bands)
        )
        yield rows.append_column("bucket", pa.array(buckets))


def _compute_similarities(batches: Batches) -> Batches:
    for batch in batches:
        scores = [
            _weighted_jaccard(left.as_py(), right.as_py())
            for left, right in zip(batch["left"], batch["right"])
        ]
        sizes = np.diff(unpack_column(batch["left"].field("shingles"), np.uint64)[1])
        yield pa.record_batch(
            {
                "node": batch["node"],
                "pivot": batch["pivot"],
                "size": sizes,
                "similarity": scores,
            }
        )


def _weighted_jaccard(left: dict, right: dict) -> float:
    shingles = (
        np.frombuffer(vector["shingles"], np.uint64) for vector in (left, right)
    )
    _, left_idx, right_idx = np.intersect1d(
        *shingles, assume_unique=True, return_indices=True
    )
    overlap = np.minimum(
        np.frombuffer(left["weights"])[left_idx],
        np.frombuffer(right["weights"])[right_idx],
    ).sum()
    return overlap / (left["total"] + right["total"] - overlap)
