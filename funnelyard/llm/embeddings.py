"""Exact near-duplicate detection by cosine similarity, with an int8-quantized prefilter.

Identical vectors are deduplicated, then each label's vectors are hash-partitioned into tiles of bounded size. Each pair
of tiles within a label is compared as a separate group, so even a very large label is distributed across the cluster.
Tiles are shuffled at one byte per vector component.

If unit vectors x and y are quantized to x' and y' with error norms e and f, the Cauchy-Schwarz inequality gives
x.y <= x'.y' + e + f + e * f. Only pairs whose upper bound reaches the threshold are rescored, and only their vectors
are fetched in full precision. Each tile pair produces at most one count and one edge per vector, regardless of how
many matches it contains.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    forall,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from funnelyard.llm.batches import sizes_to_offsets, pack_column, unpack_column
from funnelyard.llm.frames import stored
from funnelyard.operators.components import find_connected_components
from funnelyard.operators.joins import skew_join

TILE_ROWS = 4096
STRIP_ROWS = 256
RESCORE_BATCH_ELEMENTS = 2**18
# Well above the rounding error of the few floating-point operations that follow the exact integer dot product.
ROUNDING_TOLERANCE = 1e-5


def link_embeddings(
    embeddings_df: DataFrame, threshold: float = 0.98, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Link rows with the same `label` whose `embedding` cosine similarity is at least `threshold` in double precision.

    Returns `vec_id`, `n_links`, `component_id` (the smallest id in the connected component) and `kept` (whether the row
    has that id) for every row. A row has no links if its label is null, or its vector is null, empty, all zeros or has
    a null or non-finite element. Vectors of different lengths never link. Duplicate rows link to each other, null ids
    sort last, and no other columns are read. The cost is quadratic in the number of vectors per label.
    """
    is_finite = forall(
        "embedding", lambda x: coalesce(F.abs(x) < float("inf"), lit(False))
    )
    is_valid = (
        col("label").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    nodes_df = embeddings_df.filter(is_valid).groupBy("label", "embedding")
    nodes_df = nodes_df.agg(
        count("*").alias("copies"), F.min("vec_id").alias("least_id")
    )
    node_columns = {
        "node": monotonically_increasing_id(),
        "key": _embedding_key(),
        "width": size("embedding"),
    }
    nodes_df = stored(nodes_df.withColumns(node_columns), "points")

    links_df = _compute_tile_links(nodes_df, threshold, tile_rows)
    components_df = find_connected_components(links_df.select("node", "reaches"))
    members_df = (
        nodes_df.join(
            links_df.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components_df, "node", "left")
        .withColumn("n_links", coalesce("links", lit(0)) + col("copies") - 1)
        .select("key", "n_links", "least_id", coalesce("leader", "node").alias("group"))
    )
    members_df = stored(members_df.filter(col("n_links") > 0), "members")
    members_df = skew_join(
        members_df,
        members_df.groupBy("group").agg(F.min("least_id").alias("component_id")),
        ["group"],
    )
    keyed_df = embeddings_df.select(
        "vec_id", when(is_valid, _embedding_key()).alias("key")
    )
    component_id = coalesce("component_id", "vec_id")
    return skew_join(keyed_df, members_df, ["key"]).select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


def quantize_embeddings(embeddings: pa.ListArray) -> pa.StructArray:
    """L2-normalize and quantize each vector, returning int8 `codes`, their `scale` and the norm of the `error`."""
    values, offsets = _flatten_embeddings(embeddings)
    starts, sizes = offsets[:-1], np.diff(offsets)
    normalized = values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), sizes)
    scale = np.maximum.reduceat(np.abs(normalized), starts) / 127
    codes = np.rint(normalized / np.repeat(scale, sizes))
    error = np.sqrt(
        np.add.reduceat((normalized - codes * np.repeat(scale, sizes)) ** 2, starts)
    )
    fields = {
        "codes": pack_column(codes.astype(np.int8), offsets),
        "scale": scale,
        "error": error,
    }
    return pa.record_batch(fields).to_struct_array()


def _embedding_key() -> Column:
    return array(xxhash64("label", "embedding"), xxhash64("embedding", "label"))


def _compute_tile_links(
    nodes_df: DataFrame, threshold: float, tile_rows: int
) -> DataFrame:
    """Return matched row count (`links`) and smallest connected node (`reaches`) per tile pair and linked `node`."""
    quantize_udf = arrow_udf(
        lambda column: quantize_embeddings(column),
        "codes binary, scale double, error double",
    )
    tile_counts_df = nodes_df.groupBy("label", "width").agg(
        ceil(count("*") / tile_rows).alias("tiles")
    )
    tiled_df = skew_join(
        nodes_df.withColumn("rounded", quantize_udf("embedding")),
        tile_counts_df,
        ["label", "width"],
        like=nodes_df,
    )
    tiled_df = tiled_df.withColumn("tile", pmod(xxhash64("key"), col("tiles")))
    tiled_df = stored(
        tiled_df.select("node", "label", "width", "tile", "tiles", "rounded.*"), "tiles"
    )

    tile_pair = struct(
        "label",
        "width",
        least("tile", "met").alias("low"),
        greatest("tile", "met").alias("high"),
    )
    replicated_df = tiled_df.withColumn(
        "met", explode(sequence(lit(0), col("tiles") - 1))
    )
    replicated_df = replicated_df.select(
        tile_pair.alias("meeting"), "tile", "node", "codes", "scale", "error"
    )
    candidates_df = replicated_df.groupBy("meeting").applyInArrow(
        lambda table: _screen(table, threshold), replicated_df.schema
    )
    full_precision_df = candidates_df.join(
        nodes_df.select("node", "embedding", "copies"), "node"
    )
    links_df = full_precision_df.groupBy("meeting").applyInArrow(
        lambda table: _verify_candidate_pairs(table, threshold),
        "node long, links long, reaches long",
    )
    return stored(links_df, "links")


def _flatten_embeddings(embeddings: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return flat float64 values and offsets, scaling each vector by a power of two to avoid overflow when squaring."""
    values = embeddings.flatten().to_numpy().astype(np.float64)
    offsets = sizes_to_offsets(pc.list_value_length(embeddings).to_numpy())
    exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))[1]
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _iter_candidate_pairs(
    table: pa.Table, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row index pairs within a tile pair whose similarity upper bound reaches the threshold."""
    tile_pair = table["meeting"][0].as_py()
    tile_ids = table["tile"].to_numpy()
    left = np.flatnonzero(tile_ids == tile_pair["low"])
    right = np.flatnonzero(tile_ids == tile_pair["high"])
    codes = unpack_column(table["codes"], np.int8)[0].reshape(len(table), -1)
    # NumPy has no fast integer matmul, so use a float type that represents these products and their sums exactly.
    dtype = np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
    scale, error = (table[name].to_numpy().astype(dtype) for name in ("scale", "error"))
    right_codes = codes[right].astype(dtype).T
    for start in range(0, len(left), STRIP_ROWS):
        left_batch = left[start : start + STRIP_ROWS]
        estimate = (
            (codes[left_batch].astype(dtype) @ right_codes)
            * scale[left_batch, None]
            * scale[right]
        )
        upper_bound = (
            estimate + error[left_batch, None] * (1 + error[right]) + error[right]
        )
        i, j = np.nonzero(upper_bound >= threshold - ROUNDING_TOLERANCE)
        is_unique_pair = (left_batch[i] < right[j]) | (
            tile_pair["low"] != tile_pair["high"]
        )
        yield left_batch[i[is_unique_pair]], right[j[is_unique_pair]]


def _screen(table: pa.Table, threshold: float) -> pa.Table:
    is_candidate = np.zeros(len(table), bool)
    for left, right in _iter_candidate_pairs(table, threshold):
        is_candidate[left] = is_candidate[right] = True
    return table.filter(is_candidate)


def _verify_candidate_pairs(table: pa.Table, threshold: float) -> pa.Table:
    table = table.sort_by("node")
    vectors = _flatten_embeddings(table["embedding"].combine_chunks())[0].reshape(
        len(table), -1
    )
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    row_counts = table["copies"].to_numpy()
    link_counts = np.zeros(len(table), np.int64)
    roots = np.arange(len(table))
    for pairs in _iter_candidate_pairs(table, threshold):
        for left, right in np.array_split(
            np.array(pairs),
            1 + len(pairs[0]) * vectors.shape[1] // RESCORE_BATCH_ELEMENTS,
            1,
        ):
            is_match = (
                np.einsum("ij,ij->i", vectors[left], vectors[right])
                / np.sqrt(squared_norms[left] * squared_norms[right])
                >= threshold
            )
            left, right = left[is_match], right[is_match]
            np.add.at(
                link_counts, np.append(left, right), row_counts[np.append(right, left)]
            )
            roots = _union_components(roots, left, right)
    return pa.table(
        {
            "node": table["node"],
            "links": link_counts,
            "reaches": table["node"].take(roots),
        }
    ).filter(link_counts > 0)


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Add edges to a union-find array and return each row's root, the smallest row index in its component."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
