"""Exact substring deduplication of a corpus, using run-length suffix indexes.

The corpus is too large to index in one task, so it is sharded such that identical passages are co-located:

1. Every window of `min_bytes` selects an anchor (a minimizer): its shorter substring with the smallest hash. Identical
   windows select identical anchors, so the windows of an anchor that occurs once are unique and need no index.
2. Every other anchor gets a shard key, `home`, derived from one of its occurrences. The text around each occurrence
   is shuffled by that key. The anchors of a duplicated passage share a shard key, so the passage stays contiguous.
3. Each shard, now highly repetitive, gets a run-length index. Its matching statistics identify the repeated spans.
4. A hot anchor, one with too many occurrences for a single shard key, is split: its distinct contexts form a smaller
   corpus, which is processed recursively with longer anchors, and finally with whole windows.

Hashes only determine partitioning. The indexes compare the actual bytes to decide what is removed.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    col,
    collect_set,
    count,
    explode,
    inline,
    least,
    length,
    lit,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from funnelyard.llm.batches import (
    iter_chunk_bounds,
    sizes_to_offsets,
    pack_column,
    concat_ranges,
    find_run_starts,
    splitmix64,
    subdivide_offsets,
    unpack_column,
)
from funnelyard.llm.expressions import (
    byte_slices,
    gaps_between,
    merge_spans,
    empty_spans,
    span,
    text_or_empty,
)
from funnelyard.llm.frames import content_hash, stored, join_by_content_hash
from funnelyard.llm.run_index import build_index, find_maximal_matches
from funnelyard.operators.joins import skew_join

Batches = Iterator[pa.RecordBatch]

SCAN_BYTES = 2**15
# A shard key covers 2**12 bytes of one text and receives at most `max_occurrences` copies of each of its anchors.
SHARD_KEY_BITS = 12
SHARD_BYTES = 2**16
SEGMENT_CHUNK_BYTES = 2**20


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, max_occurrences: int = 64
) -> DataFrame:
    """Add `repeats`, the byte spans of `text` to remove, and `kept`, the UTF-8 bytes that remain.

    A byte is removed if a substring of `min_bytes` covering it also occurs at another position, in the same text or
    another, overlapping or not. All occurrences are removed, and a span boundary may fall inside a multi-byte character.
    `max_occurrences` is the count above which an anchor is split as a hot key; it never changes the result.

    All rows are returned. Null text is treated as empty, and duplicate rows count as repeats. No other column
    is read, and existing `repeats` and `kept` columns are overwritten.
    """
    anchor_sizes = sorted(
        {(min_bytes + 1) // 2, min_bytes - min_bytes // 16, min_bytes}
    )
    content = text_or_empty().cast("binary")
    strings = docs.select(content.alias("content")).filter(
        length("content") >= min_bytes
    )
    with_repeats = join_by_content_hash(
        docs,
        _find_repeated_spans(strings, min_bytes, anchor_sizes, max_occurrences),
        {"repeats": empty_spans()},
    )
    kept_slices = byte_slices(content, gaps_between(col("repeats"), length(content)))
    return with_repeats.withColumn(
        "kept", array_join(kept_slices.cast("array<string>"), "").cast("binary")
    )


def _find_repeated_spans(
    strings: DataFrame,
    min_bytes: int,
    anchor_sizes: Sequence[int],
    max_occurrences: int,
) -> DataFrame:
    """Return the repeated spans (`repeats`) of each byte string, keyed by content hash (`key`)."""
    strings = strings.select(content_hash(col("content")).alias("key"), "content")
    if anchor_sizes:
        segments = stored(
            _find_candidate_segments(
                strings, min_bytes, anchor_sizes[0], max_occurrences
            ),
            "pieces",
        )
    else:
        segments = strings.withColumns({"start": lit(0), "home": xxhash64("key")})
    shards = (
        segments.filter(col("home").isNotNull())
        .repartition("home")
        .sortWithinPartitions("home")
    )
    matches = shards.mapInArrow(
        partial(_match_shards, min_bytes=min_bytes), "key binary, start long, end long"
    )

    hot_segments = segments.filter(col("home").isNull())
    if not hot_segments.isEmpty():
        # Two copies of a string are enough to detect its repeats, so drop the rest.
        capped_copies = explode(
            array_repeat("content", least("count", lit(2)).cast("int"))
        )
        reduced_corpus = stored(
            hot_segments.groupBy("content")
            .count()
            .select(capped_copies.alias("content")),
            "crowded",
        )
        segment_repeats = _find_repeated_spans(
            reduced_corpus, min_bytes, anchor_sizes[1:], max_occurrences
        ).withColumnRenamed("key", "piece")
        segment_offsets = hot_segments.select(
            "key",
            col("start").alias("shift"),
            content_hash(col("content")).alias("piece"),
        )
        hot_matches = skew_join(
            segment_offsets, segment_repeats, ["piece"], "inner"
        ).select("key", "shift", inline("repeats"))
        matches = matches.union(
            hot_matches.select(
                "key", col("start") + col("shift"), col("end") + col("shift")
            )
        )
    spans = collect_set(span(col("start"), col("end")))
    return stored(
        matches.groupBy("key").agg(merge_spans(spans).alias("repeats")), "repeats"
    )


def _find_candidate_segments(
    strings: DataFrame, min_bytes: int, anchor_bytes: int, max_occurrences: int
) -> DataFrame:
    """Return the segments whose anchors recur, each with its shard key (`home`), which is null for hot anchors."""
    scan = partial(_scan_anchors, min_bytes=min_bytes, anchor_bytes=anchor_bytes)
    anchors = strings.mapInArrow(
        scan, "key binary, anchor long, first int, windows int, twice boolean"
    )
    anchors = stored(anchors, "anchors")
    location = shiftleft(xxhash64("key"), 31 - SHARD_KEY_BITS) + shiftright(
        "first", SHARD_KEY_BITS
    )
    shard_keys = (
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("count"),
            F.max("twice").alias("twice"),
            F.min(location).alias("home"),
        )
        .filter((col("count") > 1) | col("twice"))
        .select(
            "anchor", when(col("count") <= max_occurrences, col("home")).alias("home")
        )
    )
    repeated_anchors = skew_join(
        anchors, stored(shard_keys, "homes"), ["anchor"], "inner"
    )
    runs_by_key = repeated_anchors.groupBy("key").agg(
        sort_array(collect_set(struct("first", "windows", "home"))).alias("runs")
    )
    return skew_join(
        strings, stored(runs_by_key, "routes"), ["key"], "inner"
    ).mapInArrow(
        partial(_extract_segments, min_bytes=min_bytes),
        "key binary, start long, content binary, home long",
    )


def _scan_anchors(batches: Batches, min_bytes: int, anchor_bytes: int) -> Batches:
    """Yield one row per run of windows with the same anchor. `twice` is true if the anchor recurs within the run.

    Scans are split only at fixed offsets within a string, so identical strings produce identical runs.
    """
    max_run_length = min_bytes - anchor_bytes + 1
    for batch in batches:
        data, offsets = unpack_column(batch["content"])
        starts = np.append(offsets[:-1], len(data) - min_bytes + 1)
        split_points = np.append(subdivide_offsets(starts, SCAN_BYTES), starts[-1])
        boundaries = np.union1d(split_points, offsets - min_bytes + 1)
        for scan_start, scan_end in split_points[
            list(iter_chunk_bounds(np.diff(split_points), SCAN_BYTES))
        ]:
            anchor_hashes, anchor_positions = _compute_minimizers(
                data[scan_start : scan_end + min_bytes - 1], anchor_bytes, min_bytes
            )
            low, high = np.searchsorted(
                boundaries, [scan_start, scan_start + len(anchor_hashes)]
            )
            change_points = np.union1d(
                find_run_starts(anchor_hashes), boundaries[low:high] - scan_start
            )
            run_starts = subdivide_offsets(
                np.append(change_points, len(anchor_hashes)), max_run_length
            )
            run_lengths = np.diff(run_starts, append=len(anchor_hashes))
            row_idx = np.searchsorted(offsets, scan_start + run_starts, "right") - 1
            in_bounds = scan_start + run_starts + min_bytes <= offsets[row_idx + 1]
            columns = {
                "key": batch["key"].take(row_idx),
                "anchor": anchor_hashes[run_starts].view(np.int64),
                "first": (scan_start + run_starts - offsets[row_idx]).astype(np.int32),
                "windows": run_lengths.astype(np.int32),
                "twice": anchor_positions[run_starts]
                != anchor_positions[run_starts + run_lengths - 1],
            }
            yield pa.record_batch(columns).filter(in_bounds)


def _compute_minimizers(
    data: np.ndarray, anchor_bytes: int, window_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and position of each window's anchor. Ties go to the leftmost candidate."""
    hashes = data.astype(np.uint64)
    for step in _doubling_steps(anchor_bytes):
        hashes = hashes[:-step] * pow(0x9E3779B97F4A7C15, step, 2**64) + hashes[step:]
    hashes = splitmix64(hashes)
    position_bits = len(hashes).bit_length()
    min_keys = hashes >> 32 << position_bits | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(window_bytes - anchor_bytes + 1):
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
    positions = (min_keys & (2**position_bits - 1)).view(np.int64)
    return hashes[positions], positions


def _doubling_steps(width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from one element to `width` by repeated doubling."""
    current_width = 1
    while current_width < width:
        yield (step := min(current_width, width - current_width))
        current_width += step


def _extract_segments(batches: Batches, min_bytes: int) -> Batches:
    """Extract the bytes covered by each run of windows, merging adjacent runs that have the same shard key."""
    for batch in map(_keep_first_two_copies, batches):
        data, offsets = unpack_column(batch["content"])
        row_idx = pc.list_parent_indices(batch["runs"]).to_numpy()
        runs = batch["runs"].flatten()
        shard_keys = runs.field("home")
        run_starts = runs.field("first").to_numpy().astype(np.int64)
        run_ends = run_starts + runs.field("windows").to_numpy()
        same_shard_key = (
            pc.equal(shard_keys[1:], shard_keys[:-1])
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        first_runs = np.flatnonzero(
            np.append(
                True,
                ~same_shard_key
                | (row_idx[1:] != row_idx[:-1])
                | (run_starts[1:] > run_ends[:-1]),
            )
        )
        sizes = (
            np.maximum.reduceat(run_ends, first_runs)
            + min_bytes
            - 1
            - run_starts[first_runs]
        )
        for low, high in iter_chunk_bounds(sizes, SEGMENT_CHUNK_BYTES):
            run_idx = first_runs[low:high]
            chunk_sizes = sizes[low:high]
            content = pack_column(
                data[
                    concat_ranges(
                        offsets[row_idx[run_idx]] + run_starts[run_idx], chunk_sizes
                    )
                ],
                sizes_to_offsets(chunk_sizes),
            )
            yield pa.record_batch(
                {
                    "key": batch["key"].take(row_idx[run_idx]),
                    "start": run_starts[run_idx],
                    "content": content,
                    "home": shard_keys.take(run_idx),
                }
            )


def _keep_first_two_copies(batch: pa.RecordBatch) -> pa.RecordBatch:
    key_codes = batch["key"].dictionary_encode().indices.to_numpy()
    return batch.take(
        np.argsort(key_codes, kind="stable")[
            concat_ranges(0, np.bincount(key_codes)) < 2
        ]
    )


def _match_shards(batches: Batches, min_bytes: int) -> Batches:
    for shard in _regroup_into_shards(batches):
        segment_idx, starts, ends = find_maximal_matches(
            build_index(*unpack_column(shard["content"])), min_bytes
        )
        segment_offsets = shard["start"].to_numpy()[segment_idx]
        yield pa.record_batch(
            {
                "key": shard["key"].take(segment_idx),
                "start": starts + segment_offsets,
                "end": ends + segment_offsets,
            }
        )


def _regroup_into_shards(batches: Batches) -> Batches:
    """Regroup segments sorted by shard key into shards of about `SHARD_BYTES`, never splitting a key across shards."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        segments = pa.concat_batches([*pending, batch])
        starts = find_run_starts(segments["home"].to_numpy())
        sizes = np.add.reduceat(
            pc.binary_length(segments["content"]).to_numpy(), starts
        )
        for low, high in iter_chunk_bounds(sizes[:-1], SHARD_BYTES):
            yield segments[starts[low] : starts[high]]
        pending = [segments[starts[-1] :]]
    yield from pending
