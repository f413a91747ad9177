"""A run-length Burrows-Wheeler transform (BWT) index of one shard, with the suffix array sampled at run boundaries.

See Gagie, Navarro and Prezza, "Fully Functional Suffix Trees and Optimal Text Searching in BWT-Runs Bounded
Space" (2020). Index size is proportional to the number of runs, and duplicated passages add almost no runs.
"""

from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from funnelyard.llm.batches import find_run_starts

MAX_COMPARISON_WIDTH = 512


class RunLengthIndex(NamedTuple):
    """The symbol and length of each BWT run, in order. Negative symbols are end-of-string sentinels.

    `heads` and `tails` are the text positions of each run's first and last suffix. `shared` is the length of
    the longest common prefix (LCP) of the two suffixes on either side of each run boundary.
    """

    symbols: np.ndarray
    lengths: np.ndarray
    heads: np.ndarray
    tails: np.ndarray
    shared: np.ndarray


def build_index(data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
    """Build an index of byte strings. Each is terminated by a unique sentinel, so no match spans two strings."""
    num_strings = len(offsets) - 1
    text = np.insert(data.astype(np.int32), offsets[1:], np.arange(-num_strings, 0))
    suffix_array = _build_suffix_array(text + np.int64(num_strings))
    bwt = text[suffix_array - 1]
    run_bounds = np.append(find_run_starts(bwt), len(text))
    heads = suffix_array[run_bounds[:-1]]
    tails = suffix_array[run_bounds[1:] - 1]
    lcp = _common_prefix_lengths(text, tails[:-1], heads[1:])
    return RunLengthIndex(bwt[run_bounds[:-1]], np.diff(run_bounds), heads, tails, lcp)


def compute_matching_statistics(index: RunLengthIndex) -> np.ndarray:
    """Return, for each text position, the length of the longest substring starting there that also occurs elsewhere.

    The longest match is with an adjacent suffix in the suffix array. Adjacent suffixes within a run are preceded by
    the same symbol, so their match continues that of the previous position and has the same end. A match that ends
    later can therefore start only at a sampled run boundary, and a running maximum of match ends gives all lengths.
    """
    positions = np.arange(index.lengths.sum())
    match_ends = positions.copy()
    for samples in (index.tails[:-1], index.heads[1:]):
        match_ends[samples] = np.maximum(match_ends[samples], samples + index.shared)
    return np.maximum.accumulate(match_ends) - positions


def find_maximal_matches(
    index: RunLengthIndex, min_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the string index, start offset and end offset of each maximal match of at least `min_bytes`."""
    lengths = compute_matching_statistics(index)
    match_positions = np.flatnonzero(
        (lengths >= min_bytes) & (np.diff(lengths, prepend=0) >= 0)
    )
    string_starts = np.sort(index.heads[index.symbols < 0])
    string_idx = np.searchsorted(string_starts, match_positions, "right") - 1
    starts = match_positions - string_starts[string_idx]
    return string_idx, starts, starts + lengths[match_positions]


def _build_suffix_array(rank: np.ndarray) -> np.ndarray:
    """Sort suffixes by successively longer prefixes, packing as many ranks per key as fit and re-sorting only ties."""
    suffix_array = np.arange(len(rank))
    tied = np.arange(len(rank))
    prefix_length = 1
    while len(tied):
        rank_bits = max(int(rank.max()).bit_length(), 1)
        positions = suffix_array[tied]
        key = rank[positions]
        for step in range(1, 63 // rank_bits):
            key = key << rank_bits | rank.take(
                positions + step * prefix_length, mode="clip"
            )
        order = np.argsort(key, kind="stable" if prefix_length > 1 else None)
        positions, key = positions[order], key[order]
        is_boundary = np.concatenate([[True], key[1:] != key[:-1], [True]])
        suffix_array[tied] = positions
        rank[positions] = np.maximum.accumulate(tied * is_boundary[:-1])
        tied = tied[~(is_boundary[:-1] & is_boundary[1:])]
        prefix_length *= 63 // rank_bits
    return suffix_array


def _common_prefix_lengths(
    text: np.ndarray, left_starts: np.ndarray, right_starts: np.ndarray
) -> np.ndarray:
    padded = np.pad(text, (0, MAX_COMPARISON_WIDTH))
    lcp = np.zeros(len(left_starts), np.int64)
    active = np.arange(len(left_starts))
    width = 8
    while len(active):
        windows = sliding_window_view(padded, width)
        mismatches = (
            windows[left_starts[active] + lcp[active]]
            != windows[right_starts[active] + lcp[active]]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = (first_mismatch > 0) | mismatches[:, 0]
        lcp[active] += np.where(has_mismatch, first_mismatch, width)
        active = active[~has_mismatch]
        width = min(4 * width, MAX_COMPARISON_WIDTH)
    return lcp
