"""Restore text obfuscated with leetspeak, letter spacing or repeated characters.

Obfuscation is modeled as a noisy channel. Each observed byte can decode to itself, to a letter it resembles, or to
nothing (epsilon), giving a lattice of candidates. Viterbi decoding finds the path that minimizes the channel cost plus
the cost under a character language model fitted to the corpus. Costs are in hundredths of a nat.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelyard.llm.batches import (
    SPACE_BYTE,
    NORMALIZATION_TABLE,
    iter_chunk_bounds,
    iter_chunks,
    sizes_to_offsets,
    pack_column,
    concat_ranges,
    find_run_starts,
    split_words,
    subdivide_offsets,
    unpack_column,
    normalize_texts,
)
from funnelyard.llm.expressions import text_or_empty

# Maps each leetspeak character to the letters it can represent.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
# Characters inserted between the letters of a word to obfuscate it.
SEPARATOR_CHARS = "*+-./^_|~"
HOMOGLYPH_COST = 350
SPACING_COST = 50
FIRST_REPEAT_COST = 450
FURTHER_REPEAT_COST = 20

# Model alphabet: word boundary, 26 letters, any digit, UTF-8 lead byte and UTF-8 continuation byte.
SYMBOL_BITS = 5
BYTE_TO_SYMBOL = np.zeros(256, np.int64)
BYTE_TO_SYMBOL[list(string.ascii_lowercase.encode())] = np.arange(1, 27)
(
    BYTE_TO_SYMBOL[list(string.digits.encode())],
    BYTE_TO_SYMBOL[0xC0:],
    BYTE_TO_SYMBOL[0x80:0xC0],
) = (27, 28, 29)
NGRAM_ORDER = 4
CONTEXT_BITS = SYMBOL_BITS * (NGRAM_ORDER - 1)

EPSILON_SYMBOL = 0
CHUNK_BYTES = 2**22
LATTICE_BYTES = 2**18
SEGMENT_BYTES = 96


def fit_character_costs(docs: DataFrame) -> np.ndarray:
    """Fit a character 4-gram model to the words in `docs` and return the cost of each symbol given each context.

    The table has 2**20 entries regardless of corpus size. Probabilities use Witten-Bell interpolation.
    """
    texts_df = docs.select(text_or_empty().alias("text"))
    ngrams = (
        texts_df.mapInArrow(_count_ngrams, "gram long, count double")
        .groupBy("gram")
        .agg(F.sum("count"))
        .toArrow()
    )
    counts = np.zeros(2 ** (SYMBOL_BITS * NGRAM_ORDER))
    counts[ngrams[0].to_numpy()] = ngrams[1].to_numpy()
    counts = counts.reshape([2**SYMBOL_BITS] * NGRAM_ORDER)
    probability = np.float64(2**-SYMBOL_BITS)
    for n_summed_axes in reversed(range(NGRAM_ORDER)):
        order_counts = counts.sum(axis=tuple(range(n_summed_axes)))
        n_distinct = np.maximum((order_counts > 0).sum(axis=-1, keepdims=True), 1)
        probability = (order_counts + n_distinct * probability) / (
            order_counts.sum(axis=-1, keepdims=True) + n_distinct
        )
    costs = np.rint(-100 * np.log(probability)).astype(np.int16).ravel()
    costs[0] = 0
    return costs


def deobfuscate(texts: pa.Array, costs: np.ndarray) -> pa.Array:
    """Return the most likely decoding of each text as lowercase, space-separated words. Texts must not be null.

    Each distinct token is decoded once. A run of space-separated single characters is treated as one token.
    """
    tokens = split_words(_join_spaced_letters(pc.ascii_lower(texts)))
    data, offsets = unpack_column(tokens.vocabulary)
    data = np.insert(data, offsets[1:], SPACE_BYTE)
    offsets = offsets + np.arange(len(offsets))
    decoded = _decode(data, offsets, costs)
    emitted_idx = np.flatnonzero(decoded != EPSILON_SYMBOL)
    restored, token_offsets = unpack_column(
        pack_column(decoded[emitted_idx], np.searchsorted(emitted_idx, offsets)).take(
            tokens.entry
        )
    )
    return pack_column(
        restored,
        token_offsets[sizes_to_offsets(np.bincount(tokens.text, minlength=len(texts)))],
        pa.string(),
    )


def channel() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the channel model as flat arrays: offsets per observation, candidate output bytes and their costs.

    An observation is a byte value, plus 256 if it repeats the previous byte or 512 if it repeats the previous two.
    """
    candidate_lists = []
    for repeat_cost in (None, FIRST_REPEAT_COST, FURTHER_REPEAT_COST):
        for byte, normalized in enumerate(NORMALIZATION_TABLE.tolist()):
            candidates = [
                (normalized, 0),
                *(
                    (ord(letter), HOMOGLYPH_COST)
                    for letter in HOMOGLYPHS.get(chr(byte), "")
                ),
            ]
            if chr(byte) in SEPARATOR_CHARS:
                candidates.append((EPSILON_SYMBOL, SPACING_COST))
            elif normalized != SPACE_BYTE and repeat_cost:
                candidates.append((EPSILON_SYMBOL, repeat_cost))
            candidate_lists.append(candidates)
    outputs, costs = np.array(
        [candidate for candidates in candidate_lists for candidate in candidates]
    ).T
    return (
        sizes_to_offsets(np.array([len(candidates) for candidates in candidate_lists])),
        outputs,
        costs,
    )


NOISY_CHANNEL = channel()


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(2 ** (SYMBOL_BITS * NGRAM_ORDER))
    for chunk in iter_chunks(batches, "text", CHUNK_BYTES):
        words = split_words(normalize_texts(chunk["text"]))
        data, offsets = unpack_column(words.vocabulary)
        symbols, sizes = (
            np.insert(BYTE_TO_SYMBOL[data], offsets[1:], 0),
            np.diff(offsets) + 1,
        )
        positions = concat_ranges(0, sizes)
        ngrams = sum(
            np.roll(symbols, lag) * (positions >= lag) << SYMBOL_BITS * lag
            for lag in range(NGRAM_ORDER)
        )
        counts += np.bincount(
            ngrams, np.repeat(np.bincount(words.entry), sizes), len(counts)
        )
    yield pa.record_batch({"gram": np.flatnonzero(counts), "count": counts[counts > 0]})


def _join_spaced_letters(texts: pa.Array) -> pa.Array:
    """Replace spaces between isolated characters with underscores, which decode to a word boundary or to nothing."""
    data, offsets = unpack_column(texts)
    data = np.insert(data, offsets, ord("\n"))
    is_separator = NORMALIZATION_TABLE[data] == SPACE_BYTE
    is_isolated = (data[1:-1] > SPACE_BYTE) & is_separator[:-2] & is_separator[2:]
    data[2:-2][(data[2:-2] == SPACE_BYTE) & is_isolated[:-2] & is_isolated[2:]] = ord(
        "_"
    )
    return pack_column(data, offsets + np.arange(len(offsets)), pa.string())


def _decode(data: np.ndarray, offsets: np.ndarray, costs: np.ndarray) -> np.ndarray:
    """Return the decoded value of each token byte. Very long tokens are split into independently decoded segments."""
    is_repeat = data == np.roll(data, 1)
    observations = data + np.int16(256) * (
        is_repeat.astype(np.int16) + (is_repeat & np.roll(is_repeat, 1))
    )
    starts = subdivide_offsets(offsets, SEGMENT_BYTES)
    is_ambiguous = np.logical_or.reduceat(
        (np.diff(NOISY_CHANNEL[0]) > 1)[observations], starts
    )
    starts, sizes = (
        starts[is_ambiguous],
        np.diff(starts, append=len(data))[is_ambiguous],
    )
    decoded = NORMALIZATION_TABLE[data]
    for low, high in iter_chunk_bounds(sizes, LATTICE_BYTES):
        _viterbi(observations, starts[low:high], sizes[low:high], costs, decoded)
    return decoded


def _viterbi(
    observations: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    costs: np.ndarray,
    out: np.ndarray,
) -> None:
    """Decode a batch of segments into `out`. A state is a segment and its n-gram context, reset at word boundaries."""
    arc_offsets, arc_outputs, arc_costs = NOISY_CHANNEL
    segment = np.arange(len(starts))
    context = np.zeros(len(starts), np.int64)
    path_cost = np.zeros(len(starts), np.int64)
    trellis = []
    for step in range(sizes.max()):
        observed = observations[starts[segment] + step]
        n_arcs = arc_offsets[observed + 1] - arc_offsets[observed]
        backpointer = np.repeat(np.arange(len(observed)), n_arcs)
        arc = concat_ranges(arc_offsets[observed], n_arcs)
        segment = segment[backpointer]
        output = arc_outputs[arc]
        ngram = context[backpointer] << SYMBOL_BITS | BYTE_TO_SYMBOL[output]
        path_cost = (
            path_cost[backpointer]
            + arc_costs[arc]
            + costs[ngram] * (output != EPSILON_SYMBOL)
        )
        is_last = sizes[segment] == step + 1
        context = np.where(
            output == EPSILON_SYMBOL, context[backpointer], ngram % 2**CONTEXT_BITS
        ) * ~(is_last | (output == SPACE_BYTE))
        state = segment << CONTEXT_BITS | context
        order = np.argsort(state << 24 | path_cost, kind="stable")
        best = order[find_run_starts(state[order])]
        active = best[~is_last[best]]
        best = np.concatenate([active, best[is_last[best]]])
        trellis.append(
            (starts[segment[best]] + step, output[best], backpointer[best], len(active))
        )
        segment = segment[active]
        context = context[active]
        path_cost = path_cost[active]
    path = np.empty(0, np.int64)
    for position, output, backpointer, n_active in reversed(trellis):
        path = np.concatenate([path, np.arange(n_active, len(output))])
        out[position[path]] = output[path]
        path = backpointer[path]
