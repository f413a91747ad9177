"""Toxicity scoring of deobfuscated text.

Each text is first normalized by `deobfuscation`. Its features, called stems, are its whole words and their prefixes of
three to eight bytes, so the model generalizes to unseen word forms. Only stems that are significantly more common in
toxic examples are used, and weights are non-negative so that benign words cannot offset toxic ones.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count_if,
    lit,
    log,
    struct,
    when,
    xxhash64,
)

from funnelyard.functions.draws import DEFAULT_SEED, seeded_uniform
from funnelyard.llm.batches import (
    iter_chunks,
    sizes_to_offsets,
    pack_column,
    compute_prefix_hashes,
    concat_ranges,
    splitmix64,
    split_words,
    unpack_column,
)
from funnelyard.llm.deobfuscation import CHUNK_BYTES, fit_character_costs, deobfuscate
from funnelyard.llm.expressions import text_or_empty
from funnelyard.llm.frames import stored
from funnelyard.llm.logistic import fit_logistic, sigmoid

Batches = Iterator[pa.RecordBatch]

MAX_EXAMPLES = 50_000
SHORTEST_STEM, LONGEST_STEM = 3, 8
STEM_CHUNK_BYTES = 2**21
# Feature selection thresholds: a stem's minimum lift (toxic vs. non-toxic examples) and minimum G-test statistic.
MIN_LIFT, MIN_EVIDENCE = 3, 12.0
# Limits on the data collected to the driver for fitting: the number of stems and of non-zero (example, stem) entries.
MAX_STEMS, MAX_CELLS = 2048, 2_000_000


class ToxicityModel(NamedTuple):
    """The character model's `costs` and a linear classifier: sorted hashes of `stems`, their `weights` and a `bias`."""

    costs: np.ndarray
    stems: np.ndarray
    weights: np.ndarray
    bias: float


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit the character model on all of `docs`, and the classifier on up to `max_examples` labelled documents.

    `labels` has the columns `doc_id` and `toxic` (0 or 1). Null and unmatched labels are ignored. Identical texts are
    deduplicated into one example, which is toxic if any of its labels is. With no examples, every text scores 0.25.
    """
    costs = fit_character_costs(docs)
    labels = (
        labels.dropna(subset=["doc_id", "toxic"])
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    labels = stored(labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels")
    sample_key = seeded_uniform(DEFAULT_SEED, "examples", "doc_id")
    sample = (
        labels.filter(sample_key * labels.count() < 2 * max_examples)
        .orderBy(sample_key, "doc_id")
        .limit(max_examples)
    )
    examples = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sample), "doc_id"
    )
    examples = examples.groupBy("text").agg(F.max("toxic").alias("toxic"))
    examples = stored(
        with_deobfuscated_text(examples, costs).select(
            col("restored").alias("text"), "toxic"
        ),
        "examples",
    )

    stems = _select_predictive_stems(examples)
    featurized = examples.withColumn("order", xxhash64("text", "toxic")).mapInArrow(
        partial(_featurize_batches, stems=np.sort(stems)),
        "order long, toxic int, stems binary, values binary",
    )
    table = featurized.toArrow().sort_by("order")
    (stem_idx, offsets), values = (
        unpack_column(table["stems"], np.int64),
        unpack_column(table["values"], np.float64)[0],
    )
    example_idx = np.repeat(np.arange(len(table)), np.diff(offsets))
    stem_order = np.argsort(stem_idx, kind="stable")
    entries_by_stem = [
        stem_order[low:high]
        for low, high in pairwise(
            sizes_to_offsets(np.bincount(stem_idx, minlength=len(stems)))
        )
    ]
    ranked_entries = (
        entries_by_stem[idx] for idx in np.searchsorted(np.sort(stems), stems)
    )
    features = [(example_idx[entries], values[entries]) for entries in ranked_entries]
    bias, weights = fit_logistic(
        features, table["toxic"].to_numpy(), ridge=0.01, lasso=0.1, least_weight=0
    )
    nonzero_idx = np.flatnonzero(weights)[np.argsort(stems[weights > 0])]
    return ToxicityModel(costs, stems[nonzero_idx], weights[nonzero_idx], bias)


def with_deobfuscated_text(docs: DataFrame, costs: np.ndarray) -> DataFrame:
    """Add or replace `restored`, the most likely deobfuscated form of `text`. Null text gives an empty string."""
    broadcast_costs = docs.sparkSession.sparkContext.broadcast(costs)

    @arrow_udf("string")
    def deobfuscate_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                deobfuscate(chunk, broadcast_costs.value)
                for chunk in _iter_text_chunks(texts)
            ]
        )

    return docs.withColumn("restored", deobfuscate_udf(text_or_empty()))


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace `score`, the probability that `text` is toxic. No other column is read, and all rows are kept.

    Null or empty text gets the model's minimum score, and identical texts get identical scores.
    """
    return docs.withColumn("score", _score_toxicity(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose toxicity score is below `threshold`, with all columns unchanged."""
    scored = with_toxicity(docs.select(struct("*").alias("doc"), "text"), model)
    return scored.filter(col("score") < threshold).select("doc.*")


def _score_toxicity(docs: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    @arrow_udf("double")
    def toxicity_udf(texts: pa.Array) -> pa.Array:
        costs, stems, weights, bias = broadcast_model.value
        logits = []
        for chunk in _iter_text_chunks(texts):
            text_idx, stem_idx, values = _extract_features(
                deobfuscate(chunk, costs), stems
            )
            logits.append(
                bias + np.bincount(text_idx, weights[stem_idx] * values, len(chunk))
            )
        return pa.array(sigmoid(np.concatenate(logits)))

    # Marked nondeterministic only to stop the optimizer from moving or duplicating this expensive UDF into a filter.
    return toxicity_udf.asNondeterministic()(text_or_empty())


def _iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    return (
        chunk["text"]
        for chunk in iter_chunks(
            [pa.record_batch({"text": texts})], "text", CHUNK_BYTES
        )
    )


def _hash_stems(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of every stem, ordered by word."""
    prefix_hashes, offsets = compute_prefix_hashes(words)
    prefix_lengths = np.insert(
        concat_ranges(1, np.diff(offsets)), offsets[1:], LONGEST_STEM
    )
    hashes = np.insert(
        prefix_hashes, offsets[1:], splitmix64(prefix_hashes[offsets[1:] - 1])
    )
    is_stem = (prefix_lengths >= SHORTEST_STEM) & (prefix_lengths <= LONGEST_STEM)
    return (
        np.repeat(np.arange(len(words)), np.diff(offsets) + 1)[is_stem],
        hashes[is_stem],
    )


def _count_stem_occurrences(
    text_idx: np.ndarray,
    vocab_idx: np.ndarray,
    word_idx: np.ndarray,
    stem_idx: np.ndarray,
) -> tuple[np.ndarray, ...]:
    """Join (text, word) pairs to (word, stem) pairs, and return each distinct (text, stem) pair with its count."""
    stems_per_word = np.bincount(word_idx, minlength=vocab_idx.max(initial=0) + 1)
    token_stems = stem_idx[
        concat_ranges(
            sizes_to_offsets(stems_per_word)[vocab_idx], stems_per_word[vocab_idx]
        )
    ]
    pair_keys, counts = np.unique(
        np.repeat(text_idx, stems_per_word[vocab_idx]) << 32 | token_stems,
        return_counts=True,
    )
    return pair_keys >> 32, pair_keys & (2**32 - 1), counts


def _extract_features(
    texts: pa.Array, stems: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return sparse features as (text index, stem index, value). Counts are normalized by the square root of text length."""
    tokens = split_words(texts)
    word_idx, hashes = _hash_stems(tokens.vocabulary)
    positions = np.searchsorted(stems, hashes)
    is_known = np.append(stems, np.uint64(0))[positions] == hashes
    text_idx, stem_idx, counts = _count_stem_occurrences(
        tokens.text, tokens.entry, word_idx[is_known], positions[is_known]
    )
    return (
        text_idx,
        stem_idx,
        np.log1p(counts / np.sqrt(1 + np.bincount(tokens.text)[text_idx] / 64)),
    )


def _count_stems(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text", STEM_CHUNK_BYTES):
        tokens = split_words(chunk["text"])
        word_idx, hashes = _hash_stems(tokens.vocabulary)
        hashes, hash_idx = np.unique(hashes, return_inverse=True)
        text_idx, stem_idx, _ = _count_stem_occurrences(
            tokens.text, tokens.entry, word_idx, hash_idx
        )
        toxic_counts = np.bincount(
            stem_idx[chunk["toxic"].to_numpy()[text_idx] == 1], minlength=len(hashes)
        )
        yield pa.record_batch(
            {
                "stem": hashes.view(np.int64),
                "toxic": toxic_counts,
                "other": np.bincount(stem_idx) - toxic_counts,
            }
        )


def _featurize_batches(batches: Batches, stems: np.ndarray) -> Batches:
    for chunk in iter_chunks(batches, "text", STEM_CHUNK_BYTES):
        text_idx, stem_idx, values = _extract_features(chunk["text"], stems)
        offsets = sizes_to_offsets(np.bincount(text_idx, minlength=len(chunk)))
        features = {
            "stems": pack_column(stem_idx, offsets),
            "values": pack_column(values, offsets),
        }
        yield pa.record_batch(
            {"order": chunk["order"], "toxic": chunk["toxic"], **features}
        )


def _select_predictive_stems(examples: DataFrame) -> np.ndarray:
    """Return the hashes of the stems that predict toxicity, by descending G-test statistic."""
    total_toxic, total_other = examples.agg(
        count_if(col("toxic") == 1), count_if(col("toxic") != 1)
    ).first()
    toxic, other = col("toxic"), col("other")

    def log_likelihood(positives: Column, negatives: Column) -> Column:
        return sum(
            when(count > 0, count * log(count / (positives + negatives))).otherwise(0)
            for count in (positives, negatives)
        )

    split_log_likelihood = log_likelihood(toxic, other) + log_likelihood(
        total_toxic - toxic, total_other - other
    )
    g_statistic = 2 * (
        split_log_likelihood - log_likelihood(lit(total_toxic), lit(total_other))
    )
    top_stems = (
        examples.mapInArrow(_count_stems, "stem long, toxic long, other long")
        .groupBy("stem")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .filter(
            (toxic * total_other >= MIN_LIFT * other * total_toxic)
            & (g_statistic >= MIN_EVIDENCE)
        )
        .orderBy(g_statistic.desc(), "stem")
        .limit(MAX_STEMS)
        .toArrow()
    )
    cumulative_entries = np.cumsum(
        top_stems["toxic"].to_numpy() + top_stems["other"].to_numpy()
    )
    return top_stems["stem"].to_numpy().view(np.uint64)[cumulative_entries <= MAX_CELLS]
