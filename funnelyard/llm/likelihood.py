"""Score documents by their likelihood under a subword model, with a word unigram model as the baseline.

Texts are split on ASCII whitespace, with only A-Z lowercased, and each gets one end-of-sequence (EOS) token. Pieces
never cross word boundaries, so a text's lattice factorizes by word and each distinct word is scored only once.
The set of pieces comes from an existing vocabulary and is fixed. Their probabilities are initialized from its scores
and fitted to the training texts by expectation-maximization (EM).

Frequent words are broadcast, which also keeps hot keys out of the shuffle. The remaining words are looked up by a join.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    struct,
)

from funnelyard.llm.batches import iter_chunks, sizes_to_offsets, split_words
from funnelyard.llm.expressions import text_or_empty
from funnelyard.llm.frames import stored
from funnelyard.llm.lattice import Lattices, Vocabulary
from funnelyard.operators.frames import add_up
from funnelyard.operators.joins import skew_join

Batches = Iterator[pa.RecordBatch]

SMOOTHING_COUNT = 0.1
# Strength of the prior given by the vocabulary's original scores, as a total pseudocount of pieces.
PRIOR_PIECES = 10_000
MAX_BROADCAST_BYTES = 2**24
BYTES_PER_ENTRY = 28
TEXT_CHUNK_BYTES = 2**23
LATTICE_BYTES = 2**16
METRIC_COLUMNS = ("n_known", "base_score", "score")


def score_likelihood(
    docs: DataFrame,
    vocabulary: Vocabulary,
    held_out: Column,
    em_iterations: int = 2,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Train on the rows where `held_out` is false or null, then score every row.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training), `train_tokens`, and two log10
    probabilities: `base_score` from word counts with add-0.1 smoothing, and `score` from the subword model.
    If `em_iterations` is 0, the vocabulary's original scores are used.

    Null text is treated as empty and has only the EOS token. Duplicate rows are all counted and returned. Ids may be
    null, and no other columns are read. If there are no training rows, every `base_score` is 0.
    """
    texts_df = docs.select(
        "doc_id",
        coalesce(held_out, lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    counts_df = texts_df.mapInArrow(_count_words, "word string, count long")
    counts_df = stored(add_up(counts_df, ["word"]), "counts")
    n_eos = texts_df.filter(~col("held_out")).count()
    n_train_words, vocab_size = counts_df.agg(
        coalesce(F.sum("count"), lit(0)), count_if(col("count") > 0)
    ).first()

    def base_score(count: Column) -> Column:
        return log10(
            (count + SMOOTHING_COUNT)
            / (n_train_words + n_eos + SMOOTHING_COUNT * (vocab_size + (n_eos > 0) + 1))
        )

    model = _fit_vocabulary(
        vocabulary, counts_df.filter(col("count") > 0), em_iterations
    )
    eos_probability = (n_eos + 1) / (n_train_words + n_eos + 2)
    lexicon_df = counts_df.mapInArrow(
        partial(_score_words, model=model), "word string, count long, ln double"
    )
    lexicon_df = lexicon_df.select(
        "word",
        "count",
        (col("count") > 0).cast("double").alias("n_known"),
        base_score(col("count")).alias("base_score"),
        (col("ln") / math.log(10) + math.log10(1 - eos_probability)).alias("score"),
    )
    return _sum_word_metrics(
        texts_df, stored(lexicon_df, "lexicon"), max_broadcast_bytes
    ).select(
        "doc_id",
        "held_out",
        (col("n_words") + 1).alias("n_tokens"),
        (col("n_known") + int(n_eos > 0)).cast("long").alias("n_known"),
        lit(n_train_words + n_eos).cast("long").alias("train_tokens"),
        (col("base_score") + base_score(lit(n_eos))).alias("base_score"),
        (col("score") + math.log10(eos_probability)).alias("score"),
    )


def _fit_vocabulary(
    vocabulary: Vocabulary, counts_df: DataFrame, em_iterations: int
) -> Vocabulary:
    """Fit piece probabilities by EM. Each iteration scans the distinct training words and collects one count per piece."""
    prior = PRIOR_PIECES * np.exp(vocabulary.scores)
    for _ in range(em_iterations):
        piece_counts = counts_df.mapInArrow(
            partial(_compute_expected_piece_counts, model=vocabulary),
            "piece long, uses double",
        )
        piece_counts = add_up(piece_counts, ["piece"]).toArrow()
        weights = prior.copy()
        weights[piece_counts["piece"].to_numpy()] += piece_counts["uses"].to_numpy()
        vocabulary = vocabulary._replace(scores=np.log(weights / weights.sum()))
    return vocabulary


def _sum_word_metrics(
    texts_df: DataFrame, lexicon_df: DataFrame, max_broadcast_bytes: int
) -> DataFrame:
    """Return `n_words` and the sum of each per-word lexicon metric for every row of `texts_df`."""
    frequent = texts_df.sparkSession.sparkContext.broadcast(
        _collect_frequent_words(lexicon_df, max_broadcast_bytes)
    )
    metrics_ddl = ", ".join(f"{name} double" for name in METRIC_COLUMNS)
    partial_sums_df = texts_df.mapInArrow(
        partial(_sum_frequent_word_metrics, frequent=frequent),
        f"{texts_df.drop('text').schema.toDDL()}, n_words long, {metrics_ddl}, rare array<string>",
    )
    partial_sums_df = stored(
        partial_sums_df.withColumn("row", monotonically_increasing_id()), "scores"
    )
    rare_words_df = skew_join(
        partial_sums_df.select("row", explode("rare").alias("word")),
        lexicon_df,
        ["word"],
        "inner",
    )
    rare_sums_df = rare_words_df.groupBy("row").agg(
        struct(*(F.sum(name).alias(name) for name in METRIC_COLUMNS)).alias("rest")
    )
    totals = {
        name: col(name) + coalesce(f"rest.{name}", lit(0)) for name in METRIC_COLUMNS
    }
    return partial_sums_df.join(rare_sums_df, "row", "left").withColumns(totals)


def _collect_frequent_words(lexicon_df: DataFrame, max_bytes: int) -> pa.Table:
    """Collect the most frequent words, taking as many whole log2 frequency buckets as fit in `max_bytes`."""
    frequency_bucket = floor(log2(col("count") + 1))
    bucket_sizes = lexicon_df.groupBy(frequency_bucket).agg(
        F.sum(octet_length("word") + BYTES_PER_ENTRY)
    )
    bucket_sizes = dict(sorted(bucket_sizes.collect(), reverse=True))
    selected_buckets = [
        bucket
        for bucket, total_bytes in zip(bucket_sizes, accumulate(bucket_sizes.values()))
        if total_bytes <= max_bytes
    ]
    return (
        lexicon_df.filter(frequency_bucket.isin(selected_buckets))
        .select("word", *METRIC_COLUMNS)
        .toArrow()
        .combine_chunks()
    )


def _count_words(batches: Batches) -> Batches:
    for chunk in iter_chunks(batches, "text", TEXT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        is_training = ~chunk["held_out"].to_numpy(zero_copy_only=False)[words.text]
        counts = np.bincount(words.entry[is_training], minlength=len(words.vocabulary))
        yield pa.record_batch({"word": words.vocabulary, "count": counts})


def _compute_expected_piece_counts(batches: Batches, model: Vocabulary) -> Batches:
    piece_counts = np.zeros(len(model.scores))
    for chunk in iter_chunks(batches, "word", LATTICE_BYTES):
        piece_counts += Lattices(chunk["word"], model).expected_uses(
            chunk["count"].to_numpy()
        )
    yield pa.record_batch(
        {"piece": np.flatnonzero(piece_counts), "uses": piece_counts[piece_counts != 0]}
    )


def _score_words(batches: Batches, model: Vocabulary) -> Batches:
    for chunk in iter_chunks(batches, "word", LATTICE_BYTES):
        yield chunk.append_column(
            "ln", pa.array(Lattices(chunk["word"], model).log_probabilities())
        )


def _sum_frequent_word_metrics(batches: Batches, frequent: Broadcast) -> Batches:
    lookup_table = frequent.value
    for chunk in iter_chunks(batches, "text", TEXT_CHUNK_BYTES):
        words = split_words(pc.ascii_lower(chunk["text"]))
        lookup_idx = (
            pc.index_in(words.vocabulary, lookup_table["word"])
            .fill_null(len(lookup_table))
            .to_numpy()[words.entry]
        )
        columns = {name: chunk[name] for name in ("doc_id", "held_out")}
        columns["n_words"] = np.bincount(words.text, minlength=len(chunk))
        for name in METRIC_COLUMNS:
            values = np.append(lookup_table[name].to_numpy(), 0)[lookup_idx]
            columns[name] = np.bincount(words.text, values, len(chunk)).astype(
                np.float64
            )
        is_rare = lookup_idx == len(lookup_table)
        offsets = sizes_to_offsets(
            np.bincount(words.text[is_rare], minlength=len(chunk))
        ).astype(np.int32)
        columns["rare"] = pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.entry[is_rare])
        )
        yield pa.record_batch(columns)
