import math
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from funnelyard.llm import queries
from funnelyard.llm.expressions import in_fold
from funnelyard.llm.lattice import Lattices, build_vocabulary
from funnelyard.llm.likelihood import score_likelihood
from tests.llm.texts import SYLLABLES, generate_text, sample
from tests.support import sort_rows, collect_sorted_rows

WEIGHTS = {
    b"a": 9.0,
    b" a": 5.0,
    b"aa": 4.0,
    b"ab": 3.0,
    b"aab": 2.0,
    **{part.encode(): 0.01 for part in SYLLABLES},
}
VOCABULARY = build_vocabulary(WEIGHTS)
PIECES = list(dict.fromkeys([*(bytes([byte]) for byte in range(256)), *WEIGHTS]))
PIECE_PROBABILITIES = dict(zip(PIECES, np.exp(VOCABULARY.scores), strict=True))


def enumerate_segmentations(remaining):
    if not remaining:
        return [[]]
    prefixes = (
        remaining[:size]
        for size in range(1, len(remaining) + 1)
        if remaining[:size] in PIECE_PROBABILITIES
    )
    return [
        [prefix, *tail]
        for prefix in prefixes
        for tail in enumerate_segmentations(remaining[len(prefix) :])
    ]


def compute_word_probability(word):
    return sum(
        math.prod(map(PIECE_PROBABILITIES.get, pieces))
        for pieces in enumerate_segmentations(b" " + word)
    )


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def compute_expected_scores(rows):
    """Yield the expected output columns for each document, up to and including `base_score`."""
    held_out_flags = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    train_counts = Counter(
        token
        for (_, text), is_held_out in zip(rows, held_out_flags)
        if not is_held_out
        for token in tokenize(text)
    )
    total_tokens = train_counts.total()
    for (doc_id, text), is_held_out in zip(rows, held_out_flags):
        token_counts = np.array([train_counts[token] for token in tokenize(text)])
        base_score = np.log10(
            (token_counts + 0.1) / (total_tokens + 0.1 * (len(train_counts) + 1))
        ).sum()
        yield doc_id, is_held_out, len(token_counts), (
            token_counts > 0
        ).sum(), total_tokens, pytest.approx(base_score)


def test_lattice_probabilities_and_expected_counts_match_brute_force():
    words = ["a", "aaab", "abaab", "véx😀"]
    counts = np.array([1, 2, 3, 4])
    lattices = Lattices(pa.array(words), VOCABULARY)
    assert lattices.log_probabilities() == pytest.approx(
        [math.log(compute_word_probability(word.encode())) for word in words]
    )
    expected_counts = Counter()
    for word, count in zip(map(str.encode, words), counts):
        for pieces in enumerate_segmentations(b" " + word):
            for piece in pieces:
                expected_counts[piece] += (
                    count
                    * math.prod(map(PIECE_PROBABILITIES.get, pieces))
                    / compute_word_probability(word)
                )
    assert lattices.expected_uses(counts) == pytest.approx(
        [expected_counts[piece] for piece in PIECES]
    )


def test_long_word_does_not_underflow():
    expected = math.log(PIECE_PROBABILITIES[b" "]) + 20_000 * math.log(
        PIECE_PROBABILITIES[b"x"]
    )
    assert Lattices(
        pa.array(["x" * 20_000]), VOCABULARY
    ).log_probabilities() == pytest.approx([expected])


@pytest.mark.parametrize("max_broadcast_bytes", [0, 2_000, 10**7])
def test_edge_case_scores_are_independent_of_broadcast_limit(
    table, clashing, max_broadcast_bytes
):
    rows = [
        (None, "AAB É\u00a0a\x0bab"),
        (1, None),
        (2, " \n"),
        (3, "aa aa"),
        (3, "aa aa"),
        (3, generate_text(0, 20_000)),
    ]
    rows += [(doc_id, generate_text(doc_id, 20)) for doc_id in range(4, 60)]
    docs_df = clashing(table(rows, "doc_id long, text string"))
    actual = collect_sorted_rows(
        score_likelihood(docs_df, VOCABULARY, in_fold(10), 0, max_broadcast_bytes)
    )
    expected = list(compute_expected_scores(rows))
    eos_prob = (sum(not row[1] for row in expected) + 1) / (expected[0][4] + 2)
    probs_per_doc = (
        [
            compute_word_probability(word) * (1 - eos_prob) if word else eos_prob
            for word in tokenize(text)
        ]
        for _, text in rows
    )
    scores = (np.log10(token_probs).sum() for token_probs in probs_per_doc)
    assert actual == [
        (*row, pytest.approx(score)) for row, score in zip(expected, scores)
    ]


def test_training_improves_held_out_scores_without_leakage(documents):
    def fit_and_score(held_out_texts, num_passes):
        docs_df = documents(
            [*(generate_text(seed, 300) for seed in range(50)), *held_out_texts]
        )
        return collect_sorted_rows(
            score_likelihood(docs_df, VOCABULARY, col("doc_id") >= 50, num_passes),
            "doc_id",
            "score",
        )

    fitted_scores = fit_and_score(
        [generate_text(99, 300), generate_text(99, 300)[::-1]], 2
    )
    assert fitted_scores[50][1] > 0.7 * max(
        fitted_scores[51][1], fit_and_score([generate_text(99, 300)], 0)[50][1]
    )
    assert fit_and_score(["aab " * 9_999], 2)[0] == pytest.approx(fitted_scores[0])


@pytest.mark.parametrize("texts", [[], [None], ["a b"]])
def test_handles_empty_training_set(documents, texts):
    result_df = score_likelihood(documents(texts), VOCABULARY, lit(True)).withColumn(
        "score", col("score") < 0
    )
    assert collect_sorted_rows(result_df) == [
        (0, True, len(tokenize(text)), 0, 0, 0, True) for text in texts
    ]


def test_sample_data_matches_reference_counts_and_scores_high_quality_text_higher(
    spark, medium_dir
):
    actual = collect_sorted_rows(queries.document_likelihood(spark, medium_dir))
    rows = sample(medium_dir, "documents", "doc_id", "text")
    assert [row[:-1] for row in actual] == sort_rows(compute_expected_scores(rows))
    per_token_scores = {
        doc_id: score / n_tokens for doc_id, _, n_tokens, *_, score in actual
    }
    labels = sample(medium_dir, "labels", "doc_id", "quality")
    low_quality_mean, high_quality_mean = (
        np.mean(
            [per_token_scores[doc_id] for doc_id, quality in labels if quality == label]
        )
        for label in (0, 1)
    )
    assert low_quality_mean < high_quality_mean < 0
