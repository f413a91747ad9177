import math
import random
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations
from statistics import median_low

import numpy as np
import pytest

from funnelyard.llm import minhash, queries, shingles
from funnelyard.llm.minhash import (
    SimilarityConfig,
    consistent_weighted_sample,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from funnelyard.workspace import configured
from tests.llm.texts import generate_text, sample, words
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows


def brute_force_clusters(texts, threshold=0.8):
    """Return, for each text, the index of the first text in its near-duplicate cluster."""

    def count_shingles(text):
        tokens = re.findall(rb"[0-9a-z\x80-\xff]+", text.encode().lower())
        return Counter(
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, bool(tokens)))
        )

    texts = [text or "" for text in texts]
    counts_by_text = {text: count_shingles(text) for text in texts}
    doc_freqs = Counter(
        shingle for counts in counts_by_text.values() for shingle in counts
    )
    weighted_doc_freqs = Counter()
    for counts in filter(None, counts_by_text.values()):
        weighted_doc_freqs.update(
            dict.fromkeys(
                counts,
                Fraction(1, median_low(doc_freqs[shingle] for shingle in counts)),
            )
        )
    idf = {
        shingle: 1 + math.log((1 + len(counts_by_text)) / (1 + max(freq, 1)))
        for shingle, freq in weighted_doc_freqs.items()
    }

    def sum_tfidf(counts):
        return sum(count * idf[shingle] for shingle, count in counts.items())

    cluster_ids = {text: texts.index(text) for text in counts_by_text}
    for (left_text, left), (right_text, right) in combinations(
        counts_by_text.items(), 2
    ):
        if not left.keys().isdisjoint(right) and sum_tfidf(
            left & right
        ) >= threshold * sum_tfidf(left | right):
            ids_to_merge = cluster_ids[left_text], cluster_ids[right_text]
            cluster_ids = {
                text: min(ids_to_merge) if cluster_id in ids_to_merge else cluster_id
                for text, cluster_id in cluster_ids.items()
            }
    return [cluster_ids[text] for text in texts]


def apply_random_edits(original, num_edits, seed):
    rng, edited = random.Random(seed), list(original)
    for position in rng.sample(range(len(edited)), num_edits):
        edited[position] = f"edit{seed}"
    return edited


def test_collision_rate_approximates_weighted_jaccard_similarity():
    features, (left, right) = np.arange(300, dtype=np.uint64), np.random.default_rng(
        0
    ).lognormal(size=(2, 300))
    right = (left + right) / 2
    collision_rate = np.mean(
        consistent_weighted_sample(features, left, 5_000)
        == consistent_weighted_sample(features, right, 5_000)
    )
    assert collision_rate == pytest.approx(
        np.minimum(left, right).sum() / np.maximum(left, right).sum(), abs=0.025
    )


@pytest.mark.parametrize(
    "similarity",
    [SimilarityConfig(), SimilarityConfig(bands=6, samples_per_band=1)],
    ids=["usual", "coarse"],
)
def test_groups_match_brute_force(spark, documents, monkeypatch, similarity):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 5_000)
    monkeypatch.setattr(shingles, "TEXT_BYTES_PER_RANGE", 50_000)
    monkeypatch.setattr(minhash, "TILE_SHINGLES", 1_500)
    edit_chain = [words(1, 200)]
    for step in range(8):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, step))
    variants = [
        apply_random_edits(words(2, 200), 1 + seed % 5, seed) for seed in range(10, 60)
    ]
    variants += [
        apply_random_edits(variant, 1, seed)
        for seed, variant in enumerate(variants[:20], 100)
    ]
    texts = [*map(" ".join, edit_chain + variants), None, "", "?", "!"]
    texts += ["Two words", "two, WORDS", "two", "ha " * 90, "ha " * 99]
    texts += [
        "ha " * 20,
        generate_text(3, 30_000),
        f"{generate_text(3, 30_000)} end",
        f"{generate_text(3, 15_000)} {generate_text(4, 15_000)}",
    ]
    with configured(spark, NO_BROADCAST_CONF):
        actual = collect_sorted_rows(
            find_near_duplicate_groups(documents(texts), similarity)
        )
    assert actual == [
        (doc_id, group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(brute_force_clusters(texts))
    ]
    assert [group_id for _, group_id, _ in actual[:9]] == [0] * 9


@pytest.mark.parametrize("copies", [3, 300])
def test_finds_near_duplicates_regardless_of_group_size(documents, monkeypatch, copies):
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 20_000)
    original = words(1, 200)
    near_duplicates = [
        original,
        *(apply_random_edits(original, 4, seed) for seed in range(copies)),
    ]
    texts = [
        *map(" ".join, near_duplicates),
        *(generate_text(seed, 200) for seed in range(10, 30)),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(texts)), "doc_id", "group_id"
    )
    assert actual == [
        (doc_id, doc_id * (doc_id > copies)) for doc_id in range(len(texts))
    ]


def test_downweights_shared_boilerplate_footer(documents):
    footer = generate_text(1, 40)
    texts = [
        generate_text(10, 120),
        *(f"{generate_text(seed, 120)} {footer}" for seed in range(10, 70)),
    ]
    actual = collect_sorted_rows(
        find_near_duplicate_groups(documents(texts)), "doc_id", "group_id"
    )
    assert actual == [(doc_id, doc_id * (doc_id > 1)) for doc_id in range(len(texts))]


def test_deduplication_keeps_exactly_one_row_per_group(documents, clashing):
    near_duplicate = f"{generate_text(1, 200)} more"
    rows = [
        (5, generate_text(1, 200)),
        (3, near_duplicate),
        (3, near_duplicate),
        (None, near_duplicate),
        (None, "lone"),
        (None, "lone"),
        (3, None),
        (9, ""),
    ]
    docs_df = clashing(
        documents([text for _, text in rows], [doc_id for doc_id, _ in rows])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (None, "lone"),
        (3, None),
        (3, near_duplicate),
    ]


@pytest.mark.parametrize("texts", [[], [None]])
def test_handles_corpus_without_words(documents, texts):
    assert collect_sorted_rows(find_near_duplicate_groups(documents(texts))) == [
        (0, 0, True)
    ] * len(texts)


def test_sample_data_matches_brute_force(spark, small_dir):
    ids, texts = zip(*sorted(sample(small_dir, "documents", "doc_id", "text")))
    expected = [
        (doc_id, ids[first_index])
        for doc_id, first_index in zip(ids, brute_force_clusters(texts))
    ]
    assert (
        collect_sorted_rows(
            queries.near_duplicates(spark, small_dir), "doc_id", "group_id"
        )
        == expected
    )
