"""Toxicity tests. The insults and their obfuscated spellings are synthetic test data."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from funnelyard.llm import queries
from funnelyard.llm.deobfuscation import (
    NOISY_CHANNEL,
    EPSILON_SYMBOL,
    BYTE_TO_SYMBOL,
    deobfuscate,
)
from funnelyard.llm.toxicity import (
    drop_toxic,
    train_toxicity,
    with_deobfuscated_text,
    with_toxicity,
)
from funnelyard.operators.frames import inline_table
from tests.llm.texts import generate_text, sample
from tests.support import collect_sorted_rows

INSULTS = ["idiot", "stupid", "moron", "loser"]
OBFUSCATION_CASES = {
    "1d10t!": ["idiot"],
    "STUUUUPID": ["stupid"],
    "so m o r o n so": ["so", "moron", "so"],
    "l.0.$.3.r": ["loser"],
    "st*p!d ba,be": ["stupid", "ba", "be"],
    "room 101": ["room", "101"],
}


@pytest.fixture(scope="module")
def model(spark):
    insults = [f"{INSULTS[i % 4]} " * 3 * (i % 3 == 0) for i in range(600)]
    texts = [
        f"{generate_text(n, 40)} {insult}room 101 {generate_text(-n, n % 90)}"
        for n, insult in enumerate(insults)
    ]
    rows = [
        (doc_id, text, int(bool(insults[doc_id]))) for doc_id, text in enumerate(texts)
    ]
    docs_df = inline_table(spark, rows, "doc_id long, text string, toxic int")
    return train_toxicity(docs_df, docs_df.select("doc_id", "toxic"), max_examples=500)


def test_deobfuscation_restores_words_and_preserves_plain_text(documents, model):
    restored = collect_sorted_rows(
        with_deobfuscated_text(documents([*OBFUSCATION_CASES, None]), model.costs),
        "doc_id",
        "restored",
    )
    assert [text.split() for _, text in restored] == [*OBFUSCATION_CASES.values(), []]


def test_deobfuscate_finds_minimum_cost_decoding(model):
    offsets, output_bytes, costs = NOISY_CHANNEL

    def enumerate_decodings(token):
        is_repeat = [i > 0 and byte == token[i - 1] for i, byte in enumerate(token)]
        observations = [
            byte + 256 * is_repeat[i] * (1 + is_repeat[i - 1])
            for i, byte in enumerate(token)
        ]
        for path in map(
            list,
            product(*(range(offsets[obs], offsets[obs + 1]) for obs in observations)),
        ):
            decoded = output_bytes[path][output_bytes[path] != EPSILON_SYMBOL]
            total_cost = costs[path].sum()
            context = 0
            for symbol in BYTE_TO_SYMBOL[decoded]:
                total_cost += model.costs[context << 5 | symbol]
                context = symbol and (context << 5 | symbol) % 2**15
            yield total_cost, bytes(decoded.tolist()).decode()

    tokens = [
        "".join(np.random.default_rng(seed).choice(list("ooid10t$.*"), 5))
        for seed in range(60)
    ]
    for token, restored in zip(
        tokens, deobfuscate(pa.array(tokens), model.costs).to_pylist()
    ):
        candidates = list(enumerate_decodings(f"{token} ".encode()))
        assert (min(candidates)[0], restored) in candidates


def test_detects_obfuscated_insults_at_any_position_and_keeps_clean_edge_cases(
    documents, clashing, model
):
    toxic = [
        f"{generate_text(1, 60)} 1d10t m o r o n stuuupid",
        f"{generate_text(2, 40_000)} " + "l0$er m0r0n " * 60,
    ]
    clean = [
        None,
        "",
        " ",
        "\x00😀",
        "1" * 50_000,
        generate_text(3, 60),
        generate_text(3, 60),
        generate_text(4, 40_000),
    ]
    docs_df = clashing(documents(clean + toxic, [None, *[1] * 9]))
    scores = dict(collect_sorted_rows(with_toxicity(docs_df, model), "text", "score"))
    assert all(0 <= scores[None] <= scores[text] < 0.1 for text in clean) and all(
        scores[text] > 0.9 for text in toxic
    )
    filtered_df = drop_toxic(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "text") == collect_sorted_rows(
        documents(clean), "text"
    )


@pytest.mark.parametrize("texts", [[], [None, "idiot"]])
def test_no_document_is_toxic_without_usable_labels(documents, table, texts):
    docs_df = documents(texts)
    labels_df = table([(1, None), (None, 1), (77, 1)], "doc_id long, toxic int")
    scores = collect_sorted_rows(
        with_toxicity(docs_df, train_toxicity(docs_df, labels_df)), "score"
    )
    assert scores == [(pytest.approx(0.25, abs=1e-3),)] * len(texts)


def test_high_recall_and_low_false_positive_rate_on_holdout_set(spark, large_dir):
    labels = dict(sample(large_dir, "labels", "doc_id", "toxic"))
    actual = collect_sorted_rows(queries.toxicity_scores(spark, large_dir))
    assert all(
        is_holdout == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, is_holdout, *_ in actual
    )
    y_true, y_pred = np.array(
        [
            (labels[doc_id], is_toxic)
            for doc_id, is_holdout, _, is_toxic in actual
            if is_holdout and doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9 and y_pred[y_true == 0].mean() < 0.01
