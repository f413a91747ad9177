"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

import re

import numpy as np
import pytest

from funnelyard.llm import queries
from funnelyard.llm.pii import fit_label_model, mark_personal_data, redact_personal_data
from tests.llm.texts import sha256_hex, generate_text, sample
from tests.support import sort_rows, collect_sorted_rows


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + position % 2), 10))
            for position, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 13 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def find_validated_spans(text):
    rules = REFERENCE_RULES.items()
    candidates = (
        (kind, match, is_valid)
        for kind, (pattern, is_valid) in rules
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match, is_valid in candidates
        if is_valid(match[0])
    ]


def test_validated_spans_match_reference_rules(documents, clashing):
    rng = np.random.default_rng(0)
    fragments = [
        "a",
        "@",
        ".",
        "b.c",
        "+",
        "1",
        "25",
        "0255.",
        "1.2.",
        *" -(😀\n",
        "4111 1111 1111 1111",
        "+4930123",
    ]
    texts = [
        None,
        "",
        "a@b.c",
        "a@b.c",
        "a@b.c_d@e.f@g.h",
        "999.1.2.3.4 1.2.3.4.5.6.7.8",
        "1 4111111111111111",
    ]
    texts += ["".join(rng.choice(fragments, 40)) for _ in range(300)] + [
        f"{generate_text(0, 30_000)} " + "é 10.0.0.1 " * 3_000
    ]
    ids = [None, None, 1, 1, 1, *range(5, len(texts))]
    marked_rows = (
        mark_personal_data(clashing(documents(texts, ids)))
        .select("doc_id", "pii", "start")
        .collect()
    )
    actual = [
        (doc_id, [span[:3] for span in spans if span.certain], passthrough)
        for doc_id, spans, passthrough in marked_rows
    ]
    assert sort_rows(actual) == sort_rows(
        (doc_id, find_validated_spans(text), "mine") for doc_id, text in zip(ids, texts)
    )


def test_long_inputs_do_not_cause_catastrophic_backtracking_or_stack_overflow(
    documents,
):
    texts = [
        "a" * 10**6 + "@",
        "1 " * 10**5,
        "1" * 10**5,
        "+1" + "(" * 10**5,
        "a@b" + ".c" * 10**5,
    ]
    spans_df = mark_personal_data(documents(texts)).selectExpr("doc_id", "inline(pii)")
    assert collect_sorted_rows(spans_df) == [(4, "email", 0, 200_003, True)]


def test_redacts_classified_pii_and_preserves_clean_text(table, clashing):
    redactions = {
        "Ask Maria Garcia today.": "Ask [NAME] today.",
        "says Dr. Zorvan Quill.": "says Dr. [NAME].",
        'token = "9f8e7d6c5b4a39281706f5e4d3c2"': 'token = "[SECRET]"',
        "Call me at (212) 555-0147.": "Call me at [LOCAL_PHONE].",
        "SSN: 219-09-9999": "SSN: [NATIONAL_ID]",
        "she lives at 12 Alder Street now": "she lives at [ADDRESS] now",
        "😀 1.2.3.4@host.example,5.6.7.8 +1 (212) 555-0147": "😀 [IP],[IP] [PHONE]",
    }
    clean_texts = [
        None,
        "",
        "the Apache License",
        "The The and Bado Kela",
        "commit 9f8e7d6c5b4a39281706f5e4d3c2",
    ]
    clean_texts += ["order 4111111111111112", "300.1.2.3"]
    docs_df = clashing(
        table(
            [(text, -1) for text in [*redactions, *clean_texts]],
            "text string, n_chars long",
        )
    )
    redacted_df = redact_personal_data(docs_df)
    assert redacted_df.dtypes == docs_df.dtypes
    expected = [(text, len(text)) for text in redactions.values()] + [
        (text, -1) for text in clean_texts
    ]
    assert collect_sorted_rows(redacted_df, "text", "n_chars") == sort_rows(expected)


def test_label_model_recovers_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    reliabilities = np.array([0.95, 0.9, 0.8, 0.72])
    true_labels = np.where(rng.random(50_000) < 0.4, 1, -1)[:, None]
    votes = np.where(
        rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels
    ) * (rng.random((50_000, 4)) < 0.7)
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(np.zeros(len(vote_patterns), int), vote_patterns, counts)
    assert [*model.reliabilities, model.base_rates[0]] == pytest.approx(
        [*reliabilities, 0.4], abs=0.015
    )


@pytest.mark.parametrize("texts", [[], ["nothing here"], ["x9f8e7d6c5b4a39281706f5e4"]])
def test_corpus_without_votes_is_unchanged(documents, texts):
    assert collect_sorted_rows(redact_personal_data(documents(texts))) == list(
        enumerate(texts)
    )


def test_sample_data_includes_all_reference_spans(spark, medium_dir):
    texts = dict(sample(medium_dir, "documents", "doc_id", "text"))
    for doc_id, *counts, base_digest, spans in collect_sorted_rows(
        queries.personal_data(spark, medium_dir)
    ):
        expected = [
            ":".join(map(str, span)) for span in find_validated_spans(texts.pop(doc_id))
        ]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in REFERENCE_RULES
        ]
        assert base_digest == sha256_hex(",".join(expected)) and set(expected) <= set(
            spans.split(",")
        )
    assert not texts
