import re

import pytest

from funnelyard.crosscheck import build_crosscheck_sql
from funnelyard.llm import queries
from funnelyard.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    mark_contamination,
)
from tests.llm.texts import generate_text, words
from tests.support import assert_matches_sql, sort_rows, collect_sorted_rows

BENCHMARK_WORDS = words(1, 20)
BENCHMARK_ITEMS = [
    (2, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS[:13])),
    (3, "Café—Noir?"),
    (4, "!"),
    (5, None),
    (None, "no id here"),
]


@pytest.fixture
def benchmark(table):
    return table(BENCHMARK_ITEMS + BENCHMARK_ITEMS[:1], "item_id long, text string")


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text):
    doc_words = split_words(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = [
            item_words[start : start + ngram_size]
            for start in range(len(item_words) - ngram_size + 1)
            if ngram_size
        ]
        for start in (
            start
            for start in range(len(doc_words))
            if doc_words[start : start + ngram_size] in ngrams
        ):
            hit_positions.update(range(start, start + ngram_size))
            item_ids.add(item_id)
    return (
        len(doc_words),
        len(hit_positions),
        sorted(map(str, item_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [10**6, 700], ids=["one pass", "several passes"]
)
def test_contamination_matches_brute_force(
    documents, benchmark, clashing, max_broadcast_bytes
):
    ngram = " ".join(BENCHMARK_WORDS[3:16])
    texts = [
        None,
        "",
        " .",
        ngram,
        ngram,
        " ".join(BENCHMARK_WORDS[:12]),
        ",\n_".join(BENCHMARK_WORDS).title(),
        "CAFÉ—noir",
        "café—NOIR.",
    ]
    texts += [f"{ngram} {generate_text(2, size)}" for size in (247, 248)] + [
        f"{generate_text(3, 50_000)} no id here {ngram}"
    ]
    ids = [None, None, 1, 2, 2, 2, *range(3, 9)]
    marked_df = mark_contamination(
        clashing(documents(texts, ids)),
        benchmark,
        max_broadcast_bytes=max_broadcast_bytes,
    )
    actual = collect_sorted_rows(
        marked_df, "doc_id", "n_words", "n_hit", "items", "contaminated", "key"
    )
    assert actual == sort_rows(
        (doc_id, *brute_force_contamination(text), "mine")
        for doc_id, text in zip(ids, texts)
    )
    assert [row[4] for row in actual[-3:]] == [True, False, False]


def test_drops_contaminated_documents_or_removes_only_matched_spans(
    table, benchmark, clashing
):
    texts = [
        None,
        "Clean, really.",
        f"(Before {' '.join(BENCHMARK_WORDS)}; after café—noir",
    ]
    docs_df = clashing(
        table([(text, -1) for text in texts], "text string, n_chars long")
    )
    filtered_df = drop_contaminated(docs_df, benchmark)
    spans_removed_df = remove_contaminated_spans(docs_df, benchmark)
    assert filtered_df.dtypes == spans_removed_df.dtypes == docs_df.dtypes
    assert collect_sorted_rows(filtered_df, "text", "hits") == [
        (None, "mine"),
        ("Clean, really.", "mine"),
    ]
    assert collect_sorted_rows(spans_removed_df, "text", "n_chars") == [
        (None, -1),
        ("(Before after ", 14),
        ("Clean, really.", -1),
    ]


def test_handles_empty_inputs(documents, benchmark):
    assert mark_contamination(documents([]), benchmark).count() == 0
    assert collect_sorted_rows(
        mark_contamination(documents(["a b"]), benchmark.limit(0)), "n_words", "n_hit"
    ) == [(2, 0)]


def test_sample_data_matches_reference_sql(spark, medium_dir):
    query = queries.benchmark_contamination
    assert_matches_sql(
        query(spark, medium_dir).toArrow(), build_crosscheck_sql(query), medium_dir
    )
