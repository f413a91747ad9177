import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import size

from funnelyard.llm import queries, repeats
from funnelyard.llm.batches import unpack_column
from funnelyard.llm.repeats import remove_repeats
from funnelyard.llm.run_index import build_index, compute_matching_statistics
from funnelyard.workspace import configured
from tests.llm.texts import sha256_hex, generate_text, sample
from tests.support import NO_BROADCAST_CONF, sort_rows, collect_sorted_rows


def index_strings(strings):
    return build_index(*unpack_column(pa.array(strings, pa.binary())))


def brute_force_remove_repeats(texts, width):
    """Yield the number of removed spans and the remaining bytes for each text."""
    contents = [(text or "").encode() for text in texts]
    window_counts = Counter(
        content[i : i + width]
        for content in contents
        for i in range(len(content) - width + 1)
    )
    for content in contents:
        removed = np.zeros(len(content), bool)
        for i in range(len(content) - width + 1):
            if window_counts[content[i : i + width]] > 1:
                removed[i : i + width] = True
        yield sum(
            is_removed for is_removed, _ in groupby(removed.tolist())
        ), np.frombuffer(content, np.uint8)[~removed].tobytes()


@pytest.mark.parametrize("seed", range(20))
def test_matching_statistics_match_brute_force_suffix_comparison(seed):
    rng = random.Random(seed)
    strings = [
        bytes(rng.choices(b"\x00a\xff"[: 1 + seed % 3], k=rng.randrange(25)))
        for _ in range(1 + seed % 4)
    ]
    suffixes = [string[i:] for string in strings for i in range(len(string) + 1)]
    expected = [
        max(
            (
                len(commonprefix([suffix, other]))
                for other in suffixes[:i] + suffixes[i + 1 :]
            ),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert compute_matching_statistics(index_strings(strings)).tolist() == expected


def test_index_runs_match_bwt_and_duplicates_add_only_terminators():
    index = index_strings([b"banana"])
    assert np.repeat(index.symbols, index.lengths).tolist() == [*b"annb", -1, *b"aa"]
    text = generate_text(0, 300).encode()
    assert (
        len(index_strings([text] * 50).symbols)
        == len(index_strings([text]).symbols) + 49
    )


@pytest.mark.parametrize(
    "width, crowd, settings", [(200, 64, {}), (200, 1, NO_BROADCAST_CONF), (12, 3, {})]
)
def test_remove_repeats_matches_brute_force(
    spark, documents, clashing, width, crowd, settings
):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 400).replace("é", "e")
    texts = [
        None,
        "",
        "short",
        "short",
        generate_text(3, 80),
        generate_text(3, 80),
        "x" * 200,
        "y" * 201,
        "é" * 101,
        "abc" * 30_000,
    ]
    texts += [
        f"<{ascii_text[:199]}>",
        f"[{ascii_text[:199]}]",
        f"<{ascii_text[500:700]}>",
        f"[{ascii_text[500:700]}]",
    ]
    texts += [
        f"{ascii_text[900:1200]}é",
        f"{ascii_text[900:1200]}è",
        f"{generate_text(4, 60)} {generate_text(5, 40_000)} {generate_text(4, 60)}",
    ]
    texts += [
        f"{generate_text(100 + i, 30)} {passage} {generate_text(300 + i, i)}"
        for i in range(100)
    ]
    ids = [None, None, 1, 1, 2, 2, 2, *range(7, len(texts))]
    with configured(
        spark, settings | {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
    ):
        cleaned_df = remove_repeats(clashing(documents(texts, ids)), width, crowd)
        actual = collect_sorted_rows(
            cleaned_df.select("doc_id", size("repeats"), "kept", "content")
        )
    assert actual == sort_rows(
        (doc_id, *rest, "mine")
        for doc_id, rest in zip(ids, brute_force_remove_repeats(texts, width))
    )


def test_duplicate_documents_produce_fewer_chunks_than_rows(documents, monkeypatch):
    original_stored = repeats.stored
    row_counts = Counter()

    def store_and_count(df, label):
        df = original_stored(df, label)
        row_counts[label] += df.count()
        return df

    monkeypatch.setattr(repeats, "stored", store_and_count)
    assert (
        collect_sorted_rows(
            remove_repeats(documents([generate_text(0, 150)] * 5_000)), "kept"
        )
        == [(b"",)] * 5_000
    )
    assert 0 < row_counts["pieces"] < 1_000


@pytest.mark.parametrize("texts", [[], [generate_text(0, 100)]])
def test_corpus_without_repeats_is_unchanged(documents, texts):
    assert collect_sorted_rows(remove_repeats(documents(texts)), "repeats", "kept") == [
        ([], text.encode()) for text in texts
    ]


def test_repeated_passages_match_brute_force_on_sample_data(spark, small_dir):
    ids, texts = zip(*sample(small_dir, "documents", "doc_id", "text"))
    assert collect_sorted_rows(
        queries.repeated_passages(spark, small_dir)
    ) == sort_rows(
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining),
            span_count,
            sha256_hex(remaining),
        )
        for doc_id, text, (span_count, remaining) in zip(
            ids, texts, brute_force_remove_repeats(texts, 200)
        )
    )
