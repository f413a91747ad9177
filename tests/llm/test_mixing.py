from collections import Counter
from itertools import accumulate

import pytest

from funnelyard.functions.labels import map_lookup
from funnelyard.llm import queries
from funnelyard.llm.mixing import MixConfig, compute_mix_usage, build_mixed_blocks
from funnelyard.workspace import configured
from tests.llm.texts import generate_text, sample
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows

SCHEMA = "doc_id long, text string, source string"


def compute_capped_targets(source_sizes):
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights, targets = {name: rank % 3 + 1 for rank, name in enumerate(names)}, {}
    while weights:
        words_per_weight = (sum(source_sizes.values()) - sum(targets.values())) / sum(
            weights.values()
        )
        capped_targets = {
            name: 3 * source_sizes[name]
            for name in weights
            if words_per_weight * weights[name] > 3 * source_sizes[name]
        }
        targets |= capped_targets or {
            name: words_per_weight * weight for name, weight in weights.items()
        }
        weights = {
            name: weight for name, weight in weights.items() if name not in targets
        }
    return targets


def assert_meets_targets(usage, rows):
    source_by_doc = {doc_id: source for doc_id, _, source in rows}
    source_sizes = Counter()
    sampled_by_source = Counter()
    for _, text, source in rows:
        source_sizes[source] += len((text or "").encode().split())
    targets = compute_capped_targets(source_sizes)
    assert len(usage) == len(rows)
    for doc_id, doc_size, source_size, target, sampled_words in usage:
        assert (source_size, target) == (
            source_sizes[source_by_doc[doc_id]],
            pytest.approx(targets[source_by_doc[doc_id]]),
        )
        assert 0 <= sampled_words <= 3 * doc_size
        sampled_by_source[source_by_doc[doc_id]] += sampled_words
    assert sampled_by_source == pytest.approx(targets, abs=0.5)


def test_edge_cases_meet_targets_regardless_of_row_order_and_partitioning(
    spark, table, clashing
):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 40), "hot")
        for doc_id in range(10, 400)
    ]
    rows += [
        (None, None, "empty"),
        (1, "a\u00a0b\x0bc", None),
        *[(2, "x y z", "😀")] * 3,
        (3, generate_text(0, 900), "\uffee"),
    ]
    rows += [(4, generate_text(1, 30_000), "Long"), (5, " ", "hot")]
    usage = collect_sorted_rows(
        compute_mix_usage(clashing(table(rows, SCHEMA)), queries.default_mix_config())
    )
    assert_meets_targets(usage, rows)
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            collect_sorted_rows(
                compute_mix_usage(
                    table(rows[::-1], SCHEMA).repartition(3),
                    queries.default_mix_config(),
                )
            )
            == usage
        )


def test_meets_targets_with_high_source_cardinality(spark, table):
    rows = [
        (doc_id, "word " * (1 + doc_id % 9) ** 2, f"site{doc_id}")
        for doc_id in range(3_000)
    ]
    with configured(spark, NO_BROADCAST_CONF):
        assert_meets_targets(
            collect_sorted_rows(
                compute_mix_usage(table(rows, SCHEMA), queries.default_mix_config())
            ),
            rows,
        )


def test_blocks_are_fully_packed_match_source_text_and_interleave_by_weight(
    table, clashing
):
    rows = [
        (doc_id, generate_text(doc_id, 1 + doc_id % 90), "abcd"[doc_id % 4])
        for doc_id in range(400)
    ]
    config = MixConfig(map_lookup("source", {"a": 6, "b": 3, "c": 1}), block_words=16)
    chunks = (
        build_mixed_blocks(clashing(table(rows, SCHEMA)), config)
        .orderBy("slot", "place")
        .collect()
    )
    words_by_slot, source_by_slot = Counter(), {}
    for chunk in chunks:
        assert (
            chunk.text.split()
            == rows[chunk.doc_id][1].split()[chunk.first_word :][: chunk.taken]
        )
        assert (chunk.place, chunk.size) == (words_by_slot[chunk.slot], "mine")
        assert chunk.source == source_by_slot.setdefault(chunk.slot, chunk.source)
        words_by_slot[chunk.slot] += chunk.taken
    assert sum(word_count != 16 for word_count in words_by_slot.values()) <= 3
    for name, share in {"a": 0.6, "b": 0.3, "c": 0.1, "d": 0}.items():
        cumulative_counts = accumulate(
            source == name for source in source_by_slot.values()
        )
        assert (
            max(
                abs(count - share * length)
                for length, count in enumerate(cumulative_counts, 1)
            )
            < 4
        )
    assert len(
        {(chunk.doc_id, chunk.epoch, chunk.first_word) for chunk in chunks}
    ) == len(chunks)


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_corpus_without_words(table, rows):
    assert collect_sorted_rows(
        compute_mix_usage(table(rows, SCHEMA), queries.default_mix_config())
    ) == [(1, 0, 0, 0, 0)] * len(rows)


def test_sample_data_meets_targets(spark, medium_dir):
    rows = sample(medium_dir, "documents", "doc_id", "text", "source")
    assert_meets_targets(
        collect_sorted_rows(queries.source_mix(spark, medium_dir)), rows
    )
