import numpy as np
import pyarrow as pa
import pytest

from funnelyard.llm import queries
from funnelyard.llm.batches import unpack_column
from funnelyard.llm.embeddings import link_embeddings, quantize_embeddings
from funnelyard.workspace import configured
from tests.llm.texts import sample
from tests.support import NO_BROADCAST_CONF, collect_sorted_rows

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force_duplicates(rows):
    ids, vectors, labels = map(np.array, zip(*sorted(rows)))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    component_ids = ids
    while (
        (propagated_ids := np.where(adjacency, component_ids, ids.max()).min(axis=1))
        != component_ids
    ).any():
        component_ids = propagated_ids
    return list(
        zip(ids, adjacency.sum(axis=1) - 1, component_ids, component_ids == ids)
    )


def test_quantization_error_bound_holds_for_all_pairs():
    vectors = np.random.default_rng(0).standard_cauchy((300, 24))
    quantized = quantize_embeddings(pa.array(vectors.tolist()))
    codes = unpack_column(quantized.field("codes"), np.int8)[0].reshape(300, 24)
    dequantized = codes * quantized.field("scale").to_numpy()[:, None]
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    error = quantized.field("error").to_numpy()
    assert (
        np.abs(unit_vectors @ unit_vectors.T - dequantized @ dequantized.T)
        <= error[:, None] + error + np.outer(error, error)
    ).all()
    assert error.max() < 0.02


@pytest.mark.parametrize("tile_rows, settings", [(4096, {}), (70, NO_BROADCAST_CONF)])
def test_links_near_threshold_match_brute_force(spark, table, tile_rows, settings):
    rng = np.random.default_rng(1)
    clusters = rng.normal(size=(6, 1, 16)) + 0.2 * rng.normal(size=(6, 120, 16))
    arc_vectors = [
        [np.cos(angle), np.sin(angle), *[0] * 14] for angle in np.arange(0, 3, 0.09)
    ]
    vectors = (
        np.vstack([*clusters, arc_vectors, clusters[0, :30]])
        .astype(np.float32)
        .tolist()
    )
    rows = [
        (int(vec_id), vectors[i], i % 2)
        for i, vec_id in enumerate(rng.permutation(len(vectors)))
    ]
    with configured(spark, settings):
        assert collect_sorted_rows(
            link_embeddings(table(rows, SCHEMA), tile_rows=tile_rows)
        ) == brute_force_duplicates(rows)


def test_handles_invalid_vectors_and_edge_cases(table, clashing):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    unlinked_rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors, 10)
    ]
    unlinked_rows += [(30, [1.0, 0.0], None), (31, [1.0, 0.0], None)]
    unlinked_rows += [(32, [1.0, 0.0, 0.0], 1), (33, [1.0, 0.0], 2)]
    linked_rows = [
        (None, [1.0, 0.0], 1),
        (2, [1e300, 0.0], 1),
        (2, [1e300, -0.0], 1),
        (3, [1e-320, 0.0], 1),
    ]
    result_df = link_embeddings(
        clashing(table(linked_rows + unlinked_rows, SCHEMA.replace("float", "double")))
    )
    assert collect_sorted_rows(result_df) == [
        (vec_id, 3, 2, vec_id == 2) for vec_id, *_ in linked_rows
    ] + [(vec_id, 0, vec_id, True) for vec_id, *_ in unlinked_rows]


def test_handles_empty_input(table):
    assert collect_sorted_rows(link_embeddings(table([], SCHEMA))) == []


def test_sample_data_matches_brute_force(spark, small_dir):
    expected = brute_force_duplicates(
        sample(small_dir, "embeddings", "vec_id", "embedding", "label")
    )
    assert (
        collect_sorted_rows(queries.embedding_duplicates(spark, small_dir)) == expected
    )
