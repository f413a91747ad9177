"""Compute word probabilities under a unigram subword model, marginalized over all segmentations.

See Kudo, "Subword Regularization" (2018). A word is encoded as a leading space plus its UTF-8 bytes. Its lattice has a
node after each byte and an edge for each matching piece. Every single byte is a piece, so every word has a path.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from funnelyard.llm.batches import SPACE_BYTE, unpack_column

WORD_START = 256
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# Used to detect the model type: unigram log probabilities stay above this, while BPE merge ranks go far below it.
MIN_LOG_PROBABILITY = -100


class Vocabulary(NamedTuple):
    """A trie of subword pieces, with the natural log probability of each piece in `scores`.

    `steps` holds the sorted transition keys, encoded as node * 512 + byte. The parallel arrays `nodes` and `pieces`
    hold each transition's target node and the id of the piece ending there, or -1 if there is none.
    """

    steps: np.ndarray
    nodes: np.ndarray
    pieces: np.ndarray
    scores: np.ndarray


def build_vocabulary(weights: dict[bytes, float]) -> Vocabulary:
    """Build a vocabulary with probabilities proportional to `weights`. Missing single bytes get the minimum weight."""
    weights = (
        dict.fromkeys(
            (bytes([byte]) for byte in range(256)), min(weights.values(), default=1)
        )
        | weights
    )
    transitions: dict[int, int] = {}
    node_to_piece: dict[int, int] = {}
    for piece_id, piece in enumerate(weights):
        node = 0
        for byte in piece:
            node = transitions.setdefault(node * 512 + byte, len(transitions) + 1)
        node_to_piece[node] = piece_id
    trie = [
        (key, node, node_to_piece.get(node, -1))
        for key, node in sorted(transitions.items())
    ]
    keys, nodes, pieces = map(np.array, zip(*trie))
    piece_weights = np.array(list(weights.values()))
    return Vocabulary(keys, nodes, pieces, np.log(piece_weights / piece_weights.sum()))


def read_vocabulary(path: str) -> Vocabulary:
    """Load the pieces and scores from a SentencePiece model file.

    Unigram scores are log probabilities. BPE scores are only ranks, so their probabilities are derived from Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    special_checks = (
        model.is_control,
        model.is_unknown,
        model.is_unused,
        model.is_byte,
    )
    piece_ids = [
        piece_id
        for piece_id in range(model.vocab_size())
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array([model.get_score(piece_id) for piece_id in piece_ids])
    ranks = 1 + np.argsort(np.argsort(-scores, kind="stable"))
    weights = np.exp(scores) if scores.min() > MIN_LOG_PROBABILITY else 1 / ranks
    pieces = (
        model.id_to_piece(piece_id).replace(SPACE_MARKER, " ").encode()
        for piece_id in piece_ids
    )
    return build_vocabulary(dict(zip(pieces, weights.tolist(), strict=True)))


class Lattices:
    """Segmentation lattices for a batch of words, with the forward algorithm computed in log space."""

    def __init__(self, words: pa.Array, vocabulary: Vocabulary):
        data, offsets = unpack_column(words)
        symbols = np.insert(
            data.astype(np.int64),
            np.repeat(offsets[:-1], 2),
            np.tile([WORD_START, SPACE_BYTE], len(words)),
        )
        self.starts = offsets[:-1] + 2 * np.arange(len(words))
        self.sizes = np.diff(offsets) + 1
        self.edges = _build_edges(symbols, vocabulary)
        self.scores = np.append(vocabulary.scores, -np.inf)
        self.forward = np.zeros(len(symbols))
        for nodes, _, path_scores in self._steps(range(1, self.sizes.max() + 1)):
            max_score = path_scores.max(axis=0)
            self.forward[nodes] = max_score + np.log(
                np.exp(path_scores - max_score).sum(axis=0)
            )

    def log_probabilities(self) -> np.ndarray:
        return self.forward[self.starts + self.sizes]

    def expected_uses(self, word_counts: np.ndarray) -> np.ndarray:
        """Return the expected count of each piece, weighting the words by `word_counts`."""
        node_counts = np.zeros(len(self.forward))
        edge_counts = np.zeros(self.edges.shape)
        node_counts[self.starts + self.sizes] = word_counts
        for nodes, sources, path_scores in self._steps(range(self.sizes.max(), 0, -1)):
            edge_counts[: len(sources), nodes] = incoming_counts = (
                np.exp(path_scores - self.forward[nodes]) * node_counts[nodes]
            )
            node_counts[sources] += incoming_counts
        return np.bincount(
            self.edges[self.edges >= 0],
            edge_counts[self.edges >= 0],
            len(self.scores) - 1,
        )

    def _steps(
        self, depths: range
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the nodes at each depth, with the source nodes and path log weights of their incoming edges by length."""
        order = np.argsort(self.sizes, kind="stable")
        starts = self.starts[order]
        sizes = self.sizes[order]
        lengths = np.arange(1, len(self.edges) + 1)[:, None]
        for depth in depths:
            nodes = starts[np.searchsorted(sizes, depth) :] + depth
            sources = nodes - lengths[:depth]
            yield nodes, sources, self.forward[sources] + self.scores[
                self.edges[:depth, nodes]
            ]


def _build_edges(symbols: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Return a matrix of piece ids indexed by piece length and end node, with -1 where no piece matches."""
    edges_by_length = []
    positions = np.arange(len(symbols))
    trie_nodes = np.zeros(len(symbols), np.int64)
    symbols = np.append(symbols, WORD_START)
    while len(positions):
        keys = trie_nodes * 512 + symbols[positions]
        transition_idx = np.searchsorted(vocabulary.steps[:-1], keys)
        is_match = vocabulary.steps[transition_idx] == keys
        edges_by_length.append(np.full(len(symbols) - 1, -1, np.int32))
        edges_by_length[-1][positions[is_match]] = vocabulary.pieces[
            transition_idx[is_match]
        ]
        positions = positions[is_match] + 1
        trie_nodes = vocabulary.nodes[transition_idx[is_match]]
    return np.array(edges_by_length[:-1])
