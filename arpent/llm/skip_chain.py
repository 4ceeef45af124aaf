"""A skip-chain conditional random field (Sutton and McCallum, 2004) for named entity recognition.

Tokens that are capitalised or contain a digit are variables; all others only provide context.
Adjacent variables are connected as in a linear-chain CRF. Skip edges connect repeated and similar
tokens anywhere in a document, so evidence from one mention propagates to the others. The graph has
cycles, so inference uses loopy belief propagation, vectorised over a whole batch.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from arpent.llm.characters import DIGIT, LETTER, UPPER, CharacterBuffer, combine_hashes
from arpent.llm.optimisation import minimise_with_adam

_NEIGHBOUR, _REPEATED, _SIMILAR = range(3)
STEM_CHARS = 5
_SWEEPS = 8
# False positives cause clean text to be masked, so require a probability well above 0.5.
_MIN_BELIEF = 0.7
_MIN_FEATURE_DOCUMENTS = 3
# Two padding tokens on each side of a text stop context windows from crossing document boundaries.
_SEPARATOR = "\nø ø\n"
_JOINERS = [ord(character) for character in " -_"]


class Span(NamedTuple):
    """An entity span covering the code point offsets ``[start, end)``."""

    kind: str
    start: int
    end: int


def _first_index_and_count(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-occurrence index and occurrence count for each element of ``keys``."""
    _, first, inverse, count = np.unique_all(keys)
    return first[inverse], count[inverse]


class Graph:
    """The CRF variables, hashed features and edges for a batch of texts."""

    def __init__(self, texts: list[str]) -> None:
        characters = CharacterBuffer(texts, _SEPARATOR)
        starts, ends = characters.runs(LETTER | DIGIT)
        initials = characters.kinds[starts]
        char_classes = np.bitwise_or.reduceat(characters.kinds, starts) & (
            LETTER | DIGIT
        )
        shapes = initials + 8 * char_classes + 64 * np.digitize(ends - starts, [2, 16])
        idx = np.flatnonzero((initials == UPPER) | (char_classes & DIGIT != 0))

        word = {
            k: characters.hashes(starts[idx + k], ends[idx + k]) for k in range(-2, 3)
        }
        gap_before = characters.hashes(ends[idx - 1], starts[idx])
        gap_after = characters.hashes(ends[idx], starts[idx + 1])
        shape = shapes[idx]
        templates = [
            (shape,),
            (word[0],),
            (word[-1],),
            (word[-1], gap_before, shape),
            (word[-2], word[-1]),
            (word[-2], shapes[idx - 1], gap_before, shape),
            (gap_before, shape),
            (gap_after, word[1]),
            (shape, shapes[idx + 1], word[2]),
        ]
        self.features = np.array(
            [combine_hashes(*parts, i) for i, parts in enumerate(templates)]
        )
        self.rows = characters.rows_at(starts[idx])
        self.starts = starts[idx] - characters.starts[self.rows]
        self.ends = ends[idx] - characters.starts[self.rows]

        is_adjacent = starts[idx[1:]] == ends[idx[:-1]] + 1
        self.joins_next = is_adjacent & np.isin(
            characters.codes[ends[idx[:-1]]], _JOINERS
        )
        chained = np.flatnonzero(self.joins_next)
        # Connect each mention to the first occurrence of its word, and that to the first occurrence
        # of its stem. This adds at most one skip edge per mention and keeps paths short.
        stems = characters.hashes(
            starts[idx], np.minimum(ends[idx], starts[idx] + STEM_CHARS)
        )
        first_of_word = _first_index_and_count(combine_hashes(word[0], self.rows))[0]
        first_of_stem = _first_index_and_count(combine_hashes(stems, self.rows))[0]
        is_repeat = first_of_word < np.arange(len(idx))
        parents = np.where(is_repeat, first_of_word, first_of_stem)
        children = np.flatnonzero(parents < np.arange(len(idx)))
        skip_types = np.where(is_repeat[children], _REPEATED, _SIMILAR)
        self.edges = np.concatenate(
            [[chained, chained + 1], [parents[children], children]], axis=1
        )
        self.edge_types = np.concatenate(
            [np.full(len(chained), _NEIGHBOUR), skip_types]
        )
        # Normalise features shared by connected mentions, so repetition alone adds no evidence.
        stem_feature_keys = (
            combine_hashes(feature, first_of_stem) for feature in self.features
        )
        feature_counts = [_first_index_and_count(keys)[1] for keys in stem_feature_keys]
        self.values = 1 / np.array(feature_counts)

    def labels(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Label each variable with the 1-based index of its span's kind, or 0 outside all spans."""
        labels = np.zeros(len(self.rows), np.int64)
        starts = self.rows << 32 | self.starts
        ends = self.rows << 32 | self.ends
        for row, doc_spans in enumerate(spans):
            for kind, start, end in doc_spans:
                start_idx = np.searchsorted(starts, row << 32 | start)
                end_idx = np.searchsorted(ends, row << 32 | end, "right")
                labels[start_idx:end_idx] = kinds.index(kind) + 1
        return labels


def _softmax(scores: np.ndarray) -> np.ndarray:
    weights = np.exp(scores - scores.max(axis=0))
    return weights / weights.sum(axis=0)


def _sum_by(groups: np.ndarray, values: np.ndarray, num_groups: int) -> np.ndarray:
    return np.array([np.bincount(groups, row, minlength=num_groups) for row in values])


def pass_messages(
    unary: np.ndarray,
    edges: np.ndarray,
    potentials: np.ndarray,
    iterations: int = _SWEEPS,
) -> tuple[np.ndarray, np.ndarray]:
    """Run sum-product belief propagation and return the variable and edge beliefs.

    ``unary`` holds log-potentials indexed by label and variable, ``edges`` holds the endpoints in
    two rows, and ``potentials`` holds one factor per label pair and edge.
    """
    num_edges = edges.shape[1]
    senders = edges.ravel()
    receivers = edges[::-1].ravel()
    directed_potentials = np.concatenate(
        [potentials, potentials.transpose(1, 0, 2)], axis=2
    )
    beliefs, messages = unary, np.zeros((len(unary), 2 * num_edges))

    def compute_cavity_beliefs() -> np.ndarray:
        return _softmax(
            beliefs.take(senders, axis=1) - np.roll(messages, num_edges, axis=1)
        )

    for _ in range(iterations):
        messages = np.log(
            np.einsum("ie,ije->je", compute_cavity_beliefs(), directed_potentials)
        )
        beliefs = unary + _sum_by(receivers, messages, unary.shape[1])
    cavity = compute_cavity_beliefs()
    edge_beliefs = (
        cavity[:, None, :num_edges] * potentials * cavity[None, :, num_edges:]
    )
    return _softmax(beliefs), edge_beliefs / edge_beliefs.sum(axis=(0, 1))


@dataclass(frozen=True)
class SkipChainTagger:
    """A skip-chain CRF entity tagger.

    ``weights`` is indexed by label and known feature. ``pairwise`` holds log-potentials indexed by
    label pair and edge type.
    """

    kinds: tuple[str, ...]
    features: np.ndarray
    weights: np.ndarray
    pairwise: np.ndarray

    @classmethod
    def fit(
        cls, texts: list[str], spans: Sequence[Sequence[Span]], steps: int = 100
    ) -> "SkipChainTagger":
        """Train on annotated texts by maximum likelihood, approximating marginals with beliefs."""
        graph = Graph(texts)
        kinds = tuple(sorted({span.kind for doc_spans in spans for span in doc_spans}))
        size = len(kinds) + 1
        occurrences = graph.features.ravel()
        rows = np.tile(graph.rows, len(graph.features))
        _, unique_idx = np.unique(combine_hashes(occurrences, rows), return_index=True)
        features, doc_freq = np.unique(occurrences[unique_idx], return_counts=True)
        # The last entry represents all out-of-vocabulary features; its weight stays at zero.
        features = np.append(
            features[doc_freq >= _MIN_FEATURE_DOCUMENTS], ~np.uint64(0)
        )
        tagger = cls(
            kinds, features, np.zeros((size, len(features))), np.zeros((size, size, 3))
        )

        columns = tagger._columns(graph)
        targets = np.eye(size)[:, graph.labels(spans, kinds)]
        edge_targets = (
            targets[:, None, graph.edges[0]] * targets[None, :, graph.edges[1]]
        )

        def grad_fn() -> list[np.ndarray]:
            beliefs, edge_beliefs = tagger._beliefs(graph, columns)
            weight_grad = sum(
                _sum_by(column, (beliefs - targets) * value, len(features))
                for column, value in zip(columns, graph.values)
            )
            weight_grad[:, -1] = 0
            pairwise_grad = (edge_beliefs - edge_targets) @ np.eye(3)[graph.edge_types]
            # Tie the agreement weights across labels, or a long run of tokens would be tagged as an
            # entity on length alone. Only neighbour edges learn off-diagonal weights.
            agreement_grad = np.trace(pairwise_grad)
            pairwise_grad[:, :, _REPEATED:] = 0
            pairwise_grad[np.diag_indices(size)] = agreement_grad
            return [weight_grad, pairwise_grad]

        minimise_with_adam(
            [tagger.weights, tagger.pairwise],
            grad_fn,
            steps=steps,
            rate=0.4,
            penalty=0.1,
        )
        return tagger

    def _columns(self, graph: Graph) -> np.ndarray:
        columns = np.searchsorted(self.features, graph.features)
        return np.where(
            self.features[columns] == graph.features, columns, len(self.features) - 1
        )

    def _beliefs(
        self, graph: Graph, columns: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        unary = (self.weights.take(columns, axis=1) * graph.values).sum(axis=1)
        potentials = np.exp(self.pairwise).take(graph.edge_types, axis=2)
        return pass_messages(unary, graph.edges, potentials)

    def tag(
        self, texts: list[str], known: Sequence[Sequence[Span]]
    ) -> list[list[Span]]:
        """Predict the entity spans of each text, excluding tokens covered by ``known`` spans."""
        graph = Graph(texts)
        beliefs, _ = self._beliefs(graph, self._columns(graph))
        is_known = (
            graph.labels(known, list({span.kind for spans in known for span in spans}))
            > 0
        )
        labels = np.where(
            is_known | (beliefs.max(axis=0) < _MIN_BELIEF), 0, beliefs.argmax(axis=0)
        )
        continues_span = graph.joins_next & (labels[1:] == labels[:-1])
        first_tokens = np.flatnonzero((labels > 0) & np.append(True, ~continues_span))
        last_tokens = np.flatnonzero((labels > 0) & np.append(~continues_span, True))
        predictions: list[list[Span]] = [[] for _ in texts]
        for first, last in zip(first_tokens, last_tokens):
            kind = self.kinds[labels[first] - 1]
            span = Span(kind, int(graph.starts[first]), int(graph.ends[last]))
            predictions[graph.rows[first]].append(span)
        return predictions
