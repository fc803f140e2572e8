"""A linear-chain conditional random field (CRF) for binary sequence labelling with named features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from eventlens.llm import arrays
from eventlens.llm.fitting import minimize, sigmoid

SEQUENCES_SCHEMA = (
    "features ARRAY<ARRAY<STRING>>, edges ARRAY<INT>, labels ARRAY<BOOLEAN>"
)


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF that scores a labelling as the feature ``weights`` of its positive items plus its ``transitions``.

    In ``transitions[edge][previous][label]``, ``edge`` is the type of edge between an item and its predecessor.
    """

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[Sequence[float]]]

    def decode(
        self, features: Sequence[Sequence[str]], edges: Sequence[int]
    ) -> list[bool]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to false."""
        false_score = 0.0
        true_score = 0.0
        backpointers = []
        for names, edge in zip(features, edges):
            (trans_00, trans_01), (trans_10, trans_11) = (
                self.transitions[edge] if backpointers else ((0, 0), (0, 0))
            )
            to_false = (false_score + trans_00, true_score + trans_10)
            to_true = (false_score + trans_01, true_score + trans_11)
            backpointers.append((to_false[1] > to_false[0], to_true[1] > to_true[0]))
            false_score = max(to_false)
            true_score = max(to_true) + sum(
                [self.weights.get(name, 0.0) for name in names]
            )
        label, labels = true_score > false_score, []
        for best_previous in reversed(backpointers):
            labels.append(label)
            label = best_previous[label]
        return labels[::-1]

    def fit(
        self, sequences: pa.Table, stiffness: float = 1.0, steps: int = 80
    ) -> "ChainCrf":
        """Return the MAP estimate from labelled ``SEQUENCES_SCHEMA`` rows, with a Gaussian prior centred on this model.

        ``stiffness`` is the prior's precision (L2 strength). Features absent from the sequences keep their weights.
        """
        items = pc.list_flatten(sequences["features"]).combine_chunks()
        if not len(items):
            return self
        encoded = items.flatten().dictionary_encode()
        names = encoded.dictionary.to_pylist()
        feature_ids = encoded.indices.to_numpy()
        item_ids = arrays.group_indices(pc.list_value_length(items).to_numpy())
        labels = pc.list_flatten(sequences["labels"]).to_numpy().astype(int)
        edges = pc.list_flatten(sequences["edges"]).to_numpy()
        batch = _SequenceBatch(pc.list_value_length(sequences["labels"]).to_numpy())
        edge_indices = batch.with_previous
        shape = np.shape(self.transitions)
        observed_counts = np.zeros(shape)
        np.add.at(
            observed_counts,
            (edges[edge_indices], labels[edge_indices - 1], labels[edge_indices]),
            1,
        )
        edge_one_hot = np.eye(shape[0])[edges[edge_indices]]
        prior = np.concatenate(
            [
                [self.weights.get(name, 0.0) for name in names],
                np.ravel(self.transitions),
            ]
        )

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            emissions = np.bincount(item_ids, params[feature_ids], len(labels)).astype(
                float
            )
            item_probs, pair_probs = batch.marginals(
                emissions, params[len(names) :].reshape(shape)[edges]
            )
            feature_grad = np.bincount(
                feature_ids, (item_probs - labels)[item_ids], len(names)
            )
            transition_grad = (
                np.tensordot(edge_one_hot, pair_probs, (0, 0)) - observed_counts
            )
            return np.concatenate(
                [feature_grad, transition_grad.ravel()]
            ) + stiffness * (params - prior)

        params = minimize(compute_gradient, prior, steps, rate=0.2)
        learned_weights = dict(zip(names, params.tolist()))
        return ChainCrf(
            {**self.weights, **learned_weights},
            params[len(names) :].reshape(shape).tolist(),
        )


class _SequenceBatch:
    """Indices into concatenated sequences, used to vectorise the forward-backward algorithm across the batch."""

    def __init__(self, lengths: np.ndarray):
        starts = arrays.counts_to_offsets(lengths)[:-1]
        self.columns = [
            starts[lengths > position] + position
            for position in range(1, lengths.max())
        ]
        self.with_previous = np.concatenate([np.zeros(0, int), *self.columns])

    def marginals(
        self, emissions: np.ndarray, transitions: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's probability of being true, and the pairwise marginals for the items in ``with_previous``.

        With binary labels, each forward or backward message is a scalar: the log-odds of true.
        """
        forward = emissions.copy()
        backward = emissions.copy()
        for indices in self.columns:
            messages = np.logaddexp(
                transitions[indices, 0],
                forward[indices - 1, None] + transitions[indices, 1],
            )
            forward[indices] += messages[:, 1] - messages[:, 0]
        for indices in reversed(self.columns):
            messages = np.logaddexp(
                transitions[indices, :, 0],
                backward[indices, None] + transitions[indices, :, 1],
            )
            backward[indices - 1] += messages[:, 1] - messages[:, 0]
        scores = transitions[self.with_previous]
        scores[:, 1, :] += forward[self.with_previous - 1, None]
        scores[:, :, 1] += backward[self.with_previous, None]
        exp_scores = np.exp(scores - scores.max(axis=(1, 2), keepdims=True))
        return sigmoid(forward + backward - emissions), exp_scores / exp_scores.sum(
            axis=(1, 2), keepdims=True
        )
