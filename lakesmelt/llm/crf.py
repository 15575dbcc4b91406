"""A linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001), vectorised over batches of chains.

Batched arrays have shape (step, label, chain), so advancing all chains by one step is a single matrix product.
"""

from dataclasses import dataclass

import numpy as np

from lakesmelt.llm.ragged import owners


@dataclass
class ChainModel:
    """CRF parameters: emission ``weights`` per label and feature, and label-to-label transition scores."""

    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def blank(cls, n_labels: int, n_features: int) -> "ChainModel":
        """Create a model with all parameters initialised to zero."""
        return cls(
            np.zeros((n_labels, n_features), np.float32),
            np.zeros((n_labels, n_labels), np.float32),
        )

    def potentials(self, features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Return exponentiated emission scores of shape (label, item), scaled so that each item's maximum is 1."""
        scores = np.stack(
            [
                np.add.reduceat(weights[features], bounds[:-1])
                for weights in self.weights
            ]
        )
        return np.exp(np.maximum(scores - scores.max(axis=0), -30))

    def forward_backward(
        self, potentials: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the label marginals at each step and the expected transition counts.

        ``mask`` has shape (step, chain) and is true for items and false for padding. Chains are right-padded.
        """
        exp_transitions = np.exp(self.transitions - self.transitions.max())
        marginals = potentials.copy()
        for step, forward in enumerate(marginals):
            if step:
                forward *= exp_transitions.T @ marginals[step - 1]
            forward /= forward.sum(axis=0)
        # Backward pass: smooth each step using the ratio of the next step's posterior to its forward prediction.
        expected_counts = np.zeros_like(exp_transitions)
        for step in reversed(range(len(marginals) - 1)):
            posterior_ratio = (
                marginals[step + 1]
                / (exp_transitions.T @ marginals[step])
                * mask[step + 1]
            )
            expected_counts += marginals[step] @ posterior_ratio.T
            marginals[step] *= exp_transitions @ posterior_ratio + ~mask[step + 1]
        marginals *= mask[:, None, :]
        return marginals, expected_counts * exp_transitions

    def messages(
        self, potentials: np.ndarray, items: np.ndarray, has_next: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the incoming forward and backward messages for chains that are split into segments.

        ``items`` has shape (step, segment) and holds column indices into ``potentials``, or -1 for padding.
        ``has_next`` marks the segments whose chain continues in the next segment. With these messages applied at its
        boundaries, each segment has the same marginals as it would in the full chain.
        """
        exp_transitions = np.exp(self.transitions - self.transitions.max())
        forward = _propagate_messages(exp_transitions.T, potentials, items, has_next)
        backward = _propagate_messages(
            exp_transitions, potentials, items[::-1, ::-1], np.roll(has_next, 1)[::-1]
        )
        return [forward, backward[:, ::-1]]


def _propagate_messages(
    exp_transitions: np.ndarray,
    potentials: np.ndarray,
    items: np.ndarray,
    has_next: np.ndarray,
) -> np.ndarray:
    """Propagate messages across all segments in parallel until convergence.

    A segment is recomputed only if its incoming message changed. Influence decays quickly along a chain, so few are.
    """
    incoming = np.ones((len(exp_transitions), len(has_next)))
    senders = np.flatnonzero(has_next)
    while len(senders):
        message = incoming[:, senders]
        for step_items in items[:, senders]:
            propagated = exp_transitions @ (
                message * potentials.take(step_items, axis=1)
            )
            message = np.where(
                step_items >= 0, propagated / propagated.sum(axis=0), message
            )
        has_changed = ~np.isclose(
            message, incoming[:, senders + 1], rtol=1e-12, atol=0
        ).all(axis=0)
        incoming[:, senders + 1] = message
        senders = senders[has_changed & has_next[senders + 1]] + 1
    return incoming


class Trainer:
    """Maximises a model's conditional log-likelihood using AdaGrad with weight decay."""

    def __init__(
        self,
        model: ChainModel,
        rate: float = 0.1,
        transition_rate: float = 1.0,
        decay: float = 0.1,
    ) -> None:
        self._model = model
        self._rates = (rate, transition_rate)
        self._decay = decay
        self._squares = np.ones_like(model.weights), np.ones_like(model.transitions)

    def step(
        self, features: np.ndarray, bounds: np.ndarray, labels: np.ndarray
    ) -> None:
        """Run one update on unpadded chains. ``labels`` has shape (step, chain); items must be in the same order."""
        model = self._model
        potentials = (
            model.potentials(features, bounds)
            .reshape(-1, *labels.shape)
            .transpose(1, 0, 2)
        )
        marginals, expected_counts = model.forward_backward(
            potentials, np.ones(labels.shape, bool)
        )

        active_features, inverse = np.unique(features, return_inverse=True)
        item_idx = owners(bounds)
        residuals = [
            ((labels == label) - marginals[:, label]).ravel()
            for label in range(len(model.weights))
        ]
        gradient = np.stack(
            [np.bincount(inverse, residual[item_idx]) for residual in residuals]
        )
        self._ascend(
            0,
            model.weights,
            active_features,
            gradient - self._decay * model.weights[:, active_features],
        )

        observed_counts = np.zeros_like(expected_counts)
        np.add.at(observed_counts, (labels[:-1], labels[1:]), 1)
        self._ascend(
            1, model.transitions, slice(None), observed_counts - expected_counts
        )

    def _ascend(
        self,
        param_idx: int,
        params: np.ndarray,
        columns: np.ndarray | slice,
        gradient: np.ndarray,
    ) -> None:
        self._squares[param_idx][:, columns] += gradient**2
        params[:, columns] += (
            self._rates[param_idx]
            * gradient
            / np.sqrt(self._squares[param_idx][:, columns])
        )
