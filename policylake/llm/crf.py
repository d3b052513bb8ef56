"""A linear-chain conditional random field (CRF) for begin/inside/outside (BIO) tagging."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from policylake.llm.tasks import concat_ranges

OUTSIDE, BEGIN, INSIDE = range(3)

_FORBIDDEN_SCORE = -1e4
# Scores are relative to staying OUTSIDE. Spans start with BEGIN, so OUTSIDE -> INSIDE is forbidden.
_TRANSITION_CONSTRAINTS = np.array([[0, 0, _FORBIDDEN_SCORE], [0, 0, 0], [0, 0, 0]])


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with parameters ``weights[tag, feature]`` and ``transitions[tag, next tag]``.

    Input tokens are a ``features`` matrix of feature ids (one row per template, one column per
    token) with ``offsets`` marking sequence boundaries. Each sequence's initial state is OUTSIDE.
    """

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: np.ndarray) -> np.ndarray:
        """Return emission scores with one row per tag and one column per token."""
        scores = np.zeros((3, features.shape[1]), self.weights.dtype)
        for feature_ids in features:
            feature_ids = feature_ids.astype(np.intp)
            for tag in (BEGIN, INSIDE):
                scores[tag] += self.weights[tag][feature_ids]
        return scores

    def tags(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Predict each token's tag using Viterbi decoding."""
        emissions = self.emissions(features)
        # Skip decoding sequences where no token can score above zero: all-OUTSIDE is optimal.
        can_beat_outside = (emissions.T + self.transitions.max(axis=0) > 0).T.any(
            axis=0
        )
        active_sequences = np.unique(
            np.searchsorted(offsets, np.flatnonzero(can_beat_outside), "right") - 1
        )
        timesteps = _token_indices_by_timestep(
            offsets[active_sequences], np.diff(offsets)[active_sequences]
        )

        best_scores = np.tile(
            [0, _FORBIDDEN_SCORE, _FORBIDDEN_SCORE], (len(active_sequences), 1)
        )
        backpointers = []
        for tokens in timesteps:
            path_scores = best_scores[: len(tokens), :, None] + self.transitions
            backpointers.append(path_scores.argmax(axis=1))
            best_scores[: len(tokens)] = path_scores.max(axis=1) + emissions.T[tokens]
        tags = np.zeros(features.shape[1], np.int8)
        current_tags = best_scores.argmax(axis=1)
        for tokens, previous_tags in zip(reversed(timesteps), reversed(backpointers)):
            tags[tokens] = current_tags[: len(tokens)]
            current_tags[: len(tokens)] = previous_tags[
                np.arange(len(tokens)), tags[tokens]
            ]
        return tags

    def expectations(
        self, features: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute per-token tag marginals and expected transition counts using forward-backward."""
        emissions = self.emissions(features).T
        potentials = np.exp(emissions - emissions.max(axis=1, keepdims=True)) + 1e-100
        exp_transitions = np.exp(self.transitions)
        timesteps = _token_indices_by_timestep(offsets[:-1], np.diff(offsets))
        forward = np.empty_like(potentials)
        backward = np.empty_like(potentials)

        messages = np.tile([1.0, 0, 0], (len(offsets) - 1, 1))
        for tokens in timesteps:
            forward[tokens] = messages = messages[: len(tokens)]
            messages = _normalise_rows(messages @ exp_transitions * potentials[tokens])
        messages = np.ones((len(offsets) - 1, 3))
        for tokens in reversed(timesteps):
            backward[tokens] = _normalise_rows(
                messages[: len(tokens)] * potentials[tokens]
            )
            messages[: len(tokens)] = backward[tokens] @ exp_transitions.T

        joint = forward @ exp_transitions * backward
        totals = joint.sum(axis=1, keepdims=True)
        return joint / totals, (forward / totals).T @ backward * exp_transitions


def fit_tagger(
    features: np.ndarray,
    offsets: np.ndarray,
    tags: np.ndarray,
    feature_count: int,
    boundary_features: Sequence[int] = (),
    epochs: int = 80,
    l2_penalty: float = 0.3,
) -> LinearChainCRF:
    """Fit a CRF by maximising the L2-regularised log-likelihood of ``tags`` with Adam-style updates.

    A token with any of the ``boundary_features`` may begin a span but cannot be tagged INSIDE.
    """
    emission_constraints = np.zeros((3, feature_count), np.float32)
    emission_constraints[INSIDE, list(boundary_features)] = _FORBIDDEN_SCORE
    one_hot_tags = np.eye(3)[tags]
    previous_tags = np.roll(one_hot_tags, 1, axis=0)
    previous_tags[offsets[:-1]] = 1, 0, 0
    observed_transitions = previous_tags.T @ one_hot_tags

    def build_model(parameters: np.ndarray) -> LinearChainCRF:
        return LinearChainCRF(
            parameters[:, 3:] + emission_constraints,
            parameters[:, :3].T + _TRANSITION_CONSTRAINTS,
        )

    parameters, first_moment, second_moment = np.zeros((3, 3, 3 + feature_count))
    for epoch in range(1, epochs + 1):
        marginals, expected_transitions = build_model(parameters).expectations(
            features, offsets
        )
        gradient = l2_penalty * parameters
        for tag in (BEGIN, INSIDE):
            errors = marginals[:, tag] - one_hot_tags[:, tag]
            gradient[tag, :3] += (expected_transitions - observed_transitions)[:, tag]
            gradient[tag, 3:] += sum(
                np.bincount(row, errors, feature_count) for row in features
            )
        first_moment += 0.2 * (gradient - first_moment)
        second_moment += 0.2 * (gradient**2 - second_moment)
        parameters -= (
            0.4
            * (1 - epoch / (epochs + 1))
            * first_moment
            / (np.sqrt(second_moment) + 1e-3)
        )
    return build_model(parameters.astype(np.float32))


def _token_indices_by_timestep(
    starts: np.ndarray, lengths: np.ndarray
) -> list[np.ndarray]:
    """Group token indices by position within their sequence, longest sequence first."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = starts[order], lengths[order]
    positions = concat_ranges(np.zeros_like(starts), lengths)
    tokens = concat_ranges(starts, lengths)[np.argsort(positions, kind="stable")]
    return np.split(tokens, np.cumsum(np.bincount(positions)))[:-1]


def _normalise_rows(rows: np.ndarray) -> np.ndarray:
    return rows / (rows @ np.ones((3, 1)))
