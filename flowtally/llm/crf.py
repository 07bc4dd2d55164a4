"""A linear-chain conditional random field (Lafferty et al., 2001) for BIO span tagging.

A batch of texts is a flat array of tokens plus the offset of each text. Each token has one
feature id per feature template. Every text has an implicit OUTSIDE state at its start and end.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

from flowtally.llm.batches import run_starts

OUTSIDE, BEGIN, INSIDE = TAGS = range(3)

# Added to the transition scores to penalize the invalid OUTSIDE -> INSIDE transition.
_TRANSITION_CONSTRAINTS = np.zeros((len(TAGS), len(TAGS)))
_TRANSITION_CONSTRAINTS[OUTSIDE, INSIDE] = -30.0


@dataclass(frozen=True)
class Crf:
    """A CRF with `weights` indexed by (tag, feature) and `transitions` by (tag, next tag)."""

    weights: np.ndarray
    transitions: np.ndarray

    def emissions(self, features: Iterable[np.ndarray]) -> np.ndarray:
        """Return emission scores by (token, tag), given one array of feature ids per template."""
        weights_by_feature = np.ascontiguousarray(self.weights.T)
        return sum(
            weights_by_feature.take(feature_ids, axis=0) for feature_ids in features
        )

    def tag(self, features: Iterable[np.ndarray], offsets: np.ndarray) -> np.ndarray:
        """Predict the most probable tag sequence for each text.

        If a token's OUTSIDE emission score leads by more than any possible transition gain, it is
        OUTSIDE on the best path. Viterbi runs only on the segments between such tokens.
        """
        scores = self.emissions(features)
        trans = self.transitions
        is_candidate = np.zeros(len(scores), bool)
        for tag in (BEGIN, INSIDE):
            gain = (trans[:, tag] - trans[:, OUTSIDE]).max() + (
                trans[tag] - trans[OUTSIDE]
            ).max()
            is_candidate |= scores[:, tag] + gain >= scores[:, OUTSIDE]
        positions = np.flatnonzero(is_candidate)
        is_start = run_starts(positions - np.arange(len(positions))) | np.isin(
            positions, offsets
        )
        segment_offsets = np.append(np.flatnonzero(is_start), len(positions))
        tags = np.full(len(scores), OUTSIDE, np.int8)
        tags[positions] = viterbi(scores[positions], segment_offsets, trans)
        return tags


def viterbi(
    scores: np.ndarray, offsets: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the highest-scoring tag path of each sequence, vectorized across sequences."""
    timesteps = _timestep_indices(offsets)
    best = scores + transitions[OUTSIDE]
    backpointers = np.zeros(scores.shape, np.int8)
    for idx in timesteps[1:]:
        paths = best[idx - 1, :, None] + transitions
        best[idx], backpointers[idx] = scores[idx] + paths.max(axis=1), paths.argmax(
            axis=1
        )
    tags = (best + transitions[:, OUTSIDE]).argmax(axis=1)
    for idx in reversed(timesteps[1:]):
        tags[idx - 1] = backpointers[idx, tags[idx]]
    return tags


def fit_crf(
    features: list[np.ndarray],
    offsets: np.ndarray,
    tags: np.ndarray,
    n_features: int,
    n_iterations: int = 60,
    l2_penalty: float = 0.05,
) -> Crf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of `tags` with Adam."""
    n_weights = len(TAGS) * n_features
    parameters, moment1, moment2 = np.zeros(
        (3, n_weights + _TRANSITION_CONSTRAINTS.size)
    )

    def build_model() -> Crf:
        weights, transitions = np.split(parameters, [n_weights])
        return Crf(
            weights.reshape(len(TAGS), -1),
            transitions.reshape(_TRANSITION_CONSTRAINTS.shape)
            + _TRANSITION_CONSTRAINTS,
        )

    for step in range(1, n_iterations + 1):
        likelihood_grads = log_likelihood_gradients(
            build_model(), features, offsets, tags
        )
        grad = np.concatenate(likelihood_grads, axis=None) - 2 * l2_penalty * parameters
        moment1 += 0.2 * (grad - moment1)
        moment2 += 0.1 * (grad**2 - moment2)
        direction = (
            moment1 / (1 - 0.8**step) / (np.sqrt(moment2 / (1 - 0.9**step)) + 0.1)
        )
        parameters += 0.4 * (1 - step / (n_iterations + 1)) * direction
    return Crf(build_model().weights.astype(np.float32), build_model().transitions)


def log_likelihood_gradients(
    crf: Crf, features: list[np.ndarray], offsets: np.ndarray, tags: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and transition gradients: observed counts minus expected counts."""
    timesteps = _timestep_indices(offsets)
    scores = crf.emissions(features)
    trans = np.exp(crf.transitions)
    potentials = np.exp(scores - scores.max(axis=1, keepdims=True))
    forward = potentials * trans[OUTSIDE]
    backward = np.tile(trans[:, OUTSIDE], (len(potentials), 1))
    for idx in timesteps[1:]:
        forward[idx] = _normalize_rows(forward[idx - 1] @ trans * potentials[idx])
    for idx in reversed(timesteps[1:]):
        backward[idx - 1] = _normalize_rows((backward[idx] * potentials[idx]) @ trans.T)

    observed = np.eye(len(TAGS))[tags]
    residuals = observed - _normalize_rows(forward * backward)
    ids = np.concatenate(features)
    n_features = crf.weights.shape[1]
    weight_grad = [
        np.bincount(ids, np.tile(col, len(features)), n_features) for col in residuals.T
    ]

    non_initial = np.setdiff1d(np.arange(len(tags)), timesteps[0], assume_unique=True)
    before = forward[non_initial - 1]
    after = backward[non_initial] * potentials[non_initial]
    after /= (before @ trans * after).sum(axis=1, keepdims=True)
    trans_grad = (
        observed[non_initial - 1].T @ observed[non_initial] - before.T @ after * trans
    )
    trans_grad[OUTSIDE] += residuals[timesteps[0]].sum(axis=0)
    trans_grad[:, OUTSIDE] += residuals[np.unique(offsets[offsets > 0]) - 1].sum(axis=0)
    return np.array(weight_grad), trans_grad


def _timestep_indices(offsets: np.ndarray) -> list[np.ndarray]:
    """Group token indices by timestep: every sequence's first token, then its second, and so on."""
    timesteps = []
    idx = offsets[:-1]
    ends = offsets[1:]
    while (in_bounds := idx < ends).any():
        timesteps.append(idx[in_bounds])
        idx, ends = idx[in_bounds] + 1, ends[in_bounds]
    return timesteps


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
