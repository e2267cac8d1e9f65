"""Binary linear-chain conditional random field (CRF) over hashed token features.

Sequences are concatenated into a single array. With two tags, a forward or backward message is a
single odds ratio, and each step of the recursion is a Mobius transformation. These transformations
compose, so all messages are computed with a parallel scan instead of a loop over the tokens.
"""

from typing import NamedTuple

import numpy as np

FEATURE_BITS = 21
# Clip scores to this magnitude to keep the odds from overflowing.
_MAX_SCORE = 30


class LinearChainCrf(NamedTuple):
    """CRF parameters: hashed feature weights and a bias for tag 1, plus tag transition weights."""

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def marginals(self, features: np.ndarray, is_start: np.ndarray) -> np.ndarray:
        """Return the marginal probability of tag 1 for each token.

        ``features`` has shape (templates, tokens). ``is_start`` marks the first token of each
        sequence.
        """
        emissions, forward, backward = self._messages(features, is_start)
        return _odds_to_probability(emissions * forward * backward)

    def _messages(
        self, features: np.ndarray, is_start: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the emission, forward and backward odds of tag 1 for each token."""
        scores = self.weights[features].sum(axis=0, dtype=np.float64) + self.bias
        emissions = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
        exp_transitions = np.exp(self.transitions)
        backward = _forward_messages(
            emissions[::-1], np.roll(is_start, -1)[::-1], exp_transitions.T
        )[::-1]
        return (
            emissions,
            _forward_messages(emissions, is_start, exp_transitions),
            backward,
        )

    def _gradient(
        self, features: np.ndarray, is_start: np.ndarray, tags: np.ndarray
    ) -> np.ndarray:
        """Return expected minus observed counts for the features, tag 1 and the transitions."""
        emissions, forward, backward = self._messages(features, is_start)
        errors = _odds_to_probability(emissions * forward * backward) - tags
        non_start_idx = np.flatnonzero(~is_start)
        left, right = (
            np.stack([np.ones(len(non_start_idx)), odds])
            for odds in (
                (emissions * forward)[non_start_idx - 1],
                (emissions * backward)[non_start_idx],
            )
        )
        joint = left[:, None] * np.exp(self.transitions)[:, :, None] * right[None]
        expected = (joint / joint.sum(axis=(0, 1))).sum(axis=2).ravel()
        observed = np.bincount(
            2 * tags[non_start_idx - 1] + tags[non_start_idx], minlength=4
        )
        feature_gradient = sum(
            np.bincount(row, errors, len(self.weights)) for row in features
        )
        return np.concatenate([feature_gradient, [errors.sum()], expected - observed])


def fit_crf(
    features: np.ndarray,
    is_start: np.ndarray,
    tags: np.ndarray,
    l2_penalty: float = 0.1,
    n_iter: int = 60,
) -> LinearChainCrf:
    """Fit a CRF by maximizing the L2-regularized log-likelihood of the tags with iRprop-.

    If the training data has no examples of tag 1, the model never predicts it.
    """
    weights = np.zeros(2**FEATURE_BITS, np.float32)
    if not tags.any():
        return LinearChainCrf(weights, -_MAX_SCORE, np.zeros((2, 2)))
    feature_ids, dense_ids = np.unique(features, return_inverse=True)
    params, last_signs, step_sizes = (
        np.full(len(feature_ids) + 5, initial) for initial in (0.0, 0.0, 0.05)
    )
    params[-5] = np.log(tags.mean())
    for _ in range(n_iter):
        model = LinearChainCrf(params[:-5], params[-5], params[-4:].reshape(2, 2))
        gradient = (
            model._gradient(dense_ids.reshape(features.shape), is_start, tags)
            + l2_penalty * params
        )
        agreement = np.sign(gradient) * last_signs
        step_sizes = np.minimum(
            step_sizes * np.select([agreement > 0, agreement < 0], [1.2, 0.5], 1), 1
        )
        last_signs = np.where(agreement < 0, 0, np.sign(gradient))
        params -= step_sizes * last_signs
    weights[feature_ids] = params[:-5]
    return LinearChainCrf(weights, params[-5], params[-4:].reshape(2, 2))


def _odds_to_probability(odds: np.ndarray) -> np.ndarray:
    return odds / (1 + odds)


def _forward_messages(
    emissions: np.ndarray, is_start: np.ndarray, exp_transitions: np.ndarray
) -> np.ndarray:
    """Return each token's forward message as odds. The first token of a sequence gets 1."""
    prev_odds = np.roll(emissions, 1)
    coeffs = np.stack(
        np.broadcast_arrays(
            prev_odds * exp_transitions[1, 1],
            exp_transitions[0, 1],
            prev_odds,
            exp_transitions[0, 0],
        )
    )
    coeffs[2] *= exp_transitions[1, 0]
    coeffs[:, is_start] = [[0], [1], [0], [1]]
    return _scan(coeffs)


def _scan(coeffs: np.ndarray) -> np.ndarray:
    """Run a prefix scan from 1, applying each column (a, b, c, d) as x -> (ax + b) / (cx + d)."""
    count = coeffs.shape[1]
    values = np.ones(count + 1)
    if count > 1:
        (a, b, c, d), (e, f, g, h) = coeffs[:, 1::2], coeffs[:, : count - 1 : 2]
        composed = np.stack(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        values[2::2] = _scan(composed / composed[3])
    (a, b, c, d), prev_values = coeffs[:, ::2], values[:count:2]
    values[1::2] = (a * prev_values + b) / (c * prev_values + d)
    return values[1:]
