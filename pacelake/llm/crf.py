"""A linear-chain conditional random field with binary labels (Lafferty, McCallum and Pereira, 2001).

The score of a label sequence is the sum of the feature weights of its positive tokens, plus ``coupling``
for each adjacent positive pair. With binary labels and negative boundary states, any transition matrix
reduces to that one parameter and a bias, which is the weight of a feature shared by all tokens.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_MAX_SCORE = 50.0


@dataclass(frozen=True)
class ChainCrf:
    """A binary linear-chain CRF.

    ``features`` has one row of weight indices per token. ``has_previous`` is true for tokens that belong
    to the same sequence as the preceding token.
    """

    weights: np.ndarray
    coupling: float

    def marginals(self, features: np.ndarray, has_previous: np.ndarray) -> np.ndarray:
        """Return each token's marginal probability of a positive label."""
        return forward_backward(
            self.weights[features].sum(axis=1, dtype=float), has_previous, self.coupling
        )[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        has_previous: np.ndarray,
        labels: np.ndarray,
        sample_weight: np.ndarray,
        n_features: int,
        l2_penalty: float = 0.3,
    ) -> "ChainCrf":
        """Fit by L2-regularised maximum likelihood. ``sample_weight`` must be constant within a sequence."""
        feature_ids, columns = np.unique(features, return_inverse=True)
        columns = np.ascontiguousarray(columns.reshape(features.shape).T)
        pair_labels = labels & np.roll(labels, 1) & has_previous

        def sum_by_feature(values: np.ndarray) -> np.ndarray:
            return sum(
                np.bincount(column, values, len(feature_ids)) for column in columns
            )

        # Precondition the weights by their curvature; otherwise frequent features would force a tiny step size.
        scale = (
            l2_penalty
            + 0.05
            * np.append(
                sum_by_feature(sample_weight * labels), sample_weight @ pair_labels
            )
        ) ** -0.5

        def compute_loss(scaled_theta: np.ndarray) -> tuple[float, np.ndarray]:
            theta = scaled_theta * scale
            scores = theta[columns].sum(axis=0)
            probs, pair_probs, log_partition = forward_backward(
                scores, has_previous, theta[-1]
            )
            nll = sample_weight @ (
                log_partition - labels * scores - pair_labels * theta[-1]
            )
            gradient = np.append(
                sum_by_feature(sample_weight * (probs - labels)),
                sample_weight @ (pair_probs - pair_labels),
            )
            return (
                nll + l2_penalty * theta @ theta / 2,
                (gradient + l2_penalty * theta) * scale,
            )

        theta = minimise(compute_loss, np.zeros(len(feature_ids) + 1)) * scale
        weights = np.zeros(n_features, np.float32)
        weights[feature_ids] = theta[:-1]
        return cls(weights, float(theta[-1]))


def forward_backward(
    scores: np.ndarray, has_previous: np.ndarray, coupling: float
) -> tuple[np.ndarray, ...]:
    """Return, per token, P(positive), P(both it and its predecessor are positive) and its contribution to log Z."""
    odds = np.exp(np.minimum(scores, _MAX_SCORE))
    pair_factor = math.exp(min(max(coupling, -_MAX_SCORE), _MAX_SCORE))
    forward_messages = _compute_forward_messages(odds, has_previous, pair_factor)
    backward_messages = _compute_forward_messages(
        odds[::-1], np.roll(has_previous, -1)[::-1], pair_factor
    )[::-1]
    forward_odds = odds * forward_messages
    probs = forward_odds * backward_messages / (1 + forward_odds * backward_messages)
    prev_odds = np.roll(forward_odds, 1) * has_previous * pair_factor
    return (
        probs,
        probs * prev_odds / (1 + prev_odds),
        np.log1p(forward_odds) + np.maximum(scores - _MAX_SCORE, 0),
    )


def _compute_forward_messages(
    odds: np.ndarray, has_previous: np.ndarray, pair_factor: float
) -> np.ndarray:
    """Return the factor by which the preceding tokens in its sequence scale each token's odds.

    The recurrence is a product of 2 x 2 matrices. It is vectorised across about sqrt(n) blocks, so n
    tokens take O(sqrt(n)) Python iterations, regardless of how they are split into sequences.
    """
    n_tokens = len(odds)
    block_size = math.isqrt(len(odds)) + 1
    prev_odds = np.zeros(block_size * block_size)
    prev_odds[1:n_tokens] = odds[:-1] * has_previous[1:]
    odds_by_step = np.ascontiguousarray(prev_odds.reshape(block_size, block_size).T)

    negative, positive = np.eye(2)[:, :, None] * np.ones(block_size)
    for step_odds in odds_by_step:
        negative, positive = (
            negative + step_odds * positive,
            negative + pair_factor * step_odds * positive,
        )
        total = negative.sum(axis=0)
        negative = negative / total
        positive = positive / total

    boundary_messages = [1.0]
    for a, b, c, d in zip(*negative.tolist(), *positive.tolist()):
        boundary_messages.append(
            (c + d * boundary_messages[-1]) / (a + b * boundary_messages[-1])
        )

    messages = np.empty_like(odds_by_step)
    message = np.array(boundary_messages[:-1])
    for i, step_odds in enumerate(odds_by_step):
        messages[i] = message = (1 + pair_factor * step_odds * message) / (
            1 + step_odds * message
        )
    return messages.T.ravel()[:n_tokens]


def minimise(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x0: np.ndarray,
    steps: int = 60,
    tolerance: float = 1e-4,
) -> np.ndarray:
    """Run L-BFGS with backtracking line search. ``loss_fn`` must be smooth and return its value and gradient."""
    x, (loss, gradient), history = x0, loss_fn(x0), deque(maxlen=8)
    for _ in range(steps):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        if history:
            delta_x, delta_grad = history[-1]
            direction = direction * (delta_x @ delta_grad) / (delta_grad @ delta_grad)
        else:
            direction = direction / max(1.0, np.linalg.norm(gradient))
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )

        while (trial := loss_fn(x + direction))[0] > loss + 1e-4 * gradient @ direction:
            direction = direction / 2
        x, improvement = x + direction, loss - trial[0]
        if improvement <= tolerance * abs(loss):
            break
        # Skip updates that violate the curvature condition, as they would lead to ascent directions.
        if direction @ (trial[1] - gradient) > 0:
            history.append((direction, trial[1] - gradient))
        loss, gradient = trial
    return x
