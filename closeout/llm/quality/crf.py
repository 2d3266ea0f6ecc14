"""A linear-chain conditional random field (CRF) with two labels, bad and good, vectorized over many chains.

A label sequence's score is the sum of the ``unary`` potentials of lines labelled good and the ``pairwise``
potentials of lines with the same label as the previous line. The unary potential is a piecewise linear function
of the features of the line and its two neighbours. The pairwise potential depends on how much the two lines'
features differ, and is zero at the start of a chain.
"""

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from closeout.llm.batches import positions_in_runs

# Quantiles of each feature used as the knots of its piecewise linear effect.
KNOTS = (0.0, 0.1, 0.5, 0.9)
# The mean number of lines in a run when training chains are spliced from different documents.
SPLICE_LINES = 4
MAX_STEPS = 60
# Clip potentials so their products don't overflow a double. Probabilities saturate well before this bound.
_MAX_POTENTIAL = 60.0


class Marginals(NamedTuple):
    """Per-line probabilities of being good and of matching the previous label, plus the log partition function."""

    good: np.ndarray
    unchanged: np.ndarray
    log_partition: float


def forward_backward(
    unary: np.ndarray, pairwise: np.ndarray, offsets: np.ndarray
) -> Marginals:
    """Compute exact marginals for the chains delimited by ``offsets``."""
    sizes = np.diff(offsets)
    forward = _compute_messages(unary, pairwise, sizes)
    backward = _compute_messages(unary[::-1], np.roll(pairwise, -1)[::-1], sizes[::-1])[
        ::-1
    ]
    prev_forward = np.roll(forward, 1)

    def transition_scores(log_odds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return pairwise + np.logaddexp(0, prev_forward + log_odds), np.logaddexp(
            prev_forward, log_odds
        )

    log_partition = np.sum(
        np.logaddexp(*transition_scores(unary)) - np.logaddexp(0, prev_forward)
    )
    return Marginals(
        _sigmoid(forward + backward - unary),
        _sigmoid(np.subtract(*transition_scores(backward))),
        log_partition,
    )


@dataclass(frozen=True)
class LineModel:
    """The weights of a fitted CRF.

    ``hinges[knot, feature]`` holds the weights of the hinge feature at ``knots[knot, feature]`` for the line itself,
    the next line and the previous line. ``biases`` holds the bias terms for every line, a first line and
    a last line. ``contrasts`` holds the pairwise intercept and the weight of each feature's absolute difference
    between adjacent lines.
    """

    knots: np.ndarray
    hinges: np.ndarray
    biases: np.ndarray
    contrasts: np.ndarray

    def good(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given all lines in its chain."""
        chains = _Chains(offsets)
        effects = sum(
            basis @ weights
            for basis, weights in zip(
                _hinge_features(features, self.knots), self.hinges
            )
        )
        unary = chains.gather(effects) + chains.positions @ self.biases
        pairwise = chains.contrasts(features) @ self.contrasts
        return forward_backward(
            _clip_potentials(unary), _clip_potentials(pairwise), offsets
        ).good


def fit_line_model(
    features: np.ndarray, offsets: np.ndarray, labels: np.ndarray, penalty: float
) -> LineModel:
    """Maximize the conditional log-likelihood of the labels, minus the L2 term ``penalty * ||weights||^2 / 2``.

    If labels never change within a chain, the CRF learns never to switch labels. The training data is therefore
    augmented with the same lines, split into short runs and shuffled. If there are no lines, all weights are zero.
    """
    n_lines, n_features = features.shape
    if not n_lines:
        return LineModel(
            np.zeros((1, n_features)),
            np.zeros((1, n_features, 3)),
            np.zeros(3),
            np.zeros(n_features + 1),
        )
    knots = np.quantile(features, KNOTS, axis=0).astype(np.float32)
    order = np.concatenate((np.arange(n_lines), _shuffle_line_runs(offsets)))
    chains = _Chains(np.concatenate((offsets[:-1], offsets + n_lines)))
    features, labels = features[order], labels[order].astype(float)
    unchanged = labels == np.roll(labels, 1)

    # Standardize the columns so the optimizer converges in few iterations.
    basis = np.hstack(list(_hinge_features(features, knots)))
    means = basis.mean(axis=0)
    stds = np.maximum(basis.std(axis=0), 0.02)
    basis, contrasts = (basis - means) / stds, chains.contrasts(features)
    split_indices = np.cumsum([3 * len(means), 3])

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        hinges, biases, pairwise_weights = np.split(
            weights.astype(np.float32), split_indices
        )
        unary = _clip_potentials(
            chains.gather(basis @ hinges.reshape(-1, 3)) + chains.positions @ biases
        )
        pairwise = _clip_potentials(contrasts @ pairwise_weights)
        marginals = forward_backward(unary, pairwise, chains.offsets)
        unary_grad = np.float32(marginals.good - labels)
        pairwise_grad = np.float32(marginals.unchanged - unchanged)
        gradients = (
            (basis.T @ chains.scatter(unary_grad)).ravel(),
            unary_grad @ chains.positions,
            pairwise_grad @ contrasts,
        )
        neg_log_likelihood = (
            marginals.log_partition - unary @ labels - pairwise @ unchanged
        )
        return (
            neg_log_likelihood + penalty * weights @ weights / 2,
            np.concatenate(gradients) + penalty * weights,
        )

    hinges, biases, pairwise_weights = np.split(
        _minimize_lbfgs(
            loss_and_gradient, np.zeros(split_indices[-1] + n_features + 1)
        ),
        split_indices,
    )
    hinges = hinges.reshape(-1, 3) / stds[:, None]
    self_shift, prev_shift, next_shift = means @ hinges
    biases += [-self_shift - prev_shift - next_shift, prev_shift, next_shift]
    return LineModel(
        knots, hinges.reshape(len(knots), n_features, 3), biases, pairwise_weights
    )


class _Chains:
    """Line adjacency within a batch of chains."""

    def __init__(self, offsets: np.ndarray):
        self.offsets = offsets
        self._has_previous = positions_in_runs(np.diff(offsets)) > 0
        self._has_next = np.roll(self._has_previous, -1)
        intercept = np.ones_like(self._has_next)
        self.positions = np.stack(
            (intercept, ~self._has_previous, ~self._has_next), axis=1, dtype=np.float32
        )

    def gather(self, effects: np.ndarray) -> np.ndarray:
        """Sum each line's own effect and the effects of its neighbours on it."""
        on_self, on_next, on_previous = effects.T
        return (
            on_self
            + np.roll(on_next, 1) * self._has_previous
            + np.roll(on_previous, -1) * self._has_next
        )

    def scatter(self, values: np.ndarray) -> np.ndarray:
        """Apply the transpose of ``gather``."""
        next_values = np.roll(values, -1) * self._has_next
        prev_values = np.roll(values, 1) * self._has_previous
        return np.stack((values, next_values, prev_values), axis=1)

    def contrasts(self, features: np.ndarray) -> np.ndarray:
        """Return an intercept and the absolute feature differences from the previous line, or zeros for a first line."""
        differences = np.abs(features - np.roll(features, 1, axis=0))
        return (
            np.hstack((self.positions[:, :1], differences))
            * self._has_previous[:, None]
        )


def _compute_messages(
    unary: np.ndarray, pairwise: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Compute each line's log odds given its chain up to and including that line.

    These come from the prefix products of the 2x2 transfer matrices. A parallel prefix scan computes them in
    O(log n) steps, where n is the length of the longest chain.
    """
    exp_unary = np.exp(unary)
    exp_pairwise = np.exp(pairwise)
    products = np.array(
        [exp_pairwise, exp_unary, np.ones_like(exp_unary), exp_pairwise * exp_unary]
    )
    positions, stride = positions_in_runs(sizes), 1
    while len(indices := np.flatnonzero(positions >= stride)):
        (a, b, c, d), (e, f, g, h) = products.take(
            indices - stride, axis=1
        ), products.take(indices, axis=1)
        combined = np.array(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        products[:, indices] = combined / combined.sum(axis=0)
        stride *= 2
    return np.log(products[1] / products[0])


def _hinge_features(features: np.ndarray, knots: np.ndarray) -> Iterator[np.ndarray]:
    return (np.maximum(features - knot, 0) for knot in knots)


def _shuffle_line_runs(offsets: np.ndarray) -> np.ndarray:
    """Return a permutation of the line indices that puts short runs of consecutive lines in random order."""
    rng = np.random.default_rng(0)
    is_run_start = rng.random(offsets[-1]) < 1 / SPLICE_LINES
    is_run_start[offsets[:-1]] = True
    run_ids = np.cumsum(is_run_start) - 1
    return np.argsort(rng.permutation(run_ids[-1] + 1)[run_ids], kind="stable")


def _minimize_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a convex loss using L-BFGS with backtracking line search. ``loss_fn`` returns the loss and gradient."""
    (loss, gradient), history = loss_fn(x), deque(maxlen=20)
    for _ in range(MAX_STEPS):
        direction, alphas = -gradient, []
        for delta_x, delta_grad in reversed(history):
            alphas.append(delta_x @ direction / (delta_x @ delta_grad))
            direction = direction - alphas[-1] * delta_grad
        delta_x, delta_grad = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        direction = (
            direction * (delta_x @ delta_grad) / max(delta_grad @ delta_grad, 1e-30)
        )
        for (delta_x, delta_grad), alpha in zip(history, reversed(alphas)):
            direction = (
                direction
                + (alpha - delta_grad @ direction / (delta_x @ delta_grad)) * delta_x
            )
        for step_size in 0.5 ** np.arange(12):
            new_loss, new_gradient = loss_fn(x + step_size * direction)
            if new_loss < loss + 1e-4 * step_size * gradient @ direction:
                break
        else:
            return x
        if direction @ (new_gradient - gradient) > 0:
            history.append((step_size * direction, new_gradient - gradient))
        x = x + step_size * direction
        loss = new_loss
        gradient = new_gradient
    return x


def _clip_potentials(potentials: np.ndarray) -> np.ndarray:
    return np.clip(potentials.astype(float), -_MAX_POTENTIAL, _MAX_POTENTIAL)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
