"""Gaussian mixtures with full covariances, fitted by expectation-maximisation.

Clipping leaves many clients with identical feature values, which makes a component collapse unless
its variances have a floor; MLlib's implementation has none. All restarts train on the full dataset
and share each pass, which aggregates the components' moments.
"""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendrisk.config import SEED
from spendrisk.functions.sql_text import uniform
from spendrisk.operators.vectors import sum_over_batches, to_list_array, to_matrix

VARIANCE_FLOOR = 1e-3
# Converged once the mean log-likelihood per point improves by at most this much.
_MIN_IMPROVEMENT = 1e-3


class GaussianMixtureParams(NamedTuple):
    """The weight, mean and covariance matrix of each component."""

    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> Self:
        """Estimate the maximum-likelihood parameters from the moments (M-step).

        `moments[c]` is the sum of the outer products of (1, x) over all points x, each weighted by
        its membership probability for component c.
        """
        sizes = moments[:, 0, 0] + np.finfo(float).eps
        means = moments[:, 0, 1:] / sizes[:, None]
        covariances = (
            moments[:, 1:, 1:] / sizes[:, None, None]
            - means[:, :, None] * means[:, None, :]
        )
        return cls(
            sizes / sizes.sum(),
            means,
            covariances + VARIANCE_FLOOR * np.eye(means.shape[1]),
        )

    def memberships(self, points: np.ndarray) -> tuple[np.ndarray, float]:
        """Return each point's membership probabilities and the total log-likelihood (E-step)."""
        whitening = np.linalg.inv(np.linalg.cholesky(self.covariances))
        whitened = (points - self.means[:, None]) @ whitening.transpose(0, 2, 1)
        scales = np.diagonal(whitening, axis1=1, axis2=2) / np.sqrt(2 * np.pi)
        log_scales = np.log(scales).sum(axis=1)
        log_probs = (
            np.log(self.weights)
            + log_scales
            - np.einsum("cij,cij->ic", whitened, whitened) / 2
        )
        max_log_probs = log_probs.max(axis=1, keepdims=True)
        densities = np.exp(log_probs - max_log_probs)
        totals = densities.sum(axis=1, keepdims=True)
        return densities / totals, float((max_log_probs + np.log(totals)).sum())


def fit_mixture(
    points: DataFrame,
    n_points: int,
    k: int,
    seed: int = SEED,
    restarts: int = 4,
    max_iterations: int = 200,
) -> GaussianMixtureParams:
    """Fit `k` components, ordered by descending size, to one or more `(client_id, point)` rows."""
    mixtures = _initialize_mixtures(points, k, restarts, seed)
    moment_dim = 1 + mixtures[0].means.shape[1]
    log_likelihoods = np.full(restarts, -np.inf)
    sizes = np.zeros((restarts, k))
    is_active = np.ones(restarts, bool)
    for _ in range(max_iterations):
        active_runs = np.flatnonzero(is_active)
        stats = _aggregate_sufficient_stats(
            points, [mixtures[run] for run in active_runs]
        )
        for run, log_likelihood, moments in zip(active_runs, stats[:, 0], stats[:, 1:]):
            moments = moments.reshape(k, moment_dim, moment_dim)
            is_active[run] = (
                log_likelihood - log_likelihoods[run] > _MIN_IMPROVEMENT * n_points
            )
            log_likelihoods[run], sizes[run] = log_likelihood, moments[:, 0, 0]
            if is_active[run]:
                mixtures[run] = GaussianMixtureParams.from_moments(moments)
        if not is_active.any():
            break
    order = np.argsort(-sizes[log_likelihoods.argmax()].round(6), kind="stable")
    return GaussianMixtureParams(
        *(parameter[order] for parameter in mixtures[log_likelihoods.argmax()])
    )


def memberships(
    mixture: GaussianMixtureParams, point: Column | str = "point"
) -> Column:
    """Return an array column with the point's membership probability for each component."""

    @F.arrow_udf("array<double>")
    def component_probabilities(points: pa.Array) -> pa.Array:
        return (
            to_list_array(mixture.memberships(to_matrix(points))[0])
            if len(points)
            else points
        )

    return component_probabilities(point)


def _initialize_mixtures(
    points: DataFrame, k: int, restarts: int, seed: int
) -> list[GaussianMixtureParams]:
    """Initialise each restart with unit-variance Gaussians centred on `k` hash-sampled points."""
    sampled_rows = points.orderBy(F.expr(uniform(f"{seed}L", "client_id"))).take(
        restarts * k
    )
    dimensions = len(sampled_rows[0].point)
    means_by_run = np.resize(
        [row.point for row in sampled_rows], (restarts, k, dimensions)
    )
    return [
        GaussianMixtureParams(
            np.full(k, 1 / k), means, np.array([np.eye(dimensions)] * k)
        )
        for means in means_by_run
    ]


def _aggregate_sufficient_stats(
    points: DataFrame, mixtures: list[GaussianMixtureParams]
) -> np.ndarray:
    """Return one row per mixture: its log-likelihood, then its flattened weighted moments."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        values = to_matrix(batch["point"])
        expectations = (mixture.memberships(values) for mixture in mixtures)
        return np.stack(
            [
                np.append(log_lik, _compute_moments(values, probs))
                for probs, log_lik in expectations
            ]
        )

    k, dimensions = mixtures[0].means.shape
    shape = (len(mixtures), 1 + k * (1 + dimensions) ** 2)
    return sum_over_batches(points.select("point"), compute_batch_stats, shape)


def _compute_moments(points: np.ndarray, membership_probs: np.ndarray) -> np.ndarray:
    augmented = np.column_stack([np.ones(len(points)), points])
    return np.stack([(augmented.T * probs) @ augmented for probs in membership_probs.T])
