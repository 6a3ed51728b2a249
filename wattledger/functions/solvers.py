"""Ridge regression on one month of hourly data, for any number of regressors.

The residuals depend on the regressors only through their Gram matrix (the sum of their outer
products), which has one row and column per hour. The regressors can therefore be reduced, chunk by
chunk, to at most one per hour, so matrix sizes are bounded by the number of hours in a month.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

HOURS_IN_MONTH = 31 * 24

# Candidate penalties for cross-validation, assuming unit-norm regressors.
RIDGE_PENALTIES = np.logspace(-4, 2, 13)


def condense(series: np.ndarray) -> np.ndarray:
    """Reduce `series` to at most one row per hour by QR, preserving its Gram matrix."""
    return np.linalg.qr(series, mode="r") if len(series) > series.shape[1] else series


def compute_dual_weights(
    series: np.ndarray, hours: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Return the ridge regression dual weight for each of `hours`.

    A regressor's coefficient is its dot product with these weights. Each day has its own intercept,
    so only within-day variation affects the fit. The penalty is chosen to minimise the generalised
    cross-validation (GCV) error.
    """
    _, day_index, hours_per_day = np.unique(
        hours // 24, return_inverse=True, return_counts=True
    )
    day_one_hot = np.eye(len(hours_per_day))[day_index]

    def demean_by_day(values: np.ndarray) -> np.ndarray:
        return values - (values @ day_one_hot / hours_per_day)[..., day_index]

    target = demean_by_day(target)
    _, singular_values, vt = np.linalg.svd(
        demean_by_day(series[:, hours]), full_matrices=False
    )
    shrinkage = singular_values**2 / (singular_values**2 + RIDGE_PENALTIES[:, None])
    residuals = target - (shrinkage * (vt @ target)) @ vt
    residual_dof = (len(hours) - len(hours_per_day) - shrinkage.sum(axis=1) - 1).clip(
        1e-9
    )
    best_index = np.argmin(np.square(residuals).sum(axis=1) / residual_dof**2)
    return residuals[best_index] / RIDGE_PENALTIES[best_index]


# Pickle this module by value so that executors do not need wattledger installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
