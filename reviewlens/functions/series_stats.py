"""Unit-root test for one short daily series, with NumPy only.

These run inside grouped ``applyInPandas`` tasks, one series per call. A
series is one value per calendar day, so its length is bounded by the
number of days a game has been reviewed, not by its number of reviews.
"""

from __future__ import annotations

import math

import numpy as np

# MacKinnon (1994) response-surface coefficients for the Dickey-Fuller
# t-statistic with a constant and one variable: the statistic range, the
# switch point between the two fits, and the small-p and large-p
# polynomials (lowest power first) whose normal CDF is the p-value.
MACKINNON_C_TAU_MAX = 2.74
MACKINNON_C_TAU_MIN = -18.83
MACKINNON_C_TAU_STAR = -1.61
MACKINNON_C_SMALL_P = (2.1659, 1.4412, 0.038269)
MACKINNON_C_LARGE_P = (1.7339, 0.93202, -0.12745, -0.010368)


def normal_cdf(x: float) -> float:
    return 0.5 * math.erfc(-x / math.sqrt(2.0))


def mackinnon_p(tau: float) -> float:
    """Approximate p-value of an ADF statistic (constant, no trend)."""
    if tau > MACKINNON_C_TAU_MAX:
        return 1.0
    if tau < MACKINNON_C_TAU_MIN:
        return 0.0
    coef = MACKINNON_C_SMALL_P if tau <= MACKINNON_C_TAU_STAR else MACKINNON_C_LARGE_P
    return normal_cdf(sum(c * tau ** i for i, c in enumerate(coef)))


def _ols(y: np.ndarray, x: np.ndarray):
    xtx = x.T @ x
    if np.linalg.matrix_rank(xtx) < x.shape[1]:
        return None
    beta = np.linalg.solve(xtx, x.T @ y)
    resid = y - x @ beta
    return beta, resid, xtx


def _adf_design(y: np.ndarray, p: int, start: int):
    """Rows t = start..n-1 (0-based) of dy_t ~ 1 + y_{t-1} + dy_{t-1..t-p}."""
    dy = np.diff(y)  # dy[t-1] = y[t] - y[t-1]
    n = len(y)
    target = dy[start - 1:n - 1]
    cols = [np.ones(len(target)), y[start - 1:n - 1]]
    for j in range(1, p + 1):
        cols.append(dy[start - 1 - j:n - 1 - j])
    return target, np.column_stack(cols)


def adf_test(values) -> dict:
    """Augmented Dickey-Fuller test with a constant, lag chosen by AIC.

    Returns n_obs, used_lag, adf_stat, p_value, is_stationary and status;
    statistics are None with status 'skipped' for a series too short, a
    singular regression or a perfect fit.
    """
    y = np.asarray(values, dtype=float)
    n = len(y)
    skipped = {"n_obs": None, "used_lag": None, "adf_stat": None, "p_value": None,
               "is_stationary": None, "status": "skipped"}
    if n < 4:
        return skipped
    m = min(math.ceil(12 * (n / 100) ** 0.25), n // 2 - 2)
    if m < 0:
        return skipped
    best = None
    # Common sample: 1-based t = m+2..n is 0-based index m+1..n-1.
    for p in range(m + 1):
        target, x = _adf_design(y, p, m + 1)
        if len(target) <= x.shape[1]:
            continue
        fit = _ols(target, x)
        if fit is None:
            continue
        rss = float(fit[1] @ fit[1])
        if rss <= 0:
            continue
        nobs = len(target)
        aic = nobs * math.log(rss / nobs) + 2 * x.shape[1]
        if best is None or aic < best[0] - 1e-12:
            best = (aic, p)
    if best is None:
        return skipped
    p = best[1]
    target, x = _adf_design(y, p, p + 1)
    fit = _ols(target, x)
    if fit is None:
        return skipped
    beta, resid, xtx = fit
    nobs, k = x.shape
    rss = float(resid @ resid)
    if rss <= 0 or nobs <= k:
        return skipped
    sigma2 = rss / (nobs - k)
    cov = sigma2 * np.linalg.inv(xtx)
    stat = float(beta[1] / math.sqrt(cov[1, 1]))
    pval = mackinnon_p(stat)
    return {"n_obs": nobs, "used_lag": p, "adf_stat": stat, "p_value": pval,
            "is_stationary": pval < 0.05, "status": "ok"}
