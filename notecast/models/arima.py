"""ARIMA models of daily series with NumPy, for the tasks that hold the series.

Each series is already clean, without its seasons, and comes with the number of
times to difference it.

Method (published building blocks):

* order: exhaustive search on the corrected AIC over p + q <= 5
  (Hyndman and Khandakar, 2008), with the regressions of Hannan and Rissanen
  (1982) for all orders and series of a batch solved together;
* estimation: the chosen order's regression refined by conditional least
  squares with Gauss-Newton steps; non-stationary or non-invertible fits are
  rejected;
* forecast: recursive means, standard errors from the psi weights
  (Box and Jenkins, 1970).
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np


# -------------------------------------------------------------- estimation
def _ma_inverse_weights(theta: np.ndarray, length: int, tol: float = 1e-10) -> np.ndarray:
    """Coefficients of 1 / (1 + theta_1 B + ...), truncated once negligible."""
    q = len(theta)
    pi = np.zeros(length)
    pi[0] = 1.0
    quiet = 0
    for j in range(1, length):
        acc = 0.0
        for i in range(1, min(j, q) + 1):
            acc -= theta[i - 1] * pi[j - i]
        pi[j] = acc
        quiet = quiet + 1 if abs(acc) < tol else 0
        if quiet > q + 5:
            return pi[:j + 1]
    return pi


def residuals(x: np.ndarray, phi: np.ndarray, theta: np.ndarray, c: float) -> np.ndarray:
    """Conditional residuals of x_t = c + sum phi_i x_{t-i} + e_t + sum theta_j e_{t-j}."""
    p = len(phi)
    n = len(x)
    u = x - c
    if p:
        for i in range(1, p + 1):
            u[p:] -= phi[i - 1] * x[p - i:n - i]
        u = u[p:]
    if len(theta) == 0 or len(u) == 0:
        return u
    pi = _ma_inverse_weights(theta, len(u))
    return np.convolve(u, pi)[:len(u)]


def _stationary(phi: np.ndarray) -> bool:
    if len(phi) == 0:
        return True
    roots = np.roots(np.concatenate([-phi[::-1], [1.0]]))
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _invertible(theta: np.ndarray) -> bool:
    if len(theta) == 0:
        return True
    roots = np.roots(np.concatenate([theta[::-1], [1.0]]))
    return bool(np.all(np.abs(roots) > 1.0 + 1e-6))


def _lagged(x: np.ndarray, lags: int, start: int) -> np.ndarray:
    n = len(x)
    return np.column_stack([x[start - i:n - i] for i in range(1, lags + 1)]) if lags else \
        np.zeros((n - start, 0))


def least_squares(design: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Least-squares coefficients via the (small) normal equations."""
    gram = design.T @ design
    rhs = design.T @ target
    try:
        return np.linalg.solve(gram, rhs)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(gram, rhs, rcond=None)[0]


def long_ar_residuals(x: np.ndarray, constant: bool) -> tuple[np.ndarray, int]:
    """Residuals of a long autoregression (the first Hannan-Rissanen step).

    The order depends only on the series length, so one fit serves every
    candidate (p, q) of a search.
    """
    n = len(x)
    long_p = min(max(10, int(np.log(max(n, 2)) ** 1.5)), max(1, n // 4))
    e = np.zeros(n)
    xa = _lagged(x, long_p, long_p)
    design = np.column_stack([np.ones(len(xa)), xa]) if constant else xa
    e[long_p:] = x[long_p:] - design @ least_squares(design, x[long_p:])
    return e, long_p


def hannan_rissanen(x: np.ndarray, p: int, q: int, constant: bool):
    """Initial (phi, theta, c) from a long autoregression and one regression."""
    n = len(x)
    start = max(p, q)
    e = None
    if q:
        e, long_p = long_ar_residuals(x, constant)
        start = max(start, long_p + q)
    if n - start < p + q + 3:
        return None
    cols = [_lagged(x, p, start)] if p else []
    if q:
        cols.append(_lagged(e, q, start))
    design = np.column_stack(cols) if cols else np.zeros((n - start, 0))
    if constant:
        design = np.column_stack([np.ones(n - start), design])
    coef = least_squares(design, x[start:]) if design.shape[1] else np.zeros(0)
    c = float(coef[0]) if constant else 0.0
    rest = coef[1:] if constant else coef
    return np.array(rest[:p], dtype=float), np.array(rest[p:p + q], dtype=float), c


def conditional_least_squares(x, phi, theta, c, constant: bool, tolerance: float = 1e-4):
    """Gauss-Newton steps on the conditional sum of squares until one gains less than ``tolerance`` of it."""
    p, q = len(phi), len(theta)
    params = np.concatenate([phi, theta, [c] if constant else []])

    def unpack(v):
        return v[:p], v[p:p + q], (v[p + q] if constant else 0.0)

    def sse_res(v):
        return residuals(x.copy(), *unpack(v))

    r = sse_res(params)
    best = float(r @ r)
    while len(params):
        jac = np.empty((len(r), len(params)))
        for i in range(len(params)):
            h = 1e-6 * max(1.0, abs(params[i]))
            v = params.copy()
            v[i] += h
            jac[:, i] = (sse_res(v) - r) / h
        delta = least_squares(jac, -r)
        before = best
        for scale in (1.0, 0.5, 0.25):
            cand = params + scale * delta
            cp, cq, _ = unpack(cand)
            if not (_stationary(cp) and _invertible(cq)):
                continue
            rc = sse_res(cand)
            val = float(rc @ rc)
            if np.isfinite(val) and val < best:
                params, r, best = cand, rc, val
                break
        if before - best <= tolerance * before:
            break
    return (*unpack(params), r)


@dataclass
class ArmaFit:
    p: int
    q: int
    phi: np.ndarray
    theta: np.ndarray
    c: float
    sigma2: float
    aicc: float
    resid: np.ndarray = field(repr=False)


def fit_arma(x: np.ndarray, p: int, q: int, constant: bool) -> ArmaFit | None:
    """Fit one ARMA(p, q) to an already differenced series; None when it fails."""
    if len(x) < p + q + 4:
        return None
    init = hannan_rissanen(x, p, q, constant)
    if init is None:
        return None
    phi, theta, c = init
    if not (_stationary(phi) and _invertible(theta)):
        # Shrink a borderline start towards zero before refining.
        phi, theta = phi * 0.5, theta * 0.5
        if not (_stationary(phi) and _invertible(theta)):
            return None
    phi, theta, c, r = conditional_least_squares(x, phi, theta, c, constant)
    m = len(r)
    if m <= 0:
        return None
    sigma2 = float(r @ r) / m
    k = p + q + (1 if constant else 0) + 1
    loglik = -0.5 * m * (math.log(2 * math.pi * sigma2) + 1.0) if sigma2 > 1e-300 else 1e12
    aicc = -2 * loglik + 2 * k + (2 * k * (k + 1) / (m - k - 1) if m - k - 1 > 0 else math.inf)
    return ArmaFit(p, q, np.asarray(phi, float), np.asarray(theta, float), float(c), sigma2, float(aicc), r)


def orders(max_order: int) -> list[tuple[int, int]]:
    """All (p, q) with p + q <= max_order."""
    return [(p, q) for p in range(max_order + 1) for q in range(max_order + 1 - p)]


def moments(x: np.ndarray, constant: bool, max_order: int) -> tuple[int, np.ndarray]:
    """Number of days, and sums of products of the columns that all orders regress on.

    The columns are a constant, ``max_order`` lags of the series, as many lags of
    the residuals of a long autoregression (Hannan and Rissanen's second step),
    and last the series itself.
    """
    size = 2 * max_order + 2
    if len(x) <= 8:
        return 0, np.zeros((size, size))
    e, long_p = long_ar_residuals(x, constant)
    start = long_p + max_order
    if start >= len(x):
        return 0, np.zeros((size, size))
    columns = np.column_stack([np.ones(len(x) - start), _lagged(x, max_order, start), _lagged(e, max_order, start), x[start:]])
    return len(columns), columns.T @ columns


def order_scores(days: np.ndarray, products: np.ndarray, p: np.ndarray, q: np.ndarray, constant: np.ndarray,
                 max_order: int) -> np.ndarray:
    """Corrected AIC of orders ``p`` and ``q``, one for each row of ``moments``, solved all at once."""
    lag = np.arange(max_order)
    used = np.column_stack([constant, lag < p[:, None], lag < q[:, None]])
    scale = np.sqrt(np.maximum(np.einsum("ijj->ij", products), 1e-300))
    scaled = products / scale[:, :, None] / scale[:, None, :]
    # Columns that an order does not use are cut off and solve to zero.
    system = np.where(used[:, :, None] & used[:, None, :], scaled[:, :-1, :-1], 0.0)
    at = np.arange(system.shape[1])
    system[:, at, at] = np.where(used, system[:, at, at] + 1e-10, 1.0)
    target = np.where(used, scaled[:, :-1, -1], 0.0)
    found = np.linalg.solve(system, target[:, :, None])[:, :, 0]
    rest = np.maximum(1 - (found * target).sum(1), 1e-15) * products[:, -1, -1]
    k = p + q + constant + 1
    free = days - k - 1
    enough = free > 1
    with np.errstate(divide="ignore", invalid="ignore"):
        score = days * (np.log(2 * np.pi * rest / days) + 1) + 2 * k + 2 * k * (k + 1) / free
    return np.where(enough & np.isfinite(score), score, np.inf)


def searches(series: list[np.ndarray], constant: list[bool], max_order: int = 5) -> np.ndarray:
    """The scores of all orders (columns) for each series (rows)."""
    every = orders(max_order)
    if not series:
        return np.zeros((0, len(every)))
    days, products = zip(*(moments(x, c, max_order) for x, c in zip(series, constant)))
    p, q = np.tile(np.array(every).T, len(series))
    return order_scores(*(np.repeat(np.array(part), len(every), axis=0) for part in (days, products)), p, q,
                        np.repeat(constant, len(every)), max_order).reshape(len(series), -1)


def best_fits(series: list[np.ndarray], constant: list[bool], max_order: int = 5) -> list[ArmaFit | None]:
    """For each series the model of the best order that yields a stationary and invertible one, refined."""
    every = orders(max_order)
    found = []
    for x, c, scores in zip(series, constant, searches(series, constant, max_order)):
        ranked = (every[i] for i in np.argsort(scores, kind="stable") if np.isfinite(scores[i]))
        found.append(next(filter(None, (fit_arma(x, p, q, c) for p, q in ranked)), None))
    return found


def order_search(x: np.ndarray, constant: bool, max_order: int = 5) -> tuple[ArmaFit | None, list[tuple[int, int, float]]]:
    """One series' best model, and (p, q, score) of every order."""
    log = [(*order, float(score)) for order, score in zip(orders(max_order), searches([x], [constant], max_order)[0])]
    return best_fits([x], [constant], max_order)[0], log


# ----------------------------------------------------------------- forecast
def psi_weights(phi: np.ndarray, theta: np.ndarray, d: int, h: int) -> np.ndarray:
    """MA(infinity) weights of the integrated model, psi_0 .. psi_{h-1}."""
    ar = np.array([1.0])
    for _ in range(d):
        ar = np.convolve(ar, [1.0, -1.0])
    ar = np.convolve(ar, np.concatenate([[1.0], -phi]))
    big_phi = -ar[1:]
    psi = np.zeros(h)
    psi[0] = 1.0
    for j in range(1, h):
        acc = theta[j - 1] if j - 1 < len(theta) else 0.0
        for i in range(1, min(j, len(big_phi)) + 1):
            acc += big_phi[i - 1] * psi[j - i]
        psi[j] = acc
    return psi


def forecast_arima(y: np.ndarray, d: int, fit: ArmaFit, h: int) -> tuple[np.ndarray, np.ndarray]:
    """(mean, standard error) for steps 1..h of ARIMA(p, d, q) on the level series y."""
    levels = [y.astype(float)]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    x = levels[-1]
    p, q = len(fit.phi), len(fit.theta)
    hist = list(x[-p:]) if p else []
    errs = list(fit.resid[-q:]) if q else []
    if q and len(errs) < q:
        errs = [0.0] * (q - len(errs)) + errs
    out = []
    for step in range(h):
        val = fit.c
        for i in range(1, p + 1):
            val += fit.phi[i - 1] * hist[-i]
        for j in range(1, q + 1):
            if step - j < 0:
                val += fit.theta[j - 1] * errs[step - j]
        hist.append(val)
        out.append(val)
    mean = np.array(out)
    for level in reversed(levels[:-1]):
        mean = level[-1] + np.cumsum(mean)
    psi = psi_weights(fit.phi, fit.theta, d, h)
    se = np.sqrt(fit.sigma2 * np.cumsum(psi ** 2))
    return mean, se


def one_step_fitted(y: np.ndarray, d: int, fit: ArmaFit) -> np.ndarray:
    """In-sample one-step predictions of y (NaN where no prediction exists)."""
    n = len(y)
    out = np.full(n, np.nan)
    r = fit.resid
    levels = [y.astype(float)]
    for _ in range(d):
        levels.append(np.diff(levels[-1]))
    x = levels[-1]
    xhat = x[len(x) - len(r):] - r
    start = n - len(r)
    if d == 0:
        out[start:] = xhat
    elif d == 1:
        out[start:] = y[start - 1:n - 1] + xhat
    else:
        out[start:] = 2 * y[start - 1:n - 1] - y[start - 2:n - 2] + xhat
    return out
