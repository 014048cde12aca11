"""Per-entity series models run inside Spark tasks with ``applyInPandas``.

Each group is one entity's series after it has been reduced to at most one
row per day, so a group's size is bounded by the calendar, not by the data.
The numeric work is small numpy code: least-squares isotonic fitting and a
forecaster that picks, per entity, the simple predictor that did best on
that entity's own recent history.
"""

from __future__ import annotations

import numpy as np


def isotonic_fit(y: np.ndarray) -> np.ndarray:
    """Least-squares non-decreasing fit with equal weights (pool adjacent violators)."""
    means: list[float] = []
    sizes: list[int] = []
    for v in np.asarray(y, dtype=float):
        means.append(float(v))
        sizes.append(1)
        while len(means) > 1 and means[-2] > means[-1]:
            m2, n2 = means.pop(), sizes.pop()
            m1, n1 = means.pop(), sizes.pop()
            n = n1 + n2
            means.append((m1 * n1 + m2 * n2) / n)
            sizes.append(n)
    return np.repeat(np.array(means, dtype=float), sizes)


def _mean_last(y: np.ndarray, k: int) -> float:
    tail = y[-k:]
    tail = tail[~np.isnan(tail)]
    return float(tail.mean()) if len(tail) else 0.0


def _median_last(y: np.ndarray, k: int) -> float:
    tail = y[-k:]
    tail = tail[~np.isnan(tail)]
    return float(np.median(tail)) if len(tail) else 0.0


def _trend_last(y: np.ndarray, k: int, horizons: np.ndarray) -> np.ndarray:
    tail = y[-k:]
    x = np.arange(len(tail), dtype=float)
    ok = ~np.isnan(tail)
    if ok.sum() < 3:
        return np.full(len(horizons), _mean_last(y, k))
    slope, icept = np.polyfit(x[ok], tail[ok], 1)
    # Damped: half the fitted slope, from the end of the fitted line.
    return icept + slope * (len(tail) - 1) + 0.5 * slope * horizons


# Candidate predictors: name -> f(history, horizons) -> forecasts.
CANDIDATES = {
    "mean7": lambda y, h: np.full(len(h), _mean_last(y, 7)),
    "median7": lambda y, h: np.full(len(h), _median_last(y, 7)),
    "mean14": lambda y, h: np.full(len(h), _mean_last(y, 14)),
    "median14": lambda y, h: np.full(len(h), _median_last(y, 14)),
    "mean28": lambda y, h: np.full(len(h), _mean_last(y, 28)),
    "mean_all": lambda y, h: np.full(len(h), _mean_last(y, len(y))),
    "median_all": lambda y, h: np.full(len(h), _median_last(y, len(y))),
    "trend14": lambda y, h: _trend_last(y, 14, h),
}


def forecast_series(days: np.ndarray, values: np.ndarray, horizons: np.ndarray,
                    step: int = 7, switch_ratio: float = 0.4) -> np.ndarray:
    """Forecast ``values`` (one per row, day numbers ``days``) at ``horizons`` days ahead.

    The default predictor is the mean of the last seven rows. Rolling-origin
    backtests on the series itself score every candidate on the ``step``
    rows after each earlier cut-off point, back to the first seven rows; another candidate replaces
    the default only when its mean absolute error is below ``switch_ratio``
    times the default's, since on noisy series frequent switching costs
    more than it gains. Forecasts are clipped at zero.
    """
    y = np.asarray(values, dtype=float)
    d = np.asarray(days, dtype=float)
    errors = {name: [] for name in CANDIDATES}
    for cut in range(len(y) - step, 6, -step):
        hist, fut, fut_days = y[:cut], y[cut:cut + step], d[cut:cut + step]
        ok = ~np.isnan(fut)
        if not ok.any():
            continue
        h = fut_days - d[cut - 1]
        for name, f in CANDIDATES.items():
            pred = np.clip(f(hist, h), 0.0, None)
            errors[name].extend(np.abs(pred[ok] - fut[ok]).tolist())
    scored = {n: float(np.mean(e)) for n, e in errors.items() if e}
    best = "mean7"
    if scored:
        challenger = min(scored, key=scored.get)
        if scored[challenger] < switch_ratio * scored["mean7"]:
            best = challenger
    return np.clip(CANDIDATES[best](y, np.asarray(horizons, dtype=float)), 0.0, None)
