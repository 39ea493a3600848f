"""Where a daily series changes its level or trend for good."""

from __future__ import annotations

import numpy as np


def line_errors(values: np.ndarray) -> np.ndarray:
    """errors[i, j]: squared residuals of the least-squares line through days i to j - 1."""
    n = len(values)
    y, t = values - values.mean(), np.arange(n) - (n - 1) / 2
    sums = [np.concatenate([[0.0], np.cumsum(v)]) for v in (y, t, y * y, t * t, t * y)]
    count = np.maximum(np.arange(n + 1)[None, :] - np.arange(n + 1)[:, None], 1)
    sy, st, syy, stt, sty = (s[None, :] - s[:, None] for s in sums)
    yy, tt, ty = syy - sy * sy / count, stt - st * st / count, sty - st * sy / count
    return np.maximum(yy - np.where(tt > 0.25, ty * ty / np.maximum(tt, 0.25), 0), 0)


def segments(values: np.ndarray, shortest: int = 7) -> list[tuple[int, int]]:
    """Cut a series into (first, end) so that residuals plus a penalty for every cut are least.

    A cut costs 3 ln(n) times the noise that day-to-day differences show.  Of
    equally good ways the one with fewest cuts counts, then earliest cuts.
    """
    n = len(values)
    if n < 2 * shortest:
        return [(0, n)]
    values = np.asarray(values, float)
    penalty = 3 * np.log(n) * np.sum(np.diff(values) ** 2) / (2 * (n - 1))
    errors = line_errors(values)
    same = 1e-10 * max(np.sum((values - values.mean()) ** 2), 1e-300)
    best: dict[int, tuple[float, list[int]]] = {0: (-penalty, [])}
    for end in range(shortest, n + 1):
        for start in (0, *range(shortest, end - shortest + 1)):
            cost = best[start][0] + errors[start, end] + penalty
            cuts = best[start][1] + [start] * (start > 0)
            if end not in best or cost < best[end][0] - same or (
                    cost <= best[end][0] + same and (len(cuts), cuts) < (len(best[end][1]), best[end][1])):
                best[end] = (cost, cuts)
    edges = [0, *best[n][1], n]
    return list(zip(edges, edges[1:]))
