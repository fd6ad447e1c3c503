"""Change points in a series of counts by dynamic programming."""

from __future__ import annotations

import numpy as np

#: Differences of costs that count as none.
SAME = 1e-9


def _spread(counts: np.ndarray) -> np.ndarray:
    return np.where(counts > 0, counts * np.log(np.maximum(counts, 1)), 0.0)


def stretches(counts: np.ndarray, penalty: float) -> list[int]:
    """Starts of the stretches into which the rows of ``counts`` (times by bins)
    are best divided.

    A stretch costs what its bins' shares leave unexplained, minus the sum of
    c * ln(c / n), and ``penalty``. Of equally good divisions, the one with the
    fewest stretches is taken, then that with the earliest starts. The time grows
    with the square of the number of rows.
    """
    size = len(counts)
    upto = np.concatenate((np.zeros((1, counts.shape[1])), counts.cumsum(axis=0)))
    best, parts, follows = np.zeros(size + 1), np.zeros(size + 1, int), np.zeros(size + 1, int)
    for start in range(size - 1, -1, -1):
        inside = upto[start + 1 :] - upto[start]
        total = _spread(inside.sum(axis=1)) - _spread(inside).sum(axis=1) + penalty + best[start + 1 :]
        tied = np.flatnonzero(total <= total.min() + SAME * max(1.0, abs(total.min())))
        chosen = tied[parts[start + 1 + tied].argmin()]
        best[start], parts[start], follows[start] = total[chosen], parts[start + 1 + chosen] + 1, start + 1 + chosen
    found, at = [], 0
    while at < size:
        found.append(at)
        at = follows[at]
    return found
