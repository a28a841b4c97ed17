"""Nearest of many centres for blocks of points, in NumPy.

Centres are grouped around a few leaders. By the triangle inequality, no centre of a
group is closer to a point than the leader's distance less the group's radius, so most
groups are skipped. Every squared distance is summed from the first dimension to the last.
"""

from __future__ import annotations

import numpy as np

GROUP_SIZE = 64
BLOCK_CELLS = 2_000_000  # distances held at a time
SLACK = 1e-9  # more than rounding can change


def squared_distances(x: np.ndarray, c: np.ndarray) -> np.ndarray:
    d2 = np.zeros((x.shape[0], c.shape[0]))
    for i in range(c.shape[1]):
        diff = x[:, i:i + 1] - c[None, :, i]
        d2 += diff * diff
    return d2


class CenterSearch:
    """Finds the nearest row of ``centers``, the first one among equally near rows."""

    def __init__(self, centers: np.ndarray):
        self.centers = centers
        n = len(centers)
        leaders, nearest = [0], squared_distances(centers, centers[:1])[:, 0]
        group = np.zeros(n, int)
        for number in range(1, 1 + (n - 1) // GROUP_SIZE):
            leaders.append(int(nearest.argmax()))  # the centre farthest from all leaders so far
            d2 = squared_distances(centers, centers[leaders[-1:]])[:, 0]
            group[d2 < nearest] = number
            nearest = np.minimum(nearest, d2)
        self.leaders = centers[leaders]
        self.members = [np.flatnonzero(group == g) for g in range(len(leaders))]
        self.radius = np.array([np.sqrt(nearest[m].max(initial=0.0)) for m in self.members])

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``x``, the position of its nearest centre and the squared distance."""
        step = max(1, BLOCK_CELLS // len(self.centers))
        found = [self._find(x[i:i + step]) for i in range(0, max(1, len(x)), step)]
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        where, best = np.full(len(x), len(self.centers)), np.full(len(x), np.inf)

        def compare(rows: np.ndarray, g: int) -> None:
            members = self.members[g]
            if not len(rows) or not len(members):
                return
            d2 = squared_distances(x[rows], self.centers[members])
            j = d2.argmin(axis=1)
            d2, j = d2[np.arange(len(rows)), j], members[j]
            closer = (d2 < best[rows]) | ((d2 == best[rows]) & (j < where[rows]))
            where[rows[closer]], best[rows[closer]] = j[closer], d2[closer]

        if len(self.members) == 1:
            compare(np.arange(len(x)), 0)
            return where, best
        to_leader = np.sqrt(squared_distances(x, self.leaders))
        home = to_leader.argmin(axis=1)
        for g in range(len(self.members)):
            compare(np.flatnonzero(home == g), g)
        for g, radius in enumerate(self.radius):
            away = to_leader[:, g] - radius > np.sqrt(best) + SLACK * (to_leader[:, g] + radius)
            compare(np.flatnonzero(~away & (home != g)), g)
        return where, best
