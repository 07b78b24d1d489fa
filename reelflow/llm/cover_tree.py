"""Cover trees of unit vectors, and their dual traversal for all pairs within a distance.

A tree has levels of balls. The balls of the first level have half the wanted
distance as their radius, so that all vectors in one of them are linked; the
radius halves from level to level, and the last level are the vectors
themselves. Two trees are compared ball by ball: a pair of balls that is too
far apart for any link is dropped, one in which all vectors are linked is
counted as a whole, and only what remains is compared one level further down.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Levels of balls above the single vectors.
LEVELS = 3
#: Error allowed for in distances and cosines found in single precision.
SLACK = 1e-4
_CHUNK, _PAIRS = 256, 1 << 17


def unit_vectors(rows: np.ndarray) -> np.ndarray:
    """Rows of length 1 in double precision; rows must not be zero."""
    rows = rows.astype(float)
    rows /= np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def cover(points: np.ndarray, radius: float) -> np.ndarray:
    """For each point the index of its centre: centres are points, and no point is further than ``radius`` from its own."""
    least = np.float32(1 - radius ** 2 / 2)
    owner = np.full(len(points), -1)
    centres, at, found = np.empty_like(points), np.empty(len(points), np.int64), 0
    for start in range(0, len(points), _CHUNK):
        chunk = points[start:start + _CHUNK]
        mine = owner[start:start + _CHUNK]
        if found:
            cosine = chunk @ centres[:found].T
            best = cosine.argmax(1)
            near = cosine[np.arange(len(chunk)), best] >= least
            mine[near] = at[best[near]]
        free = np.flatnonzero(mine < 0)
        together = chunk[free] @ chunk[free].T >= least
        alone = together.sum(1) <= 1
        mine[free[alone]] = start + free[alone]
        left = ~alone
        while left.any():
            first = int(left.argmax())
            together[first, first] = True
            members = left & together[first]
            mine[free[members]] = start + free[first]
            left &= ~members
        new = np.flatnonzero(mine == start + np.arange(len(chunk)))
        centres[found:found + len(new)], at[found:found + len(new)] = chunk[new], start + new
        found += len(new)
    return owner


@dataclass(frozen=True)
class Level:
    """Balls side by side: ball i holds the vectors from ``start[i]`` to ``start[i + 1]``, and the balls
    from ``child[i]`` to ``child[i + 1]`` of the next level."""

    start: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    child: np.ndarray


class CoverTree:
    """The tree of ``rows``; ``order`` gives the row at each place, ``weight`` how often it counts."""

    def __init__(self, rows: np.ndarray, weight: np.ndarray, distance: float):
        exact = unit_vectors(rows)
        points = exact.astype(np.float32)
        path = [cover(points, distance / 2 - SLACK)]
        for level in range(1, LEVELS):
            path.append(_inner_cover(points, path[-1], distance / 2 ** (level + 1)))
        self.order = np.lexsort(path[::-1])
        self.exact, self.points = exact[self.order], points[self.order]
        self.total = np.append(0, weight[self.order].cumsum())
        place = np.empty(len(rows), np.int64)
        place[self.order] = np.arange(len(rows))
        self.levels: list[Level] = []
        below = np.arange(len(rows) + 1)
        leaf = Level(below, self.points, np.zeros(len(rows)), below)
        self.levels.append(leaf)
        for owner in path[::-1]:
            owner = place[owner[self.order]]
            start = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            cosine = np.minimum.reduceat((self.exact * self.exact[owner]).sum(1), start)
            radius = np.sqrt(np.maximum(2 - 2 * cosine, 0))
            start = np.append(start, len(rows))
            self.levels.insert(0, Level(start, self.points[owner[start[:-1]]], radius, np.searchsorted(below, start)))
            below = start


def _inner_cover(points: np.ndarray, owner: np.ndarray, radius: float) -> np.ndarray:
    """Like ``cover``, within each ball of the level above."""
    order = np.argsort(owner, kind="stable")
    edges = np.flatnonzero(np.append(True, owner[order][1:] != owner[order][:-1]))
    inner = owner.copy()
    for a, b in zip(edges, np.append(edges[1:], len(order))):
        if b - a > 1:
            members = order[a:b]
            inner[members] = members[cover(points[members], radius)]
    return inner


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(i, value) for every value from ``first[i]`` up to ``last[i]``."""
    sizes = last - first
    i = np.repeat(np.arange(len(sizes)), sizes)
    return i, np.arange(len(i)) + np.repeat(first - (sizes.cumsum() - sizes), sizes)


def _pieces(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of items whose ``sizes`` add up to about ``_PAIRS`` or less, single items apart."""
    part = (sizes.cumsum() - 1) // _PAIRS
    edges = np.flatnonzero(np.append(True, part[1:] != part[:-1])) if len(sizes) else []
    yield from (slice(a, b) for a, b in zip(edges, [*edges[1:], len(sizes)]))


def linked_balls(a: CoverTree, b: CoverTree, similarity: float) -> Iterator[tuple[np.ndarray, ...]]:
    """(ball in a, ball in b, from, to, from, to): all vectors between the places are linked, and every link is in one row.

    The balls named are those of the first level. If ``a`` is ``b``, each pair
    of different balls is met once; the links inside a ball go without saying.
    """
    distance = np.sqrt(2 - 2 * similarity)
    top, other = a.levels[0], b.levels[0]
    widest = other.radius.max(initial=0)
    for at in range(0, len(top.centre), _CHUNK):
        low = at if a is b else 0
        cosine = top.centre[at:at + _CHUNK] @ other.centre[low:].T
        reach = np.minimum(distance + top.radius[at:at + _CHUNK] + widest + SLACK, 2)
        i, j = np.nonzero(cosine >= (1 - reach ** 2 / 2 - SLACK).astype(np.float32)[:, None])
        near = cosine[i, j]
        i, j = i + at, j + low
        if a is b:
            i, j, near = i[i < j], j[i < j], near[i < j]
        yield from _compare(a, b, 0, i, j, i, j, near, similarity, distance)


def _compare(a: CoverTree, b: CoverTree, depth: int, i: np.ndarray, j: np.ndarray, ball: np.ndarray,
             other_ball: np.ndarray, cosine: np.ndarray, similarity: float, distance: float) -> Iterator[tuple[np.ndarray, ...]]:
    level, other = a.levels[depth], b.levels[depth]
    apart = np.sqrt(np.maximum(2 - 2 * cosine.astype(float), 0))
    radii = level.radius[i] + other.radius[j]
    # distances below SLACK are uncertain in single precision, but then far below the wanted one
    linked = apart + radii <= distance - SLACK
    open_ = ~linked & (apart - radii <= distance + SLACK)
    if depth == LEVELS:
        doubt = np.flatnonzero(open_)
        for piece in (doubt[x:x + _PAIRS] for x in range(0, len(doubt), _PAIRS)):
            linked[piece] = (a.exact[i[piece]] * b.exact[j[piece]]).sum(1) >= similarity
    if linked.any():
        yield (ball[linked], other_ball[linked], level.start[i[linked]], level.start[i[linked] + 1],
               other.start[j[linked]], other.start[j[linked] + 1])
    if depth == LEVELS or not open_.any():
        return
    i, j, ball, other_ball = i[open_], j[open_], ball[open_], other_ball[open_]
    for piece in _pieces(level.child[i + 1] - level.child[i]):
        pair, child = _spread(level.child[i[piece]], level.child[i[piece] + 1])
        second, u, v = j[piece][pair], ball[piece][pair], other_ball[piece][pair]
        for inner in _pieces(other.child[second + 1] - other.child[second]):
            pair, other_child = _spread(other.child[second[inner]], other.child[second[inner] + 1])
            mine = child[inner][pair]
            near = np.einsum("ij,ij->i", a.levels[depth + 1].centre[mine], b.levels[depth + 1].centre[other_child])
            yield from _compare(a, b, depth + 1, mine, other_child, u[inner][pair], v[inner][pair], near, similarity, distance)
