"""A metric tree over points with whole coordinates, built from the middle out.

Anchors are points that own the points nearest to them. A new anchor is the point farthest from
its own anchor in the widest ball, and takes over what is nearer to it than to the anchor
before. About the square root of the number of points become anchors. Their balls are merged
upwards, always the two whose common ball is smallest, and each is divided downwards in the
same way.

Every ball caches the sum and the number of its points. When points are assigned to the
nearest of some entries, a ball inherits from its parent the entries that can still be nearest
to one of its points, and drops those that another entry beats for all of them. A ball left
with one entry belongs to it whole, and its points are never looked at.
"""

from __future__ import annotations

import io
from dataclasses import dataclass, fields

import numpy as np

#: Balls of so many points are not divided.
LEAF = 128


@dataclass
class Tree:
    """Balls in an order in which parents come before their children, the first holding all
    points. Ball i holds ``points[start[i]:end[i]]``; a leaf's children are -1. ``order`` gives
    the row that each point had."""

    points: np.ndarray
    order: np.ndarray
    start: np.ndarray
    end: np.ndarray
    children: np.ndarray
    center: np.ndarray
    radius: np.ndarray
    total: np.ndarray

    def to_bytes(self) -> bytes:
        kept = {f.name: getattr(self, f.name) for f in fields(self)}
        least, most = self.points.min(), self.points.max()
        kept["points"] = self.points.astype(np.promote_types(np.min_scalar_type(least), np.min_scalar_type(most)))
        out = io.BytesIO()
        np.savez(out, **kept)
        return out.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> Tree:
        with np.load(io.BytesIO(data)) as found:
            return cls(**dict(found) | {"points": found["points"].astype(np.int64)})


@dataclass
class _Ball:
    rows: np.ndarray
    center: np.ndarray
    radius: float
    children: tuple[_Ball, _Ball] | None = None


def _distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(axis=-1, dtype=np.float64))


def _anchored(points: np.ndarray, rows: np.ndarray) -> list[_Ball]:
    """About the square root of ``rows`` balls around anchors; one if all points are equal."""
    own = points[rows]
    anchors, owner, away = [0], np.zeros(len(rows), int), _distances(own, own[0])
    radius = [away.max()]
    while len(anchors) ** 2 < len(rows) and max(radius) > 0:
        widest = int(np.argmax(radius))
        new = int(np.argmax(np.where(owner == widest, away, -1)))
        # A ball whose anchor is over twice its radius away has nothing to give.
        near = _distances(own[anchors], own[new]) <= 2 * np.array(radius)
        at = np.flatnonzero(near[owner])
        to_new = _distances(own[at], own[new])
        taken = to_new < away[at]
        owner[at[taken]], away[at[taken]] = len(anchors), to_new[taken]
        anchors.append(new)
        radius = np.zeros(len(anchors))
        np.maximum.at(radius, owner, away)
    return [_Ball(rows[owner == i], own[a].astype(np.float64), float(radius[i])) for i, a in enumerate(anchors)]


def _merged(balls: list[_Ball]) -> _Ball:
    """One ball over ``balls``, merging the two with the smallest common ball each time."""
    balls = list(balls)
    centers = np.array([b.center for b in balls])
    reach = np.array([b.radius for b in balls])
    wide = (np.sqrt(((centers[:, None] - centers) ** 2).sum(axis=-1)) + reach[:, None] + reach) / 2
    np.fill_diagonal(wide, np.inf)
    last = 0
    for _ in range(len(balls) - 1):
        i, j = np.unravel_index(np.argmin(wide), wide.shape)
        one, other = balls[i], balls[j]
        rows = len(one.rows) + len(other.rows)
        center = (one.center * len(one.rows) + other.center * len(other.rows)) / rows
        radius = max(_distances(one.center, center) + one.radius, _distances(other.center, center) + other.radius)
        balls[i] = _Ball(np.concatenate([one.rows, other.rows]), center, float(radius), (one, other))
        centers[i], reach[i], last = center, radius, i
        wide[j], wide[:, j] = np.inf, np.inf
        open_ = np.isfinite(wide[i])
        wide[i, open_] = wide[open_, i] = (_distances(centers[open_], center) + reach[open_] + radius) / 2
    return balls[last]


def _divided(points: np.ndarray, rows: np.ndarray) -> _Ball:
    balls = _anchored(points, rows)
    if len(balls) == 1:
        return balls[0]
    for i, ball in enumerate(balls):
        if len(ball.rows) > LEAF and ball.radius > 0:
            balls[i] = _divided(points, ball.rows)
    return _merged(balls)


def build_tree(points: np.ndarray) -> Tree:
    """The tree over ``points``, a matrix of whole numbers with at least one row."""
    balls, start, children = [_divided(points, np.arange(len(points)))], [0], []
    for i, ball in enumerate(balls):  # grows as it goes
        if ball.children is None:
            children.append((-1, -1))
            continue
        children.append((len(balls), len(balls) + 1))
        balls += ball.children
        start += [start[i], start[i] + len(ball.children[0].rows)]
    order = balls[0].rows
    ordered = points[order]
    begin, end = np.array(start), np.array(start) + [len(b.rows) for b in balls]
    sums = np.vstack([np.zeros_like(ordered[:1]), np.cumsum(ordered, axis=0)])
    return Tree(ordered, order, begin, end, np.array(children), np.array([b.center for b in balls]),
                np.array([b.radius for b in balls]), sums[end] - sums[begin])


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Whole squared distances of each point to each entry."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def assign(tree: Tree, entries: np.ndarray) -> tuple[list[tuple[np.ndarray, np.ndarray]], tuple[np.ndarray, np.ndarray]]:
    """Every point's nearest entry, ties to the first: (ball, entry) of the balls owned whole,
    one pair of arrays for each level, and (place in ``tree.points``, entry) of all other points."""
    between = np.sqrt(((entries[:, None] - entries) ** 2).sum(axis=2))
    balls, possible = np.array([0]), np.ones((1, len(entries)), bool)
    whole, places, found = [], [], []
    while len(balls):
        away = ((tree.center[balls, None] - entries) ** 2).sum(axis=2)
        best = np.where(possible, away, np.inf).argmin(axis=1)
        nearest = away[np.arange(len(balls)), best][:, None]
        # The plane halfway between an entry and the best one cuts the ball if it is no farther
        # from the center than the radius. The small shares cover rounding, so no tie is lost.
        cut = away - nearest <= 2 * tree.radius[balls, None] * between[best] * (1 + 1e-9) + 1e-9 * away
        possible = possible & cut
        single = possible.sum(axis=1) == 1
        whole.append((balls[single], possible[single].argmax(axis=1)))
        balls, possible = balls[~single], possible[~single]
        leaf = tree.children[balls, 0] < 0
        sizes = (tree.end - tree.start)[balls[leaf]]
        place = np.repeat(tree.start[balls[leaf]], sizes) + np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        far = squared_distances(tree.points[place], entries)
        far[~np.repeat(possible[leaf], sizes, axis=0)] = np.iinfo(far.dtype).max
        places.append(place)
        found.append(far.argmin(axis=1))
        balls, possible = tree.children[balls[~leaf]].ravel(), np.repeat(possible[~leaf], 2, axis=0)
    return whole, (np.concatenate(places), np.concatenate(found))


def sums_by_entry(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The componentwise sum and the number of the points nearest to each entry."""
    total, count = np.zeros_like(entries), np.zeros(len(entries), np.int64)
    whole, (places, found) = assign(tree, entries)
    for balls, owner in whole:
        np.add.at(total, owner, tree.total[balls])
        np.add.at(count, owner, (tree.end - tree.start)[balls])
    np.add.at(total, found, tree.points[places])
    np.add.at(count, found, 1)
    return total, count


def nearest_entries(tree: Tree, entries: np.ndarray) -> np.ndarray:
    """The nearest entry of each point, in the order in which the tree was given them."""
    nearest = np.empty(len(tree.points), np.int64)
    whole, (places, found) = assign(tree, entries)
    for balls, owner in whole:
        for ball, entry in zip(balls.tolist(), owner.tolist()):
            nearest[tree.order[tree.start[ball]:tree.end[ball]]] = entry
    nearest[tree.order[places]] = found
    return nearest
