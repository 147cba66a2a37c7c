"""Cover trees over integer vectors, and the search for largest inner products
with two of them.

A node is a point with a radius that covers all points below it.  A node with
many points takes far-apart ones among them as centres of its children until
they cover half its radius, FAN at most.  For a query node and a data node, no
pair below them can score more than

    <q, p> + rq * |p| + rp * |q| + rq * rp

so the pair is skipped when that is below the worst kth score of the queries.

Scores are exact: where a product could pass 2**53, it is computed in 64-bit
integers, which hold it up to 2**63.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

LEAF = 512
FAN = 32
BLOCK = 1 << 20  # scores computed at once
NONE = np.iinfo(np.int64).min  # the score of a place that no point has taken


class Tree(NamedTuple):
    points: np.ndarray  # float64 with whole numbers, so that products are exact
    rows: np.ndarray  # what tells two vectors apart
    ids: np.ndarray
    nodes: np.ndarray  # per node: centre, first point, last point + 1, first child, last child + 1
    radius: np.ndarray


def build(points: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> Tree:
    order = np.arange(len(points))
    nodes, radius, at = [[0, 0, len(points), 0, 0]], [], 0
    while at < len(nodes):
        centre, a, b, _, _ = nodes[at]
        own = points[order[a:b]]
        far = np.linalg.norm(own - points[centre if at else order[a]], axis=1)
        nodes[at][0] = centre if at else int(order[a])
        radius.append(float(far.max()))
        if b - a > LEAF and radius[-1] > 0:
            child, centres = np.zeros(b - a, np.int64), [nodes[at][0]]
            while len(centres) < FAN and far.max() > radius[-1] / 2:
                nearest = int(far.argmax())
                centres.append(int(order[a + nearest]))
                distance = np.linalg.norm(own - own[nearest], axis=1)
                child[distance < far] = len(centres) - 1
                far = np.minimum(far, distance)
            order[a:b] = order[a:b][np.argsort(child, kind="stable")]
            ends = a + np.cumsum(np.bincount(child, minlength=len(centres)))
            nodes[at][3:] = [len(nodes), len(nodes) + len(centres)]
            nodes += [[c, int(s), int(e), 0, 0] for c, s, e in zip(centres, [a, *ends[:-1]], ends)]
        at += 1
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    table = np.array(nodes, np.int64)
    table[:, 0] = place[table[:, 0]]
    return Tree(points[order], rows[order], ids[order], table, np.array(radius))


def search(queries: Tree, data: Tree, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The k largest scores of every query point, ties to the smaller id, and
    the places of their points; -1 where there are fewer.  floor is a score
    that each query's kth best is known to reach."""
    score = np.full((len(queries.points), k), NONE)
    found = np.full((len(queries.points), k), -1)
    centres, norms = data.points[data.nodes[:, 0]], np.linalg.norm(data.points[data.nodes[:, 0]], axis=1)
    inner = data.nodes[:, 4] > data.nodes[:, 3]
    asked, held = queries.points, data.points
    if np.linalg.norm(asked, axis=1).max() * np.linalg.norm(held, axis=1).max() >= 2**53:
        asked, held = asked.astype(np.int64), held.astype(np.int64)
    floor = floor - 1e-6 * (1 + np.abs(floor))

    def near(q: int, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nodes that may hold a better point for a query below q, best first."""
        c, a, b = queries.nodes[q, :3]
        point, r = queries.points[c], queries.radius[q]
        most = centres[nodes] @ point + r * norms[nodes] + data.radius[nodes] * (np.linalg.norm(point) + r)
        worst = np.maximum(score[a:b, -1], floor[a:b]).min()
        kept = np.flatnonzero(most >= worst - 1e-6 * (1 + abs(worst)))
        kept = kept[np.argsort(-most[kept], kind="stable")]
        return nodes[kept], most[kept]

    def opened(nodes: np.ndarray) -> np.ndarray:
        deep = nodes[inner[nodes]]
        return np.concatenate([nodes[~inner[nodes]], *(np.arange(*data.nodes[n, 3:]) for n in deep)]).astype(np.int64)

    stack = [(0, np.zeros(1, np.int64))]
    while stack:
        q, nodes = stack.pop()
        nodes, _ = near(q, nodes)
        if not len(nodes):
            continue
        _, a, b, child, last = queries.nodes[q]
        if last > child:
            below = opened(nodes)
            stack += [(c, below) for c in range(child, last)]
            continue
        while inner[nodes].any():
            nodes, _ = near(q, opened(nodes))
        while len(nodes):
            ends = np.cumsum(data.nodes[nodes, 2] - data.nodes[nodes, 1])
            some = max(1, int(np.searchsorted(ends, BLOCK // (b - a), "right")))
            at = np.concatenate([np.arange(*data.nodes[n, 1:3]) for n in nodes[:some]])
            reached = asked[a:b] @ held[at].T
            query, place = np.nonzero(reached >= np.maximum(score[a:b, -1], floor[a:b])[:, None])
            # a tie with the kth best counts only with a smaller id
            last = np.where(found[a:b, -1] < 0, np.iinfo(np.int64).max, data.ids[found[a:b, -1]])
            better = (reached[query, place] > score[a + query, -1]) | (data.ids[at[place]] <= last[query])
            better &= queries.rows[a + query] != data.rows[at[place]]
            query, place = query[better], place[better]
            # what was found before and now, best first within each query
            old, nth = np.nonzero(found[a:b] >= 0)
            of = np.concatenate([old, query])
            reached = np.concatenate([score[a + old, nth], reached[query, place].astype(np.int64)])
            places = np.concatenate([found[a + old, nth], at[place]])
            order = np.lexsort((data.rows[places], data.ids[places], -reached, of))
            nth = np.arange(len(of)) - np.searchsorted(of[order], of[order])
            order, nth = order[nth < k], nth[nth < k]
            score[a + of[order], nth], found[a + of[order], nth] = reached[order], places[order]
            nodes, _ = near(q, nodes[some:])
    return score, found
