"""A pruned neighbour graph over one shard of vectors, searched by beam.

Nearness is the inner product.  One more coordinate gives all vectors the same
length, so the largest inner product with a query is also the least distance,
and the graph can be built by distance.

Vectors join the graph in growing batches.  A beam search from the vector finds
its surroundings.  Of these, an edge goes to the nearest one, which then removes
all that lie clearly closer to it than to the new vector, and so on.  What
remains are few edges in different directions.  Edges go both ways, and a vector
with too many is pruned again.
"""

from __future__ import annotations

import numpy as np

EDGES = 32          # most edges of a vector
BEAM = 96           # vectors a search keeps in view
RELAX = 1.2         # by how much closer a neighbour must be to remove another
BATCH = 512         # vectors or queries handled at once
ENTRIES = 128       # random vectors where searches start


def _level(vectors: np.ndarray) -> np.ndarray:
    """The vectors with a coordinate more, all of the length of the longest; scaled to 1."""
    squares = (vectors ** 2).sum(axis=1)
    longest = squares.max()
    return (np.column_stack([vectors, np.sqrt(np.maximum(longest - squares, 0))]) / np.sqrt(longest)).astype(np.float32)


def beam_search(points: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the best nodes found and their products with it, best first.

    ``edges`` holds each node's neighbours, -1 where there are fewer.  All queries
    take one step at a time: look at the neighbours of the best node not yet used.
    """
    rows = np.arange(len(queries))[:, None]
    near = queries @ points[entries].T
    order = np.argsort(-near, axis=1)[:, :beam]
    nodes, near = entries[order], np.take_along_axis(near, order, axis=1)
    short = beam - nodes.shape[1]
    if short > 0:
        nodes = np.pad(nodes, ((0, 0), (0, short)), constant_values=-1)
        near = np.pad(near, ((0, 0), (0, short)), constant_values=-np.inf)
    used = nodes < 0
    seen = np.zeros((len(queries), len(points) + 1), bool)  # the last column stands for "no node"
    seen[rows, entries[None, :]] = True
    seen[:, -1] = True
    active = np.arange(len(queries))
    while len(active):
        pick = np.argmin(used[active], axis=1)
        open_ = ~used[active, pick]
        active, pick = active[open_], pick[open_]
        if not len(active):
            break
        used[active, pick] = True
        found = edges[nodes[active, pick]]
        known = seen[active[:, None], found]
        seen[active[:, None], found] = True
        product = np.matmul(points[found], queries[active][:, :, None])[:, :, 0]
        product[known] = -np.inf
        all_near = np.concatenate([near[active], product], axis=1)
        keep = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
        near[active] = np.take_along_axis(all_near, keep, axis=1)
        nodes[active] = np.take_along_axis(np.concatenate([nodes[active], found], axis=1), keep, axis=1)
        done = np.concatenate([used[active], known], axis=1)
        used[active] = np.take_along_axis(done, keep, axis=1)
    return nodes, near


def prune(points: np.ndarray, owners: np.ndarray, options: np.ndarray) -> np.ndarray:
    """Up to EDGES diverse neighbours for each owner out of its ``options`` (-1: none)."""
    options = np.sort(options, axis=1)
    options[:, 1:][options[:, 1:] == options[:, :-1]] = -1
    options[options == owners[:, None]] = -1
    apart = 1 - np.matmul(points[options], points[owners][:, :, None])[:, :, 0]
    apart[options < 0] = np.inf
    order = np.argsort(apart, axis=1, kind="stable")
    options, apart = np.take_along_axis(options, order, axis=1), np.take_along_axis(apart, order, axis=1)
    vectors = points[options]
    between = 1 - np.matmul(vectors, vectors.transpose(0, 2, 1))
    left, rows = np.isfinite(apart), np.arange(len(owners))
    kept = np.full((len(owners), EDGES), -1)
    for slot in range(EDGES):
        best = np.argmax(left, axis=1)
        some = left[rows, best]
        if not some.any():
            break
        kept[some, slot] = options[rows, best][some]
        # Squared distances are compared, so the factor is squared too.
        left &= (RELAX ** 2 * between[rows, best] > apart) | ~some[:, None]
        left[rows, best] = False
    return kept


def _add_back(points: np.ndarray, edges: np.ndarray, owners: np.ndarray) -> None:
    """Add the edges that lead back to ``owners``, pruning where there are too many."""
    source, target = np.repeat(owners, EDGES), edges[owners].ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.argsort(target, kind="stable")
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    # Nodes with many new edges take them in portions, so that no row gets long.
    for start in range(0, counts.max(initial=0), EDGES):
        more = np.flatnonzero(counts > start)
        place = first[more][:, None] + start + np.arange(EDGES)
        valid = place < (first + counts)[more][:, None]
        new = np.where(valid, source[np.minimum(place, len(source) - 1)], -1)
        for part in range(0, len(more), BATCH):
            at = nodes[more[part:part + BATCH]]
            both = np.concatenate([edges[at], new[part:part + BATCH]], axis=1)
            full = (both >= 0).sum(axis=1) > EDGES
            if full.any():
                edges[at[full]] = prune(points, at[full], both[full])
            edges[at[~full]] = -np.sort(-both[~full], axis=1)[:, :EDGES]


def _unreached(edges: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """One more entry for each part of the graph that searches cannot reach so far."""
    reached = np.zeros(len(edges) + 1, bool)
    reached[-1] = True
    extra, front = [], entries
    while True:
        while len(front):
            reached[front] = True
            front = np.unique(edges[front])
            front = front[~reached[front]]
        left = np.flatnonzero(~reached)
        if not len(left):
            return np.array(extra, np.int64)
        extra.append(left[0])
        front = left[:1]


def build_graph(vectors: np.ndarray, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Edges of the graph over ``vectors`` and the nodes where searches start."""
    points, n = _level(vectors), len(vectors)
    edges = np.full((n, EDGES), -1)
    order = np.random.default_rng(seed).permutation(n)
    entries, done = order[:ENTRIES], 1
    while done < n:
        new = order[done:done + min(BATCH, done)]
        nodes, _ = beam_search(points, edges, entries[:done], points[new], BEAM)
        edges[new] = prune(points, new, nodes)
        _add_back(points, edges, new)
        done += len(new)
    return edges, np.concatenate([entries, _unreached(edges, entries)])


def search(vectors: np.ndarray, edges: np.ndarray, entries: np.ndarray, queries: np.ndarray,
           nearest: int) -> np.ndarray:
    """The nodes with the largest inner products found for each query (-1: none left)."""
    points = vectors.astype(np.float32)
    parts = [beam_search(points, edges, entries, queries[i:i + BATCH].astype(np.float32), max(BEAM, 2 * nearest))[0]
             for i in range(0, len(queries), BATCH)]
    return np.concatenate(parts)[:, :nearest]
