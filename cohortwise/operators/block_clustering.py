"""K-means and silhouette on a bounded number of vectors in memory, the kernels of the distributed forms."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np

MOST_ITERATIONS = 300
TOLERANCE = 1e-12
ZERO = 1e-9
_MASK64 = np.uint64(0xFFFFFFFFFFFFFFFF)


def _splitmix(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        z = (x + np.uint64(0x9E3779B97F4A7C15)) & _MASK64
        z = ((z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)) & _MASK64
        z = ((z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)) & _MASK64
        return z ^ (z >> np.uint64(31))


def uniform(ids: np.ndarray, salt: int) -> np.ndarray:
    """Deterministic uniforms in (0, 1) from record ids and a salt."""
    with np.errstate(over="ignore"):
        mixed = _splitmix(ids.astype(np.int64).view(np.uint64) ^ _splitmix(
            np.array([salt], dtype=np.uint64)))
    return ((mixed >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def _sqdist(x: np.ndarray, c: np.ndarray, norms: np.ndarray | None = None) -> np.ndarray:
    norms = (x * x).sum(1) if norms is None else norms
    d = norms[:, None] - 2.0 * (x @ c.T) + (c * c).sum(1)[None, :]
    return np.maximum(d, 0.0)


def _seed_salt(seed: int, run: int, rnd: int) -> int:
    return (seed * 1_000_003 + run * 1_009 + rnd) & 0x7FFFFFFFFFFFFFFF


def _distances(x: np.ndarray, centres: np.ndarray, norms: np.ndarray | None = None) -> np.ndarray:
    """Squared distances; those that are only rounding errors are 0. ``norms`` are the squared lengths of ``x``, if known."""
    norms = (x * x).sum(1) if norms is None else norms
    found = _sqdist(x, centres, norms)
    found[found < ZERO * (1.0 + norms)[:, None]] = 0.0
    return found


def distance_sums(x: np.ndarray, y: np.ndarray, members: np.ndarray, tile: int = 500) -> np.ndarray:
    """For every row of ``x``, its summed Euclidean distances to the rows of ``y`` in each column of the 0/1 matrix ``members``.

    Distances are computed in tiles that stay in the processor's cache. A tile's products need only the
    columns that both of its sides use, which leaves out most levels of a wide one-hot vector.
    With all three in single precision, so are the distances, in about half the time.
    """
    sums = np.zeros((len(x), members.shape[1]))
    rights = [(t, y[t:t + tile], (y[t:t + tile] ** 2).sum(1), y[t:t + tile].any(0)) for t in range(0, len(y), tile)]
    for s in range(0, len(x), tile):
        left = x[s:s + tile]
        norms, used = (left * left).sum(1)[:, None], left.any(0)
        rounding = (1e-12 if x.dtype == np.float64 else 1e-6) * (1.0 + norms)
        for t, right, squares, also in rights:
            shared = np.flatnonzero(used & also)
            found = np.hstack([-2.0 * left[:, shared], norms, np.ones_like(norms)]) @ np.vstack(
                [right[:, shared].T, np.ones_like(squares), squares])
            found *= found > rounding
            sums[s:s + tile] += np.sqrt(found, out=found) @ members[t:t + tile]
    return sums


def silhouettes(sums: np.ndarray, own: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Silhouettes of records in the clusters ``own``, from their summed distances to each cluster and the cluster sizes.

    Singletons count as 0, and so does every record where no other cluster has members.
    """
    rows = np.arange(len(sums))
    within = sums[rows, own] / np.maximum(sizes[own] - 1, 1)
    means = np.where(sizes > 0, sums / np.maximum(sizes, 1), np.inf)
    means[rows, own] = np.inf
    other = means.min(1)
    largest = np.maximum(within, other)
    valid = (sizes[own] > 1) & (largest > 0) & np.isfinite(other)
    return np.where(valid, np.where(valid, other - within, 0.0) / np.where(valid, largest, 1.0), 0.0)


def _sums(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Per cluster of the nearest records: their number, squared distances and sum."""
    distances = _distances(x, centres)
    labels = distances.argmin(1)
    assign = np.zeros((len(x), len(centres)))
    assign[np.arange(len(x)), labels] = 1.0
    return np.column_stack([assign.sum(0), np.bincount(labels, distances.min(1), len(centres)), assign.T @ x])


def _next_centres(centres: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, bool]:
    """Cluster means, where an empty cluster keeps its centre, and whether any centre moved."""
    sizes = sums[:, :1]
    found = np.where(sizes > 0, sums[:, 2:] / np.maximum(sizes, 1), centres)
    return found, ((found - centres) ** 2).sum(1).max() > TOLERANCE * (1.0 + (centres ** 2).sum(1).max())


def descend(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Lloyd iterations until no centre moves: the centres, each record's cluster, and how many distances were computed.

    Every record keeps an upper bound for the distance to its own centre and a lower bound for
    that to any other. Both widen by how far the centres move, and only records whose
    bounds meet are compared with the centres again (Hamerly's use of the triangle inequality).
    """
    k, rows = len(centres), np.arange(len(x))
    norms = (x * x).sum(1)
    slack = 1e-6 * (1.0 + np.sqrt(norms.max(initial=0.0)))  # more than the rounding error of a distance

    def nearest(which: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        found = _distances(x[which], centres, norms[which])
        own = found.argmin(1)
        upper = found[rows[:len(own)], own]
        found[rows[:len(own)], own] = np.inf
        return own, np.sqrt(upper), np.sqrt(found.min(1))

    labels, upper, lower = nearest(slice(None))
    computed, clusters = len(x) * k, np.eye(k)
    sizes, sums = clusters[labels].sum(0), clusters[labels].T @ x
    for _ in range(MOST_ITERATIONS):
        moved_to, moved = _next_centres(centres, np.column_stack([sizes, np.zeros(k), sums]))
        shift = np.sqrt(((moved_to - centres) ** 2).sum(1))
        centres = moved_to
        if not moved:
            break
        upper += shift[labels]
        lower -= shift.max()
        between = np.sqrt(_sqdist(centres, centres))
        np.fill_diagonal(between, np.inf)
        unsure = np.flatnonzero(upper + slack >= np.maximum(lower, between.min(1)[labels] / 2))
        if len(unsure):
            before = labels[unsure]
            labels[unsure], upper[unsure], lower[unsure] = nearest(unsure)
            computed += len(unsure) * k
            left = labels[unsure] != before
            change = clusters[labels[unsure][left]] - clusters[before[left]]
            sizes += change.sum(0)
            sums += change.T @ x[unsure[left]]
    return centres, labels, computed


def _spread_starts(x: np.ndarray, ids: np.ndarray, k: int, start: int, seed: int) -> np.ndarray:
    """k-means++ centres: each next one drawn with a chance in proportion to the squared distance from those before."""
    centres = x[[np.argmax(uniform(ids, _seed_salt(seed, start, 0)))]]
    norms, weight = (x * x).sum(1), np.full(len(x), np.inf)
    while len(centres) < k:
        weight = np.minimum(weight, _distances(x, centres[-1:], norms)[:, 0])
        with np.errstate(divide="ignore"):
            key = np.where(weight > 0, np.log(uniform(ids, _seed_salt(seed, start, len(centres)))) / weight, -np.inf)
        centres = np.vstack([centres, x[[np.argmax(key)]]])
    return centres


def cluster_block(x: np.ndarray, ids: np.ndarray, k: int, starts: Iterable[int], seed: int) -> tuple[np.ndarray, int, float]:
    """The best of some numbered k-means++ starts: its centres, how many clusters are empty, and its inertia.

    With fewer different vectors than ``k``, some centres repeat.
    """
    best, least = None, (np.inf, np.inf)
    for start in starts:
        centres, _, _ = descend(x, _spread_starts(x, ids, k, start, seed))
        sums = _sums(x, centres)
        # A start with an empty cluster wins only if every start has one.
        score = ((sums[:, 0] == 0).sum(), sums[:, 1].sum())
        if score < least:
            best, least = centres, score
    return best, *least


def mean_silhouettes(x: np.ndarray, labellings: list[np.ndarray]) -> list[float]:
    """Mean silhouette of each labelling, with plain Euclidean distance; every distance is computed once for all of them.

    Singletons count as 0, and so does a labelling with nothing to compare.
    """
    labellings = [np.unique(labels, return_inverse=True)[1] for labels in labellings]
    members = [np.eye(labels.max(initial=0) + 1)[labels] for labels in labellings]
    ends = np.cumsum([member.shape[1] for member in members])
    parts = np.split(distance_sums(x, x, np.hstack(members)), ends[:-1], axis=1)
    return [float(silhouettes(part, labels, np.bincount(labels)).mean()) for part, labels in zip(parts, labellings, strict=True)]
