"""LSH tables based on p-stable projections, with multi-probe query sequences.

Each hash function is floor((dot(a, x) + b) / w) with Gaussian a (Datar et al., 2004), and a bucket
combines the slots of several functions. A neighbour outside the query's bucket is most likely in an
adjacent slot whose boundary is close to the query, so buckets are probed in order of the sum of
squared distances to the boundaries crossed (Lv et al., 2007).

These functions target Euclidean distance. Maximum inner product search reduces to that by adding a
coordinate that puts all vectors on one sphere and is zero for queries (Bachrach et al., 2014).
"""

from dataclasses import dataclass, replace
from heapq import heappop, heappush

import numpy as np

MAX_HASH_FUNCTIONS = 24
# Slot width as a multiple of the typical query-to-neighbour distance, and the minimum slot width.
RELATIVE_WIDTH, LEAST_WIDTH = 2.5, 1e-3


@dataclass(frozen=True)
class HashTables:
    """LSH parameters, indexed by table and hash function.

    With no hash functions there is a single bucket, and search is exact.
    """

    radius: float
    projections: np.ndarray
    offsets: np.ndarray
    multipliers: np.ndarray
    # Each row is a mask of slot boundaries to cross, with columns ordered nearest to farthest.
    perturbations: np.ndarray
    probes: int

    @classmethod
    def draw(
        cls,
        dimensions: int,
        radius: float,
        shape: tuple[int, int],
        width: float,
        probes_per_table: int,
        seed: int,
    ) -> "HashTables":
        """Generate random hash tables, where ``shape`` is (tables, hash functions per table)."""
        rng = np.random.default_rng(seed)
        perturbations = _perturbation_sets(shape[1], probes_per_table)
        return cls(
            radius=radius,
            projections=rng.standard_normal((dimensions + 1, *shape)) / width,
            offsets=rng.random(shape),
            multipliers=rng.integers(2**63, size=shape),
            perturbations=perturbations,
            probes=shape[0] * len(perturbations),
        )

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket key in every table."""
        return self._keys(self._positions(augment_vectors(vectors, self.radius)))

    def probe_sequences(self, queries: np.ndarray) -> np.ndarray:
        """Return the buckets each query probes across all tables, most promising first."""
        positions = self._positions(augment_queries(queries))
        fractions = positions - np.floor(positions)
        distances = np.concatenate((fractions, 1 - fractions), axis=2)
        boundary_order = distances.argsort(axis=2)
        key_deltas = np.concatenate((-self.multipliers, self.multipliers), axis=1)[None]
        shifts = (
            np.take_along_axis(key_deltas, boundary_order, 2) @ self.perturbations.T
        )
        costs = (
            np.take_along_axis(distances, boundary_order, 2) ** 2 @ self.perturbations.T
        )
        keys = (self._keys(positions)[:, :, None] + shifts).reshape(len(queries), -1)
        order = costs.reshape(len(queries), -1).argsort(axis=1, kind="stable")
        return np.take_along_axis(keys, order[:, : self.probes], 1)

    def _positions(self, points: np.ndarray) -> np.ndarray:
        return np.tensordot(points, self.projections, 1) + self.offsets

    def _keys(self, positions: np.ndarray) -> np.ndarray:
        """Hash the slots linearly, so that crossing a boundary adds or subtracts a multiplier."""
        slots = np.floor(positions).astype(np.int64)
        return (slots * self.multipliers).sum(axis=2) + np.arange(len(self.multipliers))


def fit_tables(
    queries: np.ndarray,
    neighbours: list[np.ndarray],
    radius: float,
    num_tables: int,
    probes_per_table: int,
    recall: float,
    seed: int,
) -> HashTables:
    """Return the most selective tables that reach the target ``recall``, with the fewest probes."""
    pairs = zip(augment_queries(queries), neighbours)
    distances = np.concatenate(
        [np.linalg.norm(augment_vectors(n, radius) - q, axis=1) for q, n in pairs]
    )
    width = max(LEAST_WIDTH, RELATIVE_WIDTH * np.quantile(distances, recall))
    for num_functions in range(MAX_HASH_FUNCTIONS, 0, -1):
        shape = (num_tables, num_functions)
        candidate = HashTables.draw(
            queries.shape[1], radius, shape, width, probes_per_table, seed
        )
        sequences = zip(candidate.probe_sequences(queries), neighbours)
        probes_needed = np.concatenate(
            [_probes_to_first_hit(s, candidate.buckets(n)) for s, n in sequences]
        )
        if (
            probes := int(np.quantile(probes_needed, recall, method="higher"))
        ) <= candidate.probes:
            return replace(candidate, probes=max(probes, num_tables))
    return single_bucket_tables(queries.shape[1])


def single_bucket_tables(dimensions: int) -> HashTables:
    return HashTables.draw(dimensions, 1.0, (1, 0), 1.0, 1, 0)


def augment_vectors(vectors: np.ndarray, radius: float) -> np.ndarray:
    scaled = vectors / radius
    return np.column_stack(
        (scaled, np.sqrt(np.maximum(0, 1 - (scaled**2).sum(axis=1))))
    )


def augment_queries(queries: np.ndarray) -> np.ndarray:
    scaled = queries / np.abs(queries).max(axis=1, keepdims=True)
    return np.pad(
        scaled / np.linalg.norm(scaled, axis=1, keepdims=True), ((0, 0), (0, 1))
    )


def _probes_to_first_hit(sequence: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Return the number of probes needed to find each vector, or ``len(sequence) + 1`` if missed."""
    order = sequence.argsort()
    indices = order[np.searchsorted(sequence, buckets, sorter=order) % len(order)]
    return np.where(sequence[indices] == buckets, indices, len(order)).min(axis=1) + 1


def _perturbation_sets(num_functions: int, max_sets: int) -> np.ndarray:
    """Generate the perturbation sets with the lowest expected cost, using shift and expand steps.

    The j-th nearest and j-th farthest boundaries belong to the same slot, so no set can cross both.
    """
    num_boundaries = 2 * num_functions
    ranks = np.arange(1, num_functions + 1)
    near_costs = ranks * (ranks + 1) / (4 * (num_functions + 1) * (num_functions + 2))
    expected_costs = [
        *near_costs,
        *(1 - ranks / (num_functions + 1) + near_costs)[::-1],
    ]
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))] if num_functions else []
    while heap and len(valid_sets) < max_sets:
        cost, crossed = heappop(heap)
        if all(num_boundaries - 1 - boundary not in crossed for boundary in crossed):
            valid_sets.append(crossed)
        if (next_boundary := crossed[-1] + 1) < num_boundaries:
            cost += expected_costs[next_boundary]
            heappush(heap, (cost, (*crossed, next_boundary)))
            heappush(
                heap,
                (cost - expected_costs[crossed[-1]], (*crossed[:-1], next_boundary)),
            )
    return np.array(
        [
            [boundary in crossed for boundary in range(num_boundaries)]
            for crossed in valid_sets
        ],
        np.int64,
    )
