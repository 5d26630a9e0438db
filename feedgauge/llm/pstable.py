"""P-stable LSH tables (Datar et al. 2004) with query-directed multi-probing (Lv et al. 2007)."""

import heapq
from dataclasses import dataclass

import numpy as np

MAX_HASHES = 32

# Number of candidate perturbations a query ranks for each bucket it probes.
PERTURBATION_SURPLUS = 3


@dataclass(frozen=True)
class PStableTables:
    """LSH tables that each key buckets on `hashes` Gaussian projections, binned into `width` slots.

    With `hashes=0`, all vectors of the same dimension share one bucket and the search is exact.
    """

    tables: int = 1
    hashes: int = 0
    width: float = 1.0
    probes: int = 1
    seed: int = 0

    def home_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket in every table."""
        return self._locate(vectors)[0]

    def probed_buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets most likely to hold neighbours, best first, per vector and table.

        A perturbation shifts some projections into an adjacent slot. Its score is the sum of
        squared distances from the query to the slot boundaries it crosses, and lower scores are
        more likely to find a neighbour.
        """
        buckets, slot_offsets, coefficients = self._locate(vectors)
        distances = np.minimum(slot_offsets, 1 - slot_offsets)
        nearest_first = np.argsort(distances, axis=2)
        distances = np.take_along_axis(distances, nearest_first, axis=2)
        deltas = np.take_along_axis(
            np.where(slot_offsets < 0.5, -coefficients, coefficients),
            nearest_first,
            axis=2,
        )
        distances = np.concatenate([distances, 1 - distances[..., ::-1]], axis=2)
        deltas = np.concatenate([deltas, -deltas[..., ::-1]], axis=2)

        perturbations = generate_perturbations(
            self.hashes, PERTURBATION_SURPLUS * self.probes
        )
        best_indices = np.argsort(
            distances**2 @ perturbations.T, axis=2, kind="stable"
        )[..., : self.probes]
        return buckets[..., None] + np.take_along_axis(
            deltas @ perturbations.T, best_indices, axis=2
        )

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return bucket ids, fractional offsets within slots, and the bucket id delta per slot."""
        num_vectors, dimensions = vectors.shape
        rng = np.random.default_rng([self.seed, dimensions])
        shape = (self.tables, self.hashes)
        salts = rng.integers(2**63, size=self.tables)
        coefficients = rng.integers(2**63, size=shape)
        directions = rng.standard_normal((dimensions, self.tables * self.hashes))
        projections = (vectors @ directions).reshape(num_vectors, *shape) / self.width
        projections = np.clip(
            np.nan_to_num(projections + rng.random(shape)), -(2**62), 2**62
        )
        slots = np.floor(projections)
        return (
            salts + (slots.astype(np.int64) * coefficients).sum(axis=2),
            projections - slots,
            coefficients,
        )


def generate_perturbations(num_hashes: int, count: int) -> np.ndarray:
    """Return up to `count` perturbation sets with the lowest expected scores, as 0/1 rows.

    The `2 * num_hashes` slot boundaries are indexed from nearest to farthest, so mirrored indices
    belong to the same projection and are mutually exclusive. The empty set comes first.
    """
    rank = np.arange(1, num_hashes + 1)
    near_scores = rank * (rank + 1) / (4 * (num_hashes + 1) * (num_hashes + 2))
    expected_scores = [*near_scores, *(1 - rank / (num_hashes + 1) + near_scores)[::-1]]
    num_boundaries = len(expected_scores)
    perturbations: list[tuple[int, ...]] = [()]
    heap = [(expected_scores[0], (0,))] if num_hashes else []
    while heap and len(perturbations) < count:
        score, perturbation = heapq.heappop(heap)
        *rest, last = perturbation
        is_valid = num_boundaries - 1 - last not in rest
        if is_valid:
            perturbations.append(perturbation)
        if last + 1 < num_boundaries:
            heapq.heappush(
                heap,
                (
                    score - expected_scores[last] + expected_scores[last + 1],
                    (*rest, last + 1),
                ),
            )
            if is_valid:
                heapq.heappush(
                    heap, (score + expected_scores[last + 1], (*perturbation, last + 1))
                )
    matrix = np.zeros((len(perturbations), num_boundaries), np.int64)
    for row, perturbation in zip(matrix, perturbations):
        row[list(perturbation)] = 1
    return matrix
