"""Spherical-cap filters from random product codes (Becker, Ducas, Gama and Laarhoven, 2016).

A filter is a direction, and a unit vector passes it if its projection exceeds a threshold. Given a
large number of narrow filters, similar vectors often collide and unrelated ones almost never do.
A product code makes this efficient: the space is randomly split into a few orthogonal blocks, and
each direction concatenates one codeword per block. All caps therefore have the same size, and the
directions above the threshold can be enumerated from the codeword scores alone.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np

from kitchenstars.llm.characters import sizes_to_offsets, mix64

MAX_BLOCK_SIZE = 512
# Expected number of filters a vector passes per code.
FILTERS_PER_CODE = 1.5
# Expected number of unrelated vectors a vector collides with per filter it passes.
FALSE_POSITIVES_PER_FILTER = 0.03
# Lower-dimensional vectors are embedded in this dimension so that every block is large enough.
MIN_DIMENSION = 32
CALIBRATION_PAIRS = 3000


@dataclass(frozen=True)
class CapFilters:
    """Independent product codes of ``blocks`` blocks with ``block_size`` codewords each."""

    dimension: int
    codes: int
    blocks: int
    block_size: int
    threshold: float
    seed: int

    @classmethod
    def design(
        cls,
        num_vectors: int,
        dimension: int,
        cosine: float,
        recall: float,
        seed: int = 0,
    ) -> CapFilters:
        """Tune filters so that a pair at similarity ``cosine`` collides with probability ``recall``.

        Code size grows with ``num_vectors`` to keep false positives per vector constant. The number
        of codes is calibrated on simulated pairs. Because the codes are randomly rotated, the
        calibration holds for any pair at this similarity, and recall is higher for closer pairs.
        """
        target_filters = (
            max(num_vectors, MAX_BLOCK_SIZE)
            * FILTERS_PER_CODE
            / FALSE_POSITIVES_PER_FILTER
        )
        blocks = math.ceil(math.log(target_filters, MAX_BLOCK_SIZE))
        block_size = math.ceil(target_filters ** (1 / blocks))
        height = _cap_height(
            FILTERS_PER_CODE / block_size**blocks, max(dimension, MIN_DIMENSION)
        )
        single_code = cls(
            dimension, 1, blocks, block_size, height * math.sqrt(blocks), seed
        )
        num_codes = math.log1p(-recall) / math.log1p(
            -single_code._meeting_chance(cosine)
        )
        return replace(single_code, codes=math.ceil(num_codes))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened ids of the filters each vector passes, and per-vector offsets."""
        count, rows, ids = len(unit_vectors), [], []
        for code in range(self.codes):
            rng = np.random.default_rng([self.seed, self.dimension, code])
            scores = unit_vectors.astype(np.float32) @ self._codewords(rng)
            row, direction = self.list_decode(
                scores.reshape(count, self.blocks, self.block_size)
            )
            rows.append(row)
            ids.append(
                mix64(direction.view(np.uint64) + rng.integers(1 << 63, dtype="u8"))
            )
        rows = np.concatenate(rows)
        ids = np.concatenate(ids).view(np.int64)
        return ids[np.argsort(rows, kind="stable")], sizes_to_offsets(
            np.bincount(rows, minlength=count)
        )

    def list_decode(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return every row and direction whose block scores sum to at least the threshold.

        A codeword prefix is pruned if it cannot reach the threshold even with the maximum scores of
        the remaining blocks, so failing directions are never expanded.
        """
        max_scores = scores.max(axis=2)
        rows = np.flatnonzero(max_scores.sum(axis=1) >= self.threshold)
        directions = np.zeros(len(rows), np.int64)
        prefix_scores = np.zeros(len(rows), scores.dtype)
        for block in range(self.blocks):
            required = (
                self.threshold
                - prefix_scores
                - max_scores[rows, block + 1 :].sum(axis=1)
            )
            prefix_idx, codeword = np.nonzero(scores[rows, block] >= required[:, None])
            rows = rows[prefix_idx]
            directions = directions[prefix_idx] * self.block_size + codeword
            prefix_scores = prefix_scores[prefix_idx] + scores[rows, block, codeword]
        return rows, directions

    def _codewords(self, rng: np.random.Generator) -> np.ndarray:
        """Sample unit codewords from random orthogonal subspaces, as columns ordered by block."""
        padded_dim = max(self.dimension, MIN_DIMENSION)
        rotation, _ = np.linalg.qr(rng.standard_normal((padded_dim, padded_dim)))
        blocks = [
            basis
            @ normalize_rows(rng.standard_normal((self.block_size, basis.shape[1]))).T
            for basis in np.array_split(rotation[: self.dimension], self.blocks, axis=1)
        ]
        return np.hstack(blocks).astype(np.float32)

    def _meeting_chance(self, cosine: float) -> float:
        """Conservatively estimate the collision probability of a pair at this cosine similarity."""
        padded_dim = max(self.dimension, MIN_DIMENSION)
        left, noise = np.random.default_rng(self.seed).normal(
            size=(2, CALIBRATION_PAIRS, padded_dim)
        )
        left = normalize_rows(left)
        orthogonal = normalize_rows(
            noise - left * (noise * left).sum(axis=1, keepdims=True)
        )

        def get_filter_ids(unit_vectors: np.ndarray) -> list[set[int]]:
            ids, offsets = replace(self, dimension=padded_dim).decode(unit_vectors)
            return [set(row_ids.tolist()) for row_ids in np.split(ids, offsets[1:-1])]

        right = cosine * left + math.sqrt(1 - cosine**2) * orthogonal
        collisions = sum(
            bool(a & b) for a, b in zip(get_filter_ids(left), get_filter_ids(right))
        )
        if collisions < 10:
            raise ValueError(
                f"a cosine of {cosine} is too low to be found by these filters"
            )
        return (collisions - 2 * math.sqrt(collisions)) / CALIBRATION_PAIRS


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _cap_height(fraction: float, dimension: int) -> float:
    """Return the projection threshold exceeded by the given fraction of all unit vectors."""
    heights = np.linspace(1, -1, 20_001)
    tail_mass = np.cumsum((1 - heights**2) ** ((dimension - 3) / 2))
    return float(np.interp(fraction * tail_mass[-1], tail_mass, heights))
