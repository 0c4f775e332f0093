"""SetSketch (Ertl, 2021): a mergeable sketch of a few hundred 16-bit registers for LSH and similarity estimation.

Each element generates exponentially spaced points, each assigned to a random register. A register stores its minimum
point, quantised to a power of the base. The register collision rate of two sets approximates their Jaccard similarity.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from riskweave.llm.arrays import GOLDEN_RATIO_64, mix64, uniform

_MAX_REGISTER_VALUE = np.iinfo(np.uint16).max
_GRID = np.linspace(0, 1, 51)


@dataclass(frozen=True)
class SetSketch:
    """A sketch of ``bands`` LSH bands of ``rows`` registers. The default miss rate at similarity 0.8 is about 1e-6."""

    bands: int = 60
    rows: int = 7
    base: float = 1.001
    rate: float = 20.0

    @property
    def size(self) -> int:
        """The number of registers."""
        return self.bands * self.rows

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity have no matching band."""
        return (1 - similarity**self.rows) ** self.bands

    def registers(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Compute one row of registers per set of 64-bit hashes. The element-wise maximum of rows gives their union."""
        minima = np.full((len(sets), self.size), np.inf)
        items = np.concatenate(sets)
        set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
        latest, n_drawn = np.zeros(len(items)), 0
        while len(items):
            steps = np.arange(n_drawn + 1, n_drawn + 2 + n_drawn // 4, dtype=np.uint64)
            hashes = mix64(items + (steps * GOLDEN_RATIO_64)[:, None])
            points = latest - np.log(uniform(hashes)).cumsum(axis=0)
            register_indices = ((hashes & 0xFFFFFF) * self.size >> 24).view(
                np.int64
            ) + set_ids * self.size
            np.minimum.at(
                minima.reshape(-1), register_indices.reshape(-1), points.reshape(-1)
            )
            # Points increase monotonically, so drop an element once it can no longer update any register of its set.
            active = points[-1] < minima.max(axis=1)[set_ids]
            items = items[active]
            set_ids = set_ids[active]
            latest = points[-1][active]
            n_drawn = n_drawn + len(steps)
        levels = 1 - np.log(minima / (self.rate * self.size)) / np.log(self.base)
        return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype(np.uint16)

    def band_keys(self, registers: np.ndarray) -> np.ndarray:
        """Return one hash per LSH band for each row of registers."""
        banded = registers.reshape(len(registers), self.bands, self.rows)
        keys = np.arange(1, self.bands + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        for row in range(self.rows):
            keys = mix64(keys + banded[:, :, row])
        return keys.view(np.int64)

    def log_likelihood(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        similarities: np.ndarray,
    ) -> np.ndarray:
        """Return each similarity's log-likelihood per candidate, given the higher, lower and equal register counts."""
        higher, lower = (
            np.count_nonzero(mask, axis=1)[:, None]
            for mask in (query > candidates, query < candidates)
        )
        fraction = (query_size / (query_size + sizes))[:, None]
        query_only = fraction - (1 - fraction) * similarities
        candidate_only = 1 - fraction - fraction * similarities

        def to_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
            return np.maximum(
                -np.log1p(-exclusive_fraction * (1 - 1 / self.base))
                / np.log(self.base),
                1e-12,
            )

        p_higher = to_probability(query_only)
        p_lower = to_probability(candidate_only)
        p_equal = np.maximum(1 - p_higher - p_lower, 1e-12)
        log_lik = (
            higher * np.log(p_higher)
            + lower * np.log(p_lower)
            + (self.size - higher - lower) * np.log(p_equal)
        )
        # Jaccard similarity cannot exceed the ratio of the smaller set size to the larger.
        return np.where(
            np.minimum(query_only, candidate_only) < -1e-9, -np.inf, log_lik
        )

    def estimate(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum-likelihood similarity to each candidate set, in steps of 0.02."""
        return _GRID[
            self.log_likelihood(query, query_size, candidates, sizes, _GRID).argmax(
                axis=1
            )
        ]

    def may_reach(
        self,
        query: np.ndarray,
        query_size: int,
        candidates: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ) -> np.ndarray:
        """Flag candidates that may meet the threshold under a likelihood-ratio test (miss rate about 1e-9)."""
        grid = np.concatenate(
            [np.linspace(0, threshold, 9)[:-1], np.linspace(threshold, 1, 4), [0.99]]
        )
        log_lik = self.log_likelihood(query, query_size, candidates, sizes, grid)
        return log_lik[:, grid >= threshold].max(axis=1) >= log_lik.max(axis=1) - 18
