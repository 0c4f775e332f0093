"""Best-fit-decreasing bin packing (Ding et al., "Fewer Truncations Improve Language Modeling", 2024).

Chunks of equal length are interchangeable, as are context windows with equal remaining capacity. The planner therefore
works from a histogram of chunk lengths and assigns whole ranges at a time, so the plan size depends on the window size
rather than the number of chunks.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple


class Placement(NamedTuple):
    """Assignment of ``count`` equal-length chunks, starting at chunk index ``first`` in descending length order.

    The chunks fill consecutive sequences starting at ``sequence``. Every sequence receives ``each`` contiguous chunks,
    starting at ``offset``.
    """

    length: int
    first: int
    count: int
    sequence: int
    each: int
    offset: int


class OpenWindows:
    """Ranges of open windows, grouped by remaining capacity and indexed by a max segment tree."""

    def __init__(self, window_size: int):
        self.leaves = 1 << window_size.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.runs: list[list[range]] = [[] for _ in range(window_size + 1)]

    def add(self, capacity: int, window_ids: range) -> None:
        """Register windows with the given remaining capacity. Full windows are ignored."""
        if capacity and window_ids:
            self.runs[capacity].append(window_ids)
            self._update(capacity)

    def take_tightest(self, length: int) -> tuple[int, range] | None:
        """Pop the best-fit ``(capacity, window_ids)`` for ``length``, or return None if no window has capacity."""
        if self.largest[1] < length:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < length)
        capacity = node - self.leaves
        window_ids = self.runs[capacity].pop()
        self._update(capacity)
        return capacity, window_ids

    def _update(self, capacity: int) -> None:
        node = self.leaves + capacity
        self.largest[node] = capacity if self.runs[capacity] else 0
        while node := node // 2:
            self.largest[node] = max(self.largest[2 * node], self.largest[2 * node + 1])


def plan_best_fit(counts: Mapping[int, int], window_size: int) -> list[Placement]:
    """Assign ``counts[length]`` chunks of each length, longest first, each to the fullest window it fits in."""
    if not all(length and 0 < length <= window_size for length in counts):
        raise ValueError(f"Every piece must have from 1 to {window_size} tokens")
    open_windows = OpenWindows(window_size)
    plan = []
    n_placed = 0
    n_windows = 0
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            if best_fit := open_windows.take_tightest(length):
                capacity, window_ids = best_fit
            else:
                capacity = window_size
                window_ids = range(
                    n_windows,
                    n_windows + max(1, n_remaining // (window_size // length)),
                )
                n_windows = window_ids.stop
            # A window remains the best fit as long as it can hold another chunk, so fill it before moving on.
            chunks_per_window = min(capacity // length, n_remaining)
            n_used = min(len(window_ids), n_remaining // chunks_per_window)
            plan.append(
                Placement(
                    length,
                    n_placed,
                    n_used * chunks_per_window,
                    window_ids.start,
                    chunks_per_window,
                    window_size - capacity,
                )
            )
            open_windows.add(capacity, window_ids[n_used:])
            open_windows.add(capacity - chunks_per_window * length, window_ids[:n_used])
            n_placed = n_placed + n_used * chunks_per_window
            n_remaining = n_remaining - n_used * chunks_per_window
    return plan
