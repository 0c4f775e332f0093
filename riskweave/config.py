"""Tunable parameters for the risk jobs, with their production defaults."""

from __future__ import annotations

from dataclasses import astuple, dataclass


@dataclass(frozen=True)
class Limits:
    """Trigger thresholds for the risk and suppression rules. All comparisons are strict."""

    high_value_amount: float = 200_000
    rapid_repeat_minutes: float = 10
    dormant_days: int = 180
    spike_zscore: float = 3
    velocity_count: int = 3
    recurring_count: int = 3
    trusted_device_logins: int = 5
    trusted_ip_logins: int = 5
    strong_auth_logins: int = 3


@dataclass(frozen=True)
class Weights:
    """Points that each rule adds to the risk score."""

    rule_high_value: int = 3
    rule_rapid_repeat: int = 3
    rule_dormant: int = 2
    rule_amount_spike: int = 3
    rule_velocity: int = 2

    @property
    def top_score(self) -> int:
        """The maximum possible risk score for a transaction."""
        return sum(max(weight, 0) for weight in astuple(self))


@dataclass(frozen=True)
class Thresholds:
    """Minimum scores for classifying a transaction as HIGH or MEDIUM risk."""

    high: int = 6
    medium: int = 3

    def __post_init__(self) -> None:
        if self.medium >= self.high:
            raise ValueError(
                f"The medium threshold ({self.medium}) must be below the high one ({self.high})"
            )


@dataclass(frozen=True)
class Policy:
    """Rule limits, weights and thresholds used to score and classify transactions."""

    limits: Limits = Limits()
    weights: Weights = Weights()
    thresholds: Thresholds = Thresholds()


@dataclass(frozen=True)
class ThresholdGrid:
    """Candidate thresholds for grid search."""

    highs: tuple[int, ...] = (5, 6, 7, 8, 9)
    mediums: tuple[int, ...] = (2, 3, 4, 5)

    def __post_init__(self) -> None:
        if not self.pairs:
            raise ValueError("The grid has no medium threshold below a high one")

    @property
    def pairs(self) -> list[Thresholds]:
        """All threshold combinations where ``medium < high``."""
        highs = sorted(set(self.highs))
        mediums = sorted(set(self.mediums))
        return [
            Thresholds(high, medium)
            for high in highs
            for medium in mediums
            if medium < high
        ]


@dataclass(frozen=True)
class ForestSettings:
    """Isolation forest hyperparameters. ``contamination`` is the fraction of transactions to flag."""

    trees: int = 100
    sample_size: int = 256
    contamination: float = 0.05
    seed: int = 42
