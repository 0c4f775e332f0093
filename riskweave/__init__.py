"""Transaction-risk analytics on Apache Spark.

``functions`` provides column expressions, ``operators`` provides DataFrame transformations, and ``sources`` provides
readers and writers. ``plans`` and ``streaming`` compose them into batch and streaming jobs.
"""

from riskweave.config import (
    ForestSettings,
    Limits,
    Policy,
    ThresholdGrid,
    Thresholds,
    Weights,
)
from riskweave.session import build_session

__all__ = [
    "ForestSettings",
    "Limits",
    "Policy",
    "ThresholdGrid",
    "Thresholds",
    "Weights",
    "build_session",
]
