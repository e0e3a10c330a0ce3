"""Models that predict expected values, for quality checks that a fixed range cannot express."""

from tidemark.models.effects import CategoryEffects
from tidemark.models.regression import LinearModel, LogisticModel

__all__ = ["CategoryEffects", "LinearModel", "LogisticModel"]
