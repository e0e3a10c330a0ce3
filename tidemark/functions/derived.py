"""Business values derived from cleaned columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The minimum score for each letter grade, and the fallback grade for all other scores.
LETTER_GRADES = ((90, "A"), (80, "B"), (70, "C"), (60, "D"))
FAILING_GRADE = "F"


def amount_variance(actual: Column, estimate: Column) -> Column:
    """Return the actual amount minus the estimate, or null if either is null."""
    return actual - estimate


def active_in_period(
    status: Column, start: Column, end: Column, as_of: Column, active: str = "ACTIVE"
) -> Column:
    """Return whether the status is ``active`` and ``as_of`` is between start and end, inclusive. Never null."""
    return F.coalesce((status == active) & as_of.between(start, end), F.lit(False))


def score_bands(
    score: Column,
    bands: Sequence[tuple[float, str]] = LETTER_GRADES,
    otherwise: str = FAILING_GRADE,
) -> Column:
    """Return the label of the highest band the score reaches, or ``otherwise`` if it is null or below all bands."""
    band_labels = [
        F.when(score >= min_score, label)
        for min_score, label in sorted(bands, reverse=True)
    ]
    return F.coalesce(*band_labels, F.lit(otherwise))
