"""Masking functions for personally identifiable information (PII)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SHA256 = "SHA256"


def sha256_mask(value: Column) -> Column:
    """Cast the value to a string and return its SHA-256 hash as 64 lowercase hex characters, preserving nulls.

    Values are not salted or normalized, so masked columns still work as join keys. For the same reason,
    short or common values such as names and phone numbers can be guessed from their digests.
    """
    return F.sha2(value.cast("string"), 256)


MASKS = {SHA256: sha256_mask}
