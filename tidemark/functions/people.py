"""Normalization and fuzzy matching helpers for names and contact details."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.columns import regexp_full_match

# Below this length, deleting a character causes too many false matches between different names.
MIN_FUZZY_MATCH_LENGTH = 5

# Local parts (before the @) that people enter when they have no email address.
PLACEHOLDER_MAILBOXES = ("none", "noemail", "nomail", "noreply", "no-reply", "unknown")

# Maps accented Latin letters to their base letters.
_BASE_LETTERS = {
    letter: base
    for letter in map(chr, range(0xE0, 0x180))
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def normalize_name(name: Column) -> Column:
    """Lowercase a name and strip accents and non-letters. Return an empty string if nothing remains."""
    unaccented = F.translate(
        F.lower(name), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    letters = F.regexp_replace(
        F.replace(unaccented, F.lit("ß"), F.lit("ss")), r"\P{L}+", ""
    )
    # Fast path: most names only need lowercasing, which is much cheaper than full normalization.
    return (
        F.when(regexp_full_match(name, "[A-Za-z]*"), F.lower(name))
        .when(name.isNotNull(), letters)
        .otherwise("")
    )


def normalize_email(email: Column) -> Column:
    """Lowercase an email address, replace " at " with @ and remove whitespace.

    Returns an empty string for placeholder addresses and values without an @.
    """
    cleaned = F.regexp_replace(
        F.regexp_replace(F.lower(email), r"\s+at\s+", "@"), r"\s+", ""
    )
    return F.regexp_extract(
        cleaned, rf"\A(?!(?:{'|'.join(PLACEHOLDER_MAILBOXES)})@)[^@]+@.+", 0
    )


def normalize_phone(phone: Column) -> Column:
    """Extract the digits of a phone number, excluding any extension.

    Returns an empty string if there are fewer than seven digits or they are all identical.
    """
    digits = F.regexp_replace(phone, r"(?is)(?:ext|x).*|[^0-9]", "")
    return F.regexp_extract(digits, r"\A(?!(.)\1*\z).{7,}", 0)


def within_one_edit(left: Column, right: Column) -> Column:
    """Check whether two words are at most one edit apart. If both are short, they must match exactly."""
    max_edits = F.when(
        F.greatest(F.length(left), F.length(right)) >= MIN_FUZZY_MATCH_LENGTH, 1
    ).otherwise(0)
    return F.levenshtein(left, right) <= max_edits


def deletion_variants(word: Column) -> Column:
    """Return the word and, unless it is too short for fuzzy matching, all its single-character deletions.

    Words that match within one edit share at least one variant.
    """
    length = F.length(word)
    positions = F.sequence(
        F.when(length >= MIN_FUZZY_MATCH_LENGTH, 1).otherwise(length + 1), length + 1
    )
    return F.transform(
        positions, lambda position: F.overlay(word, F.lit(""), position, 1)
    )
