"""A test for small edit distances, built from SQL functions alone."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

# The band of 2 * MOST_EDITS + 1 diagonals and its carry must fit into a signed 64-bit word.
MAX_SUPPORTED_EDITS = 30
# An edit ends at most two pairs of neighbouring code points, and makes at most two.
BIT_FLIPS_PER_EDIT = 4


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Whether at most ``max_edits`` inserted, deleted or replaced code points turn one text into the other.

    The common start and end do not change the distance and are cut off first. Both texts are evaluated many times,
    so they should be plain columns. The result is false if either is null.
    """
    if not 0 <= max_edits <= MAX_SUPPORTED_EDITS:
        raise ValueError(f"max_edits must lie from 0 to {MAX_SUPPORTED_EDITS}")
    shorter = F.least(F.length(left), F.length(right))

    def compare_middles(head: Column, tail: Column) -> Column:
        middles = [
            _code_points(text.substr(head + 1, F.length(text) - head - tail))
            for text in (left, right)
        ]
        return _let(
            F.array(*middles),
            lambda both: _banded_distance(both[0], both[1], max_edits) <= max_edits,
        )

    def after_head(head: Column) -> Column:
        return _let(
            _common_affix_length(F.right, left, right, shorter - head),
            lambda tail: compare_middles(head, tail),
        )

    comparable = F.abs(F.length(left) - F.length(right)) <= max_edits
    return F.when(
        comparable, _let(_common_affix_length(F.left, left, right, shorter), after_head)
    ).otherwise(False)


def bigram_parity(text: Column) -> Column:
    """64 bits, of which each pair of neighbouring code points flips one. Near texts differ in few of them."""

    def bit_of(one: Column, other: Column) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.pmod(F.hash(one, other), F.lit(64))
        )

    def parity(points: Column) -> Column:
        bits = F.zip_with(points, F.slice(points, 2, F.size(points)), bit_of)
        return F.aggregate(
            bits, F.lit(0).cast("bigint"), lambda flipped, bit: flipped.bitwiseXOR(bit)
        )

    return _let(F.split(text, ""), parity)


def _banded_distance(pattern: Column, text: Column, reach: int) -> Column:
    """The edit distance of two arrays if it is at most ``reach``, else some larger number (Hyyrö, 2003).

    One word holds a column of the distance matrix, restricted to the ``reach`` diagonals on either side of the main
    one: ``rises`` and ``falls`` mark where a cell is one more or one less than the cell above. The distance is summed
    along the diagonal that ends in the last cell, where it never decreases.
    """
    band = (1 << (2 * reach + 1)) - 1
    above_first_row = (1 << reach) - 1
    surplus = F.size(pattern) - F.size(text)

    def state(rises: Column, falls: Column, distance: Column) -> Column:
        return F.struct(
            rises.cast("bigint").alias("rises"),
            falls.cast("bigint").alias("falls"),
            distance.alias("sum"),
        )

    def next_column(column: Column, position: Column) -> Column:
        rises, falls = column["rises"], column["falls"]

        def equal_to_diagonal(matches: Column) -> Column:
            return (
                (matches.bitwiseAND(rises) + rises)
                .bitwiseXOR(rises)
                .bitwiseOR(matches)
                .bitwiseOR(falls)
            )

        def shifted_down(same: Column) -> Column:
            grows = falls.bitwiseOR(F.bitwise_not(same.bitwiseOR(rises)))
            below = F.shiftright(same.bitwiseAND(band), 1)
            return state(
                same.bitwiseAND(rises)
                .bitwiseOR(F.bitwise_not(below.bitwiseOR(grows)))
                .bitwiseAND(band),
                below.bitwiseAND(grows),
                column["sum"] + 1 - F.getbit(same, surplus + reach),
            )

        bits = (
            F.when(
                F.get(pattern, position + (bit - reach)) == F.get(text, position),
                1 << bit,
            ).otherwise(0)
            for bit in range(2 * reach + 1)
        )
        advanced = _let(
            _let(reduce(add, bits, F.lit(0).cast("bigint")), equal_to_diagonal),
            shifted_down,
        )
        return F.when(column["sum"] > reach, column).otherwise(advanced)

    first = state(F.lit(band - above_first_row), F.lit(above_first_row), F.abs(surplus))
    return F.aggregate(
        F.transform(text, lambda _, position: position), first, next_column
    )["sum"]


def _common_affix_length(
    end: Callable[[Column, Column], Column], left: Column, right: Column, most: Column
) -> Column:
    """How many code points, ``most`` at most, the texts share at one ``end``; found bit by bit."""

    def extend(known: Column, bit: Column) -> Column:
        longer = known + F.call_function("shiftleft", F.lit(1), bit)
        return F.when(end(left, longer) == end(right, longer), longer).otherwise(known)

    bits = F.sequence(F.log2(most + 1).cast("int"), F.lit(0), F.lit(-1))
    return F.least(F.aggregate(bits, F.lit(0), extend), most)


def _code_points(text: Column) -> Column:
    return F.array_remove(F.split(text, ""), "")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)``, with the value computed once however often the body reads it."""
    return F.transform(F.array(value), body)[0]
