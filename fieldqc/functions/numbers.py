"""Numeric helpers: safe text-to-number casts, half-even rounding, durations."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fieldqc.functions.text import strip_ws

INT_MIN = -2147483648
INT_MAX = 2147483647


def text_to_decimal(c: Column) -> Column:
    """Text read as a decimal number; anything unreadable gives null."""
    return strip_ws(c.cast("string")).try_cast("decimal(38,10)")


def text_to_int(c: Column) -> Column:
    """Text read as a decimal number and truncated toward zero.

    ``3.7`` gives 3, ``-2.5`` gives -2; empty text, words and values outside
    the int range give null.
    """
    d = text_to_decimal(c)
    in_range = (d > F.lit(INT_MIN - 1)) & (d < F.lit(INT_MAX + 1))
    return F.when(in_range, d.cast("int"))


def is_whole_number_text(c: Column) -> Column:
    """True when the stripped text is a whole number (``12.0`` included)."""
    d = text_to_decimal(c)
    return F.coalesce(d == F.floor(d), F.lit(False))


def half_even(c: Column) -> Column:
    """Round to a whole number, halves to even."""
    return F.bround(c, 0)


def minutes_between(start: Column, end: Column) -> Column:
    """Unrounded minutes from ``start`` to ``end``; null when either is null."""
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(60_000_000.0)


def isin_safe(c: Column, values) -> Column:
    """Membership that never yields null: a null value is simply not a member."""
    return F.coalesce(c.isin(list(values)), F.lit(False))
