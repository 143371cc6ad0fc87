"""Text normalisation and the one formatter that renders any value as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EDGE_WS = r"^\s+|\s+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, _EDGE_WS, "")


def squish(c: Column) -> Column:
    """Strip surrounding white space and reduce inner runs to one space."""
    return F.regexp_replace(strip_ws(c), r"\s+", " ")


def blank_to_null(c: Column) -> Column:
    """Null when the text is null or empty after stripping white space."""
    s = strip_ws(c)
    return F.when(s != F.lit(""), s)


def is_blank(c: Column) -> Column:
    """True when the text is null or only white space."""
    return F.coalesce(strip_ws(c) == F.lit(""), F.lit(True))


def site_code(c: Column) -> Column:
    """Canonical site code: stripped and upper-cased; blank gives null."""
    return F.upper(blank_to_null(c))


def title_words(c: Column) -> Column:
    """Each word capitalised, the rest lower-case; a word begins after white space or a hyphen."""
    return F.array_join(F.transform(F.split(squish(c), "(?<=-)"), F.initcap), "")


def district_key(c: Column) -> Column:
    """The form under which district names from different tables match."""
    return title_words(c)


def norm_question(c: Column) -> Column:
    """Question names use ``__`` between a multi-select and its choice."""
    return F.replace(c, F.lit("/"), F.lit("__"))


def norm_change_type(c: Column) -> Column:
    """Change types compare stripped and lower-cased."""
    return F.lower(strip_ws(c))


def value_text(c: Column, dtype: T.DataType) -> Column:
    """Render a value as text the way the issue logs store it.

    Whole doubles print without a fraction (``5`` rather than ``5.0``),
    dates as ``yyyy-MM-dd`` and timestamps as ``yyyy-MM-dd HH:mm:ss`` in UTC.
    """
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("string")
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        d = c.cast("double")
        whole = (d == F.floor(d)) & (F.abs(d) < F.lit(1e15))
        return F.when(whole, F.floor(d).cast("long").cast("string")).otherwise(d.cast("string"))
    if isinstance(dtype, T.DecimalType):
        return F.regexp_replace(c.cast("string"), r"\.?0+$", "") if dtype.scale else c.cast("string")
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(c, "yyyy-MM-dd HH:mm:ss")
    if isinstance(dtype, T.BooleanType):
        return F.when(c, F.lit("TRUE")).when(~c, F.lit("FALSE"))
    return c.cast("string")


def phone_key(c: Column, country_code: str) -> Column:
    """A phone number as its digits without the home country's code or leading 0, for matching across formats.

    Exports write one number as ``+CCC 6xxxxxxx``, ``00CCC6xxxxxxx``,
    ``CCC6xxxxxxx`` or ``06xxxxxxx``. Numbers of other countries keep their
    code. Text without digits gives null.
    """
    digits = F.regexp_replace(c, "[^0-9]", "")
    return F.nullif(F.regexp_replace(digits, f"^(?:(?:00)?{country_code}|0(?!0))0?", ""), F.lit(""))
