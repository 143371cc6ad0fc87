"""Column lookup by name and type.

Form columns contain dots and double underscores, and Spark resolves names
without regard to case, so every reference goes through :func:`col_of`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMERIC = INTEGRAL + (T.FloatType, T.DoubleType, T.DecimalType)


def quote(name: str) -> str:
    """Backtick-quote a column name for use inside SQL text."""
    return "`" + name.replace("`", "``") + "`"


def col_of(name: str) -> Column:
    """A column reference that is safe for names with dots or spaces."""
    return F.col(quote(name))


def _fields(df: DataFrame, kinds) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, kinds)]


def integral_columns(df: DataFrame) -> list[str]:
    return _fields(df, INTEGRAL)


def numeric_columns(df: DataFrame) -> list[str]:
    return _fields(df, NUMERIC)


def string_columns(df: DataFrame) -> list[str]:
    return _fields(df, (T.StringType,))
