"""A fixed-size bit table that screens values inside a row before an exact join.

Most words or word windows of a corpus are of no interest to a given lookup.
Testing them in place means that only the few that may match become rows. The
table never grows: with many more values than bits it lets more through, and
the exact join behind it does more of the work, with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.texts import stored

SLOTS = 1 << 14


def _slot(code: Column) -> Column:
    return F.shiftrightunsigned(code, 6).bitwiseAND(SLOTS - 1)


def bit_table(codes: DataFrame, code: str) -> Column:
    """The 64-bit hashes in column ``code`` as one constant array of SLOTS longs."""
    bits = codes.groupBy(_slot(F.col(code)).alias("slot")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({code} & 63 as int))")).alias("bits"))
    slots = codes.sparkSession.range(SLOTS).withColumnRenamed("id", "slot").join(bits, "slot", "left")
    ordered = F.sort_array(F.collect_list(F.struct("slot", F.coalesce("bits", F.lit(0).cast("long")).alias("bits"))))
    return stored(slots.agg(ordered.alias("t")).select("t.bits")).scalar()


def may_hold(table: Column, code: Column) -> Column:
    """Whether the table may hold the hash; never false for one that it holds."""
    return F.getbit(table[_slot(code).cast("int")], code.bitwiseAND(63).cast("int")) == 1
