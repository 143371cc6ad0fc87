"""Interview timing and validity.

The device audit trail is the time series of a form session. Active minutes
come from it; where an interview has no trail, wall-clock time from start to
end stands in. Validity follows from the duration unless an earlier manual
decision overrides it.

Skew: one trail can hold a large share of all events (a session that never
closed). Ordered work over a trail is therefore split into blocks of
consecutive sequence numbers, so no single task holds a whole trail; a small
per-block summary carries the last event of each block to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldqc.functions import half_even, is_blank, minutes_between

AUDIT_BLOCK = 1 << 16


def with_block(audit: DataFrame, block: int = AUDIT_BLOCK) -> DataFrame:
    """Add ``blk``, the block of consecutive sequence numbers an event falls in."""
    return audit.withColumn("blk", F.expr(f"seq div {int(block)}"))


def dedupe_events(audit: DataFrame, block: int = AUDIT_BLOCK) -> DataFrame:
    """One row per (uuid, seq); rows stored twice are identical, so any copy will do.

    Partitioned by (uuid, block of seq), so a very long trail is spread over
    many tasks rather than held by one.
    """
    ev = with_block(audit, block).repartition("uuid", "blk")
    w = Window.partitionBy("uuid", "blk").orderBy("seq")
    return (ev.withColumn("_prev_seq", F.lag("seq").over(w))
            .where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))
            .drop("_prev_seq"))


def audit_active_minutes(audit: DataFrame, exclude: str = "geopoint",
                         drop_first: bool = True, block: int = AUDIT_BLOCK) -> DataFrame:
    """Active minutes per interview from its audit trail.

    Events with a null, empty or ``exclude`` node do not count. Of the
    counted events, in ``seq`` order, an event is kept when its start is not
    null and differs from the start of the preceding counted event; the first
    counted event is dropped (``drop_first``), as is one that follows a null
    start. Minutes are the sum of ``end - start`` over kept events, rounded
    half to even: null when a kept event has no end, 0 when none is kept.

    One window pass over (uuid, block) finds each event's preceding counted
    event and drops the second copy of a row stored twice (copies are
    identical, so the first copy sees the right predecessor). The last
    counted event of each block comes from a map-side aggregate and is
    carried to the next block through a small window over blocks.

    Returns ``uuid, active_minutes, events`` with one row per uuid that has
    any event.
    """
    src = with_block(audit.select("uuid", "seq", "node", "start", "end"), block)
    counted = (F.col("node").isNotNull() & (F.col("node") != "")
               & ~F.col("node").contains(exclude))
    src = src.withColumn("counted", counted)
    mark = F.when(F.col("counted"), F.struct(F.col("seq").alias("seq"), F.col("start").alias("start")))

    last_of_block = src.groupBy("uuid", "blk").agg(F.max(mark).alias("last_mark"))
    across = Window.partitionBy("uuid").orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = last_of_block.select(
        "uuid", "blk", F.last("last_mark", ignorenulls=True).over(across).alias("prev_blk"))

    in_block = Window.partitionBy("uuid", "blk").orderBy("seq")
    ev = src.repartition("uuid", "blk").withColumns({
        "prev_in_blk": F.last(mark, ignorenulls=True).over(in_block.rowsBetween(Window.unboundedPreceding, -1)),
        "_prev_seq": F.lag("seq").over(in_block),
    })
    ev = ev.where(F.col("_prev_seq").isNull() | (F.col("_prev_seq") != F.col("seq")))

    ev = ev.join(carry, ["uuid", "blk"], "left")
    prev = F.coalesce(F.col("prev_in_blk"), F.col("prev_blk"))
    has_pred = prev.isNotNull()
    prev_start = prev["start"]
    keep_with_pred = prev_start.isNotNull() & (F.col("start") != prev_start)
    keep = (F.col("counted") & F.col("start").isNotNull()
            & F.when(has_pred, keep_with_pred).otherwise(F.lit(not drop_first)))
    ev = ev.withColumn("keep", F.coalesce(keep, F.lit(False)))

    per_uuid = ev.groupBy("uuid").agg(
        F.count_if("keep").alias("events"),
        F.sum(F.when(F.col("keep"), F.col("end") - F.col("start"))).alias("ms"),
        F.max(F.col("keep") & F.col("end").isNull()).alias("open_event"))
    minutes = half_even(F.coalesce(F.col("ms"), F.lit(0)) / F.lit(60000.0)).cast("long")
    return per_uuid.select(
        "uuid",
        F.when(F.col("open_event"), F.lit(None).cast("long")).otherwise(minutes).alias("active_minutes"),
        F.col("events").cast("long").alias("events"))


def with_wall_minutes(df: DataFrame, lo: float = 25, hi: float = 120) -> DataFrame:
    """Add ``minutes_start_end`` (unrounded) and ``check_start_end``."""
    m = minutes_between(F.col("start"), F.col("end"))
    return df.withColumns({
        "minutes_start_end": m,
        "check_start_end": duration_check(m, lo, hi),
    })


def duration_check(minutes, lo: float = 25, hi: float = 120):
    """``Too short`` below ``lo``, ``Too long`` above ``hi``, else ``Okay`` (null too)."""
    return (F.when(minutes < F.lit(lo), F.lit("Too short"))
            .when(minutes > F.lit(hi), F.lit("Too long"))
            .otherwise(F.lit("Okay")))


def with_duration(interviews: DataFrame, active: DataFrame) -> DataFrame:
    """Add ``duration`` and ``duration_source``.

    ``active`` is the output of :func:`audit_active_minutes`. An interview
    whose uuid has any audit event takes the trail's minutes as they are,
    null and 0 included; any other takes rounded wall-clock minutes.
    """
    trail = active.select("uuid", F.col("active_minutes").alias("_trail_minutes"),
                          F.lit(True).alias("_has_trail"))
    wall = half_even(minutes_between(F.col("start"), F.col("end"))).cast("long")
    return (interviews.join(trail, "uuid", "left")
            .withColumns({
                "duration": F.when(F.col("_has_trail"), F.col("_trail_minutes")).otherwise(wall),
                "duration_source": F.when(F.col("_has_trail"), F.lit("audit")).otherwise(F.lit("wall")),
            })
            .drop("_trail_minutes", "_has_trail"))


def latest_override(overrides: DataFrame) -> DataFrame:
    """The latest non-null manual decision per uuid; on a tie ``invalid`` wins."""
    ranked = F.struct(F.col("decided_at"), (F.col("validity") == "invalid").alias("inv"),
                      F.col("validity"))
    return (overrides.where(F.col("validity").isNotNull())
            .groupBy("uuid").agg(F.max(ranked).alias("pick"))
            .select("uuid", F.col("pick.validity").alias("override")))


def with_validity(interviews: DataFrame, audit: DataFrame, overrides: DataFrame,
                  lo: float = 25, hi: float = 120) -> DataFrame:
    """Add duration, ``duration_check``, ``computed`` and ``validity`` to each interview row."""
    df = with_duration(interviews, audit_active_minutes(audit))
    check = duration_check(F.col("duration"), lo, hi)
    df = df.withColumns({
        "duration_check": check,
        "computed": F.when(check == "Okay", F.lit("Okay")).otherwise(F.lit("invalid")),
    })
    df = df.join(latest_override(overrides), "uuid", "left")
    return (df.withColumn("validity", F.coalesce(F.col("override"), F.col("computed")))
            .drop("override"))


def reinclusion_candidates(df: DataFrame, lo: float = 20, hi: float = 25,
                           comment: str = "any_comments") -> DataFrame:
    """Near misses: ``lo <= duration < hi`` with no review comment."""
    return df.where((F.col("duration") >= lo) & (F.col("duration") < hi) & is_blank(F.col(comment)))


def time_gaps(df: DataFrame) -> DataFrame:
    """Each interview's gap to the ``enumerator``'s one before it, by start, then uuid.

    ``overlaps`` compares the start with the latest end of all earlier
    interviews, not only the last. Rows without a start or enumerator are left
    out. One enumerator's interviews are sorted in one task: they are as many
    as one person can hold.
    """
    by = Window.partitionBy("enumerator").orderBy("start", "uuid")
    latest_end = F.max("end").over(by.rowsBetween(Window.unboundedPreceding, -1))
    gap = (F.unix_micros("start") - F.unix_micros(F.lag("end").over(by))) / F.lit(60e6)
    return df.where("start is not null and enumerator <> ''").select(
        "uuid", "enumerator", F.lag("uuid").over(by).alias("previous_uuid"), gap.alias("gap_minutes"),
        F.coalesce(F.col("start") < latest_end, F.lit(False)).alias("overlaps"))
