"""Jobs on interview timing and validity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc.operators import reports, timing
from fieldqc.plans.common import tables, validated


def audit_active_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Active minutes and counted events per interview from its audit trail."""
    return timing.audit_active_minutes(tables(spark, folder).audit_events)


def wall_duration_check(spark: SparkSession, folder: str) -> DataFrame:
    """Wall-clock minutes from start to end, classed too short, too long or okay."""
    df = timing.with_wall_minutes(tables(spark, folder).interviews)
    return df.select("record_id", "minutes_start_end", "check_start_end")


def resolve_interview_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Duration from the audit trail where one exists, else from wall-clock time."""
    t = tables(spark, folder)
    df = timing.with_duration(t.interviews, timing.audit_active_minutes(t.audit_events))
    return df.select("record_id", "uuid", "duration", "duration_source")


def interview_validity(spark: SparkSession, folder: str) -> DataFrame:
    """Validity of each interview row from its duration and earlier manual decisions."""
    df = validated(tables(spark, folder))
    return df.select("record_id", "uuid", "duration", "duration_check", "computed", "validity")


def reinclusion_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews of 20 to under 25 minutes with no review comment."""
    t = tables(spark, folder)
    df = timing.with_duration(t.interviews, timing.audit_active_minutes(t.audit_events))
    return timing.reinclusion_candidates(df).select("record_id", "uuid", "duration")


def duration_issue_log(spark: SparkSession, folder: str) -> DataFrame:
    """Issue rows for interviews whose resolved duration is outside 25 to 120 minutes."""
    t = tables(spark, folder)
    df = timing.with_duration(t.interviews, timing.audit_active_minutes(t.audit_events))
    out = df.where((F.col("duration") < 25) | (F.col("duration") > 120))
    return out.select(
        "uuid", "record_id", F.lit("interview_duration").alias("question"),
        F.col("duration").cast("string").alias("old_value"),
        F.lit("Duration is lower or higher than the thresholds").alias("issue"))


def collection_progress(spark: SparkSession, folder: str) -> DataFrame:
    """Per sampled site: collected, accepted, rejected and remaining interviews."""
    t = tables(spark, folder)
    cols = t.interviews.select("uuid", "record_id", "idp_code", "start", "end")
    return reports.collection_progress(validated(t, cols), t.site_frame)
