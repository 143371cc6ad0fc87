"""Inputs shared by the jobs of one table folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc.operators import prepare, timing
from fieldqc.session import ensure_checkpoint_dir
from fieldqc.sources import SurveyTables


def tables(spark: SparkSession, folder: str) -> SurveyTables:
    return SurveyTables(spark, folder)


def dataset_table(name: str, folder: str) -> str:
    """Output table name scoped to the input folder, so datasets never mix."""
    tag = hashlib.sha1(folder.rstrip("/").encode()).hexdigest()[:10]
    return f"{name}/dataset={tag}"


def validated(t: SurveyTables, interviews: DataFrame | None = None) -> DataFrame:
    """Interview rows with duration, duration check and validity."""
    return timing.with_validity(
        t.interviews if interviews is None else interviews, t.audit_events, t.validity_overrides)


def judged_interviews(spark: SparkSession, t: SurveyTables) -> DataFrame:
    """``uuid, record_id, submission_time, duration, validity`` of every interview row, stored.

    Validity reads the whole audit trail, the largest table. Jobs that need it
    in several places compute it once and pass this table on.
    """
    ensure_checkpoint_dir(spark)
    columns = t.interviews.select("uuid", "record_id", "submission_time", "start", "end")
    return validated(t, columns).select("uuid", "record_id", "submission_time", "duration", "validity").checkpoint(eager=True)


def valid_record_ids(spark: SparkSession, t: SurveyTables, judged: DataFrame | None = None) -> DataFrame:
    """Record ids of the interview rows judged valid."""
    judged = judged_interviews(spark, t) if judged is None else judged
    return judged.where(F.col("validity") == "Okay").select("record_id")


def valid_interviews(spark: SparkSession, t: SurveyTables, judged: DataFrame | None = None) -> DataFrame:
    """Interview rows judged valid, with the interview table's own columns."""
    return t.interviews.join(valid_record_ids(spark, t, judged), "record_id", "left_semi")


def with_officer(t: SurveyTables, df: DataFrame) -> DataFrame:
    """Interview rows with ``site_code`` and the responsible ``officer``."""
    return prepare.assign_owner(df, t.site_frame, t.officer_areas)
