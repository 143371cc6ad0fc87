"""Extracts for the dashboard, referrals and the contact register."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.operators import prepare, timing
from fieldqc.plans.common import dataset_table, tables, validated, with_officer
from fieldqc.session import ensure_checkpoint_dir, output_root
from fieldqc.sources.sinks import append_by_owner, merge_versioned, write_snapshot

DASHBOARD_COLUMNS = ["record_id", "uuid", "officer", "localisation_region", "district_name", "idp_code",
                     "enum_name", "any_comments", "geopoint_latitude", "geopoint_longitude", "validity",
                     "duration", "minutes_start_end"]


def dashboard_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    df = timing.with_wall_minutes(with_officer(t, validated(t)))
    return df.select(*DASHBOARD_COLUMNS)


def dashboard_extract(spark: SparkSession, folder: str, run_date: str | None = None) -> DataFrame:
    """All interviews with officer, place, GPS, validity and both durations; written dated."""
    run_date = run_date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d")
    path = f"{output_root(spark)}/{dataset_table('dashboard', folder)}/{dt.datetime.now(dt.timezone.utc):%H%M%S%f}"
    target = write_snapshot(dashboard_rows(spark, folder), path, run_date=run_date)
    return spark.read.parquet(target)


REFERRAL_KEYS = ["uuid", "referral_name", "referral_phone"]


def referral_rows(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    return referrals_from(with_officer(t, validated(t).where(F.col("validity") == "Okay")))


def referrals_from(valid: DataFrame) -> DataFrame:
    """One referral row per contact from valid interview rows that carry their ``officer``."""
    df = valid.withColumn("referral_yn", prepare.recode_prefix(F.col("referral_person"), P.REFERRAL_CODES))
    df = df.where(F.col("referral_yn") == "Yes")
    first = F.min(F.struct("export_index", "record_id", "officer", "idp_code", "ki_name"))
    per = df.groupBy(*REFERRAL_KEYS).agg(first.alias("_f"))
    return per.select("uuid", F.col("_f.officer").alias("officer"), F.col("_f.idp_code").alias("idp_code"),
                      F.col("_f.ki_name").alias("ki_name"), "referral_name", "referral_phone")


def referral_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Valid interviews with a referral; new ones appended to each officer's referral file."""
    ensure_checkpoint_dir(spark)
    rows = referral_rows(spark, folder).checkpoint(eager=True)
    append_by_owner(spark, rows, f"{output_root(spark)}/{dataset_table('referrals', folder)}", REFERRAL_KEYS)
    return rows


REGISTER_KEYS = ["ki_name", "ki_contact"]
REGISTER_COLUMNS = ["ki_name", "ki_contact", "first_date", "idp_code", "ki_role", "officer", "study"]
# Stored beside them: which of several rows of one date came first.
REGISTER_ORDER = "export_index"


def register_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Informants who agreed to be contacted again, one row per contact."""
    t = tables(spark, folder)
    df = with_officer(t, t.interviews.where(F.col("future_rc_consent") == "yes"))
    first = F.min(F.struct(F.col("today").isNull().alias("_undated"), F.col("today").alias("first_date"),
                           "export_index", "record_id", "idp_code", "ki_role", "officer"))
    per = df.groupBy(*REGISTER_KEYS).agg(first.alias("_f"))
    return per.select("ki_name", "ki_contact", "_f.first_date", "_f.idp_code", "_f.ki_role", "_f.officer",
                      F.lit(P.STUDY).alias("study"), "_f.export_index")


def merge_register(stored: DataFrame | None, new: DataFrame) -> DataFrame:
    """Union of stored and new contacts, keeping each contact's earliest row."""
    columns = [*REGISTER_COLUMNS, REGISTER_ORDER]
    rows = new.select(columns) if stored is None else stored.select(columns).unionByName(new.select(columns))
    rest = [c for c in columns if c not in (*REGISTER_KEYS, "first_date", REGISTER_ORDER)]
    pick = F.min(F.struct(F.col("first_date").isNull().alias("_undated"), "first_date", REGISTER_ORDER, *rest))
    return rows.groupBy(*REGISTER_KEYS).agg(pick.alias("_r")).select(*REGISTER_KEYS, *[F.col(f"_r.{c}") for c in columns[2:]])


def contact_register_update(spark: SparkSession, folder: str) -> DataFrame:
    """Merge consenting informants into the stored contact register, idempotently."""
    path = f"{output_root(spark)}/{dataset_table('contact_register', folder)}"
    return merge_versioned(spark, register_candidates(spark, folder), path, merge_register).select(*REGISTER_COLUMNS)
