"""The composed runs: daily monitoring, release of clean data, repair and diff.

Each run is one lazy plan per output; outputs are written to fresh run
folders so a rerun never replaces an earlier run's files. The interview
table with validity is checkpointed to the shared folder once per run,
because several outputs read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.functions import col_of, value_text
from fieldqc.operators import checks, corrections as C, outliers, prepare, repair as R, spatial as G, timing
from fieldqc.plans import extracts
from fieldqc.plans.checks import form_integer_columns
from fieldqc.plans.common import dataset_table, tables, validated, with_officer
from fieldqc.session import ensure_checkpoint_dir, new_run_id, output_root
from fieldqc.sources.sinks import append_by_owner, merge_versioned, write_by_owner, write_release, write_snapshot

LOG_OUT = ["officer", "uuid", "question", "old_value", "issue", "check_id"]


def daily_checks(df: DataFrame, history: DataFrame, rules: DataFrame, form_ints: list[str]) -> DataFrame:
    """Checks on ``df`` (new valid rows with officer) with site counts from ``history``.

    ``history`` holds every valid row so far, so site counts and repeated
    roles cover all of it while only new rows are logged.
    """
    flags = checks.with_site_flags(history).select("record_id", "site_valid_count", "site_role_repeated").distinct()
    df = df.join(flags, "record_id", "left").withColumns({
        "site_valid_count": F.coalesce("site_valid_count", F.lit(0)).cast("long"),
        "site_role_repeated": F.coalesce("site_role_repeated", F.lit(False))})
    keep = ("officer", "uuid", "record_id")
    parts = [
        checks.check_duplicate_ids(df.select("uuid", "export_index", "record_id", "officer"))
        .withColumn("check_id", F.lit("duplicate_uuid")),
        checks.check_duplicate_values(df, ["export_index"], key="uuid").withColumn("check_id", F.lit("duplicate_index")),
        checks.check_duration(df, "duration", P.DURATION_MIN, P.DURATION_MAX, keep=keep)
        .withColumn("check_id", F.lit("duration")),
        checks.check_other_text(df, keep=keep).withColumn("check_id", F.lit("other_text")),
        checks.check_sentinels(df, P.SENTINELS, P.KEY_COLUMNS, keep=keep).withColumn("check_id", F.lit("sentinel")),
        checks.check_rules(df, rules, keep=keep),
        outliers.check_outliers(df, form_ints, by=["officer"])
        .join(df.select("record_id", "uuid").distinct(), "record_id")
        .select("officer", "uuid", "record_id", "question", F.col("value").cast("string").alias("old_value"),
                "issue", F.lit("outlier").alias("check_id")),
    ]
    owner = df.select("uuid", F.col("officer").alias("_owner")).distinct()
    out = []
    for p in parts:
        if "officer" not in p.columns:
            p = p.join(owner, "uuid", "left").withColumnRenamed("_owner", "officer")
        out.append(p.select(*LOG_OUT))
    return checks.combine_logs(out)


def daily_monitoring_run(spark: SparkSession, folder: str, cutoff: str = P.PREVIOUS_EXPORT_CUTOFF,
                         run_id: str | None = None) -> DataFrame:
    """Daily run: validity, dashboard, checks on new valid interviews, one log per officer.

    Interviews submitted before ``cutoff`` stand for the previous export.
    Side outputs: the dashboard extract, the referral files, the GPS extract
    and the contact register. Returns the suppressed issue log of the run.
    """
    t = tables(spark, folder)
    run_id = run_id or new_run_id()
    root = f"{output_root(spark)}/{dataset_table('daily', folder)}/run={run_id}"
    ensure_checkpoint_dir(spark)
    df = prepare.cast_by_form(t.interviews, t.form_questions)
    df = with_officer(t, validated(t, df)).checkpoint(eager=True)
    write_snapshot(timing.with_wall_minutes(df).select(*extracts.DASHBOARD_COLUMNS), f"{root}/dashboard")
    valid = df.where(F.col("validity") == "Okay")
    cut = F.to_timestamp(F.lit(cutoff))
    previous = df.where(F.col("submission_time") < cut)
    new = prepare.new_submissions(valid.where(F.col("submission_time") >= cut), previous)
    log = daily_checks(new, valid, t.check_rules, form_integer_columns(df, t.form_questions))
    # Copies and resubmissions of an interview raise the same issue once.
    log = checks.suppress_issues(log, P.SUPPRESSED_ISSUES, P.SUPPRESSED_QUESTIONS).distinct()
    write_by_owner(log, f"{root}/issue_logs", run_id=run_id)
    referrals = extracts.referrals_from(valid)
    append_by_owner(spark, referrals, f"{output_root(spark)}/{dataset_table('referrals', folder)}",
                    extracts.REFERRAL_KEYS)
    gps = G.geo_extract(df)
    write_snapshot(gps, f"{root}/gps_extract")
    merge_versioned(spark, extracts.register_candidates(spark, folder),
                    f"{output_root(spark)}/{dataset_table('contact_register', folder)}", extracts.merge_register)
    return spark.read.parquet(f"{root}/issue_logs/run_id={run_id}")


def release_clean_data(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Raw interviews, deletions and returned logs to the released clean table.

    Deleted interviews go; safe log entries are applied; multi-select texts
    follow their choice columns where these contradict them; travel bands become minutes (unknown as
    null) and derived indicators are recomputed. The clean table and the
    applied log are published together. Returns the clean table.
    """
    t = tables(spark, folder)
    raw = prepare.cast_by_form(t.interviews, t.form_questions)
    clean, applied = C.apply_log(raw, t.cleaning_log, t.deletion_log)
    clean = C.sync_multiselect(clean, P.MULTISELECT_PARENTS)
    clean = clean.withColumns({f"{c}_minutes": prepare.band_to_number(F.col(c), P.BAND_MINUTES)
                               for c in P.BAND_COLUMNS})
    clean = prepare.derive_indicators(clean)
    paths = write_release(spark, {"clean_interviews": clean, "applied_log": applied}, run_id=run_id,
                          root=f"{output_root(spark)}/{dataset_table('release', folder)}")
    return spark.read.parquet(paths["clean_interviews"])


REPAIR_STEPS = R.ORDERED_REPAIRS + (
    R.backfill_dummies,
    R.null_sentinels,
    R.normalize_shares_exact,
)


def repair_and_diff_run(spark: SparkSession, folder: str, run_id: str | None = None) -> DataFrame:
    """Ordered repairs, then skip logic, over undeleted raw interviews, with the change log.

    The repairs are row-wise, so the raw values travel with each row and the
    change log needs no join between the raw and repaired tables. Both are
    published; the change log is returned.
    """
    t = tables(spark, folder)
    raw = prepare.one_row_per_key(prepare.apply_deletions(t.interviews, t.deletion_log), "record_id")
    compared = C.diff_columns(raw.columns, ignore_suffix=())  # free texts too: the repairs blank some
    types = {f.name: f.dataType for f in raw.schema.fields}
    carried = raw.withColumn("_before", F.struct(*[col_of(c) for c in compared]))
    repaired = R.apply_repairs(carried, REPAIR_STEPS)
    repaired = R.apply_skip_logic(repaired, t.skip_rules, track=None).drop("total")

    rtypes = {f.name: f.dataType for f in repaired.schema.fields}
    pairs = [(c, value_text(F.col("_before")[c], types[c]), value_text(col_of(c), rtypes[c])) for c in compared]
    ensure_checkpoint_dir(spark)
    repaired = repaired.checkpoint(eager=True)
    changes = C.changed_cells(repaired, ["record_id", "uuid"], pairs)
    paths = write_release(spark, {"repaired_interviews": repaired.drop("_before"), "change_log": changes},
                          run_id=run_id, root=f"{output_root(spark)}/{dataset_table('repairs', folder)}")
    return spark.read.parquet(paths["change_log"])
