"""Jobs that check interviews and produce issue logs, counts and outlier flags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.functions import integral_columns, is_blank, norm_change_type, norm_question, phone_key
from fieldqc.operators import checks, outliers, reports
from fieldqc.operators.corrections import removed_uuids
from fieldqc.operators.prepare import form_integer_questions, with_context
from fieldqc.plans.common import dataset_table, judged_interviews, tables, valid_interviews, validated, with_officer
from fieldqc.plans.ingest import new_uuids
from fieldqc.session import output_root
from fieldqc.sources import SurveyTables
from fieldqc.sources.sinks import write_by_owner


def duplicate_uuid_check(spark: SparkSession, folder: str) -> DataFrame:
    """Every repeat of a uuid after its first occurrence in export order."""
    df = tables(spark, folder).interviews.select("uuid", "export_index", "record_id")
    out = checks.check_duplicate_ids(df, issue=P.ISSUE_DUPLICATE_UUID)
    return out.select("uuid", "record_id", "question", "old_value", "issue")


def duplicate_index_check(spark: SparkSession, folder: str, columns=("export_index",)) -> DataFrame:
    """Repeated values of chosen columns (here the export index) after their first occurrence."""
    df = tables(spark, folder).interviews
    return checks.check_duplicate_values(df, columns, order="record_id", issue=P.ISSUE_DUPLICATE_VALUE)


def duplicate_contact_check(spark: SparkSession, folder: str) -> DataFrame:
    """Informant phone numbers already given in an earlier interview, matched on the national number."""
    df = tables(spark, folder).interviews.select("uuid", "record_id", "export_index", "ki_contact")
    out = checks.check_shared_values(df, phone_key(F.col("ki_contact"), P.PHONE_COUNTRY_CODE), "ki_contact",
                                     issue=P.ISSUE_SHARED_CONTACT)
    return out.select("uuid", "record_id", "question", "old_value", "match_key", "issue")


def other_text_check(spark: SparkSession, folder: str) -> DataFrame:
    """Free-text 'other' answers for recoding to listed choices."""
    out = checks.check_other_text(tables(spark, folder).interviews, keep=("uuid", "record_id"),
                                  issue=P.ISSUE_OTHER)
    return out.select("uuid", "record_id", "question", "old_value", "issue")


def sentinel_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Integer answers holding the unknown codes 999 or 9999."""
    out = checks.check_sentinels(tables(spark, folder).interviews, P.SENTINELS, P.KEY_COLUMNS,
                                 keep=("uuid", "record_id"), issue=P.ISSUE_SENTINEL)
    return out.select("uuid", "record_id", "question", "old_value", "issue")


def rule_checks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored logic rules over each valid interview, one issue per hit and column."""
    t = tables(spark, folder)
    return _rule_log(t, valid_interviews(spark, t))


def _rule_log(t: SurveyTables, valid: DataFrame) -> DataFrame:
    out = checks.check_rules(checks.with_site_flags(valid), t.check_rules, keep=("uuid", "record_id"))
    return out.select("uuid", "record_id", "check_id", "question", "old_value", "issue")


def rule_checks_by_officer(spark: SparkSession, folder: str) -> DataFrame:
    """Rule findings each field officer receives: rows and distinct interviews per officer and rule.

    The officer is attached to the valid rows before the rules run, so the
    findings need no join back; the counts are one partial aggregate.
    """
    t = tables(spark, folder)
    flagged = checks.with_site_flags(with_officer(t, valid_interviews(spark, t)))
    out = checks.check_rules(flagged, t.check_rules, keep=("uuid", "record_id", "officer"))
    return out.groupBy("officer", "check_id").agg(F.count(F.lit(1)).alias("findings"),
                                                  F.count_distinct("uuid").alias("interviews"))


def _counted(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    cols = t.interviews.select("uuid", "record_id", "start", "end", "idp_code", "localisation_region",
                               "district_name", "ki_role")
    return validated(t, cols)


def oversampled_sites(spark: SparkSession, folder: str) -> DataFrame:
    """Sites with more valid interviews than the target of four."""
    return reports.oversampled_sites(_counted(spark, folder), P.SITE_TARGET)


def repeated_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Sites where one informant role was interviewed more than once."""
    return reports.repeated_roles(_counted(spark, folder))


def role_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid interviews per region, district, site and informant role."""
    return reports.role_counts(_counted(spark, folder))


def _population_outliers(spark: SparkSession, folder: str, method: str) -> DataFrame:
    df = tables(spark, folder).interviews
    return outliers.detect_outliers(df, P.POPULATION_COLUMNS, method)


def outliers_sd(spark: SparkSession, folder: str) -> DataFrame:
    """Population answers more than three standard deviations from their column mean."""
    return _population_outliers(spark, folder, "sd")


def outliers_sd_log(spark: SparkSession, folder: str) -> DataFrame:
    """Population answers far from their column mean on a log scale."""
    return _population_outliers(spark, folder, "sd_log")


def outliers_iqr(spark: SparkSession, folder: str) -> DataFrame:
    """Population answers beyond 1.5 interquartile ranges outside the quartiles."""
    return _population_outliers(spark, folder, "iqr")


def outliers_iqr_log(spark: SparkSession, folder: str) -> DataFrame:
    """Population answers outside the interquartile fences on a log scale."""
    return _population_outliers(spark, folder, "iqr_log")


def form_integer_columns(df: DataFrame, form: DataFrame) -> list[str]:
    """Integer questions of the form held as integer columns, multi-select dummies left out."""
    ints = set(integral_columns(df))
    names = set(form_integer_questions(form))
    return [c for c in df.columns if c in ints and c in names and P.CHOICE_SEP not in c]


def form_outlier_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every integer question scanned per field officer, on normal and log scales."""
    t = tables(spark, folder)
    cols = form_integer_columns(t.interviews, t.form_questions)
    df = with_officer(t, t.interviews)
    out = outliers.check_outliers(df, cols, by=["officer"])
    return out.select("record_id", "officer", "question", "value", "issue")


def outlier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Outliers over all valid interviews with site and enumerator context."""
    t = tables(spark, folder)
    cols = form_integer_columns(t.interviews, t.form_questions)
    found = outliers.check_outliers(valid_interviews(spark, t), cols,
                                    carry=["uuid", "idp_code", "enum_name", "today"])
    found = found.where((F.col("value") != P.NULLED_SENTINEL)
                        & ~F.col("question").isin(list(P.OUTLIER_REPORT_EXCLUDE)))
    return found.select("record_id", "uuid", "question", "value", "issue", "idp_code", "enum_name", "today")


def combined_issue_log(spark: SparkSession, folder: str, judged: DataFrame) -> DataFrame:
    """All check results stacked in the issue-log columns."""
    t = tables(spark, folder)
    durations = checks.check_duration(judged, "duration", P.DURATION_MIN, P.DURATION_MAX, issue=P.ISSUE_DURATION, keep=("uuid", "record_id"))
    parts = [duplicate_uuid_check(spark, folder), other_text_check(spark, folder), sentinel_value_check(spark, folder), durations,
             _rule_log(t, valid_interviews(spark, t, judged))]
    return checks.combine_logs([p.select("uuid", "question", "old_value", "issue") for p in parts])


def suppress_issues(spark: SparkSession, folder: str, judged: DataFrame | None = None) -> DataFrame:
    """The combined issue log without the kinds of issue the team does not send."""
    log = combined_issue_log(spark, folder, judged_interviews(spark, tables(spark, folder)) if judged is None else judged)
    out = checks.suppress_issues(log, P.SUPPRESSED_ISSUES, P.SUPPRESSED_QUESTIONS)
    return out.select("uuid", "question", "old_value", "issue", "comment")


def consolidate_officer_logs(spark: SparkSession, folder: str) -> DataFrame:
    """All past returned logs merged and de-duplicated, on interviews still valid."""
    t = tables(spark, folder)
    valid = validated(t, t.interviews.select("uuid", "record_id", "start", "end")).where(F.col("validity") == "Okay")
    out = checks.consolidate_logs(t.cleaning_log, valid, P.SUPPRESSED_ISSUES, P.SUPPRESSED_QUESTIONS)
    return out.select("uuid", "question", "old_value", "issue", "check_id", "check_binding", "change_type",
                      "new_value", "officer", "returned_on")


def log_far_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews held far from their sample point without a reason, as issue rows for the field teams."""
    far = (F.col("distance_to_site") > P.SITE_DISTANCE_LIMIT) & is_blank(F.col("reasons_why_far"))
    return checks.log_issues(tables(spark, folder).interviews, far, "geopoint", P.ISSUE_FAR, "check")


def officer_issue_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Issues on new valid interviews, each with the site, enumerator and informant to contact; one log per officer is written."""
    t = tables(spark, folder)
    judged = judged_interviews(spark, t)
    issues = suppress_issues(spark, folder, judged).drop("comment").distinct().join(new_uuids(judged), "uuid", "left_semi")
    context = ["officer", "idp_code", "district_name", "enum_name", "ki_name", "ki_contact"]
    log = with_context(issues, with_officer(t, t.interviews), context).checkpoint(eager=True)
    write_by_owner(log.withColumn("owner", F.col("officer")), f"{output_root(spark)}/{dataset_table('officer_issue_logs', folder)}", "owner")
    return log.select("uuid", "question", "old_value", "issue", *context)


def unanswered_issues(spark: SparkSession, folder: str) -> DataFrame:
    """Issues on valid interviews that no returned log has answered yet, with the officer to remind."""
    t = tables(spark, folder)
    judged = judged_interviews(spark, t)
    issues = suppress_issues(spark, folder, judged).select("uuid", "question", "issue").distinct().join(
        judged.where(F.col("validity") == "Okay").select("uuid"), "uuid", "left_semi")
    answers = t.cleaning_log.select("uuid", norm_question(F.col("question")).alias("question"), norm_change_type(F.col("change_type")).alias("kind"))
    answered = answers.where(F.coalesce(F.col("kind"), F.lit("")) != "").select("uuid", "question").distinct()
    left = (issues.join(removed_uuids(t.cleaning_log, t.deletion_log), "uuid", "left_anti")
            .join(answered, ["uuid", "question"], "left_anti"))
    return with_context(left, with_officer(t, t.interviews), ["officer", "today"]).select("uuid", "question", "issue", "officer", "today")


def soft_duplicate_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews nearly identical to another at the same site (at most 7 differing answers)."""
    from fieldqc.operators.duplicates import check_soft_duplicates
    from fieldqc.operators.prepare import select_one_questions

    t = tables(spark, folder)
    cols = [q for q, _ in select_one_questions(t.interviews, t.form_questions)]
    return check_soft_duplicates(t.interviews, cols, P.SOFT_DUPLICATE_THRESHOLD, unknown=P.UNKNOWN_ANSWER)
