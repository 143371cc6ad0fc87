"""Jobs that land and prepare the raw export and the audit trails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldqc import presets as P
from fieldqc.functions import (
    col_of,
    is_blank,
    site_code,
    string_columns,
    title_words,
)
from fieldqc.operators import prepare
from fieldqc.operators.timing import dedupe_events
from fieldqc.plans.common import dataset_table, judged_interviews, tables
from fieldqc.sources.files import classify_payload_lines, land_payload_lines, read_large_csv
from fieldqc.sources.sinks import write_run


def typed_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """One row per submission, integer questions cast, with site code, district and copies."""
    t = tables(spark, folder)
    df = prepare.cast_by_form(t.interviews, t.form_questions)
    one = prepare.one_row_per_key(df, "record_id", count_as="copies")
    return one.withColumns({
        "site_code": site_code(F.col("idp_code")),
        "district": title_words(F.col("district_name")),
        "submission_date": F.to_date(F.col("submission_time")),
    })


def ingest_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Land the typed interview table (written in full) and return its key columns."""
    landed = write_run(spark, typed_interviews(spark, folder), dataset_table("interviews_typed", folder))
    return landed.select("uuid", "record_id", "export_index", "start", "end", "submission_time",
                         "submission_date", "site_code", "district", "copies")


def standardize_column_names(spark: SparkSession, folder: str) -> DataFrame:
    """Standard name of every export column, by position."""
    cols = tables(spark, folder).interviews.columns
    rows = [(i + 1, raw, new) for i, (raw, new) in enumerate(zip(cols, prepare.standard_names(cols)))]
    return spark.createDataFrame(rows, "position int, raw_name string, name string")


def cast_by_form(spark: SparkSession, folder: str) -> DataFrame:
    """Integer questions held as text, raw and cast, one row per interview and question."""
    t = tables(spark, folder)
    df = t.interviews
    cols = prepare.text_integer_questions(df, t.form_questions)
    cast = prepare.cast_by_form(df.select("record_id", *[col_of(c).alias(f"{c}\u0001raw") for c in cols],
                                          *[col_of(c) for c in cols]), t.form_questions)
    pairs = [F.struct(F.lit(c).alias("question"), col_of(f"{c}\u0001raw").alias("raw"),
                      col_of(c).alias("value")) for c in cols]
    return cast.select("record_id", F.inline(F.array(*pairs)))


# Text columns that stay text whatever their values look like.
KEEP_AS_TEXT = ("uuid", "deviceid", "idp_code", "ki_contact", "referral_phone", "geopoint",
                "duration_site_established")


def infer_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Narrowest type each text column's values fit, listed columns kept as text."""
    return prepare.infer_types(tables(spark, folder).interviews, KEEP_AS_TEXT)


def drop_sensitive_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews without audit-link columns; reduced to ids and the column count."""
    df = prepare.anonymise(tables(spark, folder).interviews, P.SENSITIVE_COLUMNS)
    return df.select("uuid", "record_id", F.lit(len(df.columns)).alias("column_count"))


def filter_eligible_interviews(spark: SparkSession, folder: str) -> DataFrame:
    """Consenting interviews from the collection period."""
    df = prepare.filter_eligible(tables(spark, folder).interviews, since=P.COLLECTION_START,
                                 equals={"consent": "yes"})
    return df.select("uuid", "record_id", "today", "consent")


def filter_coverage_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews in the regions a team covers."""
    df = prepare.filter_coverage(tables(spark, folder).interviews, P.COVERAGE_REGIONS)
    return df.select("uuid", "record_id", "localisation_region")


def normalize_site_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Canonical site code of each interview and whether the frame has it."""
    t = tables(spark, folder)
    codes = (t.site_frame.select(site_code(F.col("idp_code")).alias("site_code"))
             .where(F.col("site_code").isNotNull()).distinct().withColumn("_in", F.lit(True)))
    df = t.interviews.select("record_id", "idp_code", site_code(F.col("idp_code")).alias("site_code"))
    return (df.join(codes, "site_code", "left")
            .select("record_id", "idp_code", "site_code", F.coalesce("_in", F.lit(False)).alias("in_frame")))


def repair_site_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Site codes entered in an outdated form, rewritten by the first rule that applies."""
    df = tables(spark, folder).interviews
    outdated = (F.col("today") == F.to_date(F.lit(P.OUTDATED_DAY))) & (F.col("localisation_region") == P.OUTDATED_REGION)
    rules = [(outdated, "^CCCM-", "CCCM-2023-"), (F.col("idp_code").isin(*P.MOVED_SITES), "SO0901", "SO0901(U)")]
    return df.select("record_id", "idp_code", prepare.repair_by_rules(F.col("idp_code"), rules).alias("repaired"))


def recode_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Travel bands to label codes; the referral answer to Yes or No."""
    df = tables(spark, folder).interviews
    m, f, food = P.BAND_COLUMNS
    return df.select(
        "record_id",
        prepare.recode_exact(F.col(m), P.BAND_CODES).alias("nfi_male"),
        prepare.recode_exact(F.col(f), P.BAND_CODES).alias("nfi_fem"),
        prepare.recode_exact(F.col(food), P.BAND_CODES).alias("food"),
        prepare.recode_prefix(F.col("referral_person"), P.REFERRAL_CODES).alias("referral_yn"))


def band_to_minutes(spark: SparkSession, folder: str) -> DataFrame:
    """Travel bands as lower-bound minutes, daily (999 for unknown) and release (null)."""
    df = tables(spark, folder).interviews
    m, f, food = P.BAND_COLUMNS
    daily = {n: prepare.band_to_number(F.col(c), P.BAND_MINUTES, P.BAND_UNKNOWN_DAILY)
             for n, c in (("nfi_male", m), ("nfi_fem", f), ("food", food))}
    release = {f"{n}_release": prepare.band_to_number(F.col(c), P.BAND_MINUTES)
               for n, c in (("nfi_male", m), ("nfi_fem", f), ("food", food))}
    return df.select("record_id", *[v.alias(k) for k, v in {**daily, **release}.items()])


def assign_officer(spark: SparkSession, folder: str) -> DataFrame:
    """The officer responsible for each interview's site, or No_FO."""
    t = tables(spark, folder)
    df = prepare.assign_owner(t.interviews.select("record_id", "idp_code"), t.site_frame, t.officer_areas)
    return df.select("record_id", "site_code", "officer")


def attach_choice_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The form's label next to each coded select_one answer."""
    t = tables(spark, folder)
    return prepare.attach_labels(t.interviews, t.form_questions, t.form_choices)


def first_submission_per_uuid(spark: SparkSession, folder: str) -> DataFrame:
    """The first row of each uuid in export order."""
    df = tables(spark, folder).interviews.select(
        "uuid", "record_id", "export_index", "submission_time", "cccm_populationestimates_individuals")
    return prepare.first_per_key(df, "uuid", ["export_index", "record_id"])


def apply_deletions(spark: SparkSession, folder: str) -> DataFrame:
    """Interview and cleaning-log rows whose uuid is not in the deletion log."""
    t = tables(spark, folder)
    a = prepare.apply_deletions(t.interviews.select("uuid"), t.deletion_log)
    b = prepare.apply_deletions(t.cleaning_log.select("uuid"), t.deletion_log)
    return (a.select(F.lit("interviews").alias("source"), "uuid")
            .unionByName(b.select(F.lit("cleaning_log").alias("source"), "uuid")))


def new_submissions(spark: SparkSession, folder: str) -> DataFrame:
    """Valid interviews whose uuid was not in the previous export."""
    return new_uuids(judged_interviews(spark, tables(spark, folder)))


def new_uuids(judged: DataFrame) -> DataFrame:
    """The uuids of :func:`new_submissions` from interviews that are judged already."""
    cut = F.to_timestamp(F.lit(P.PREVIOUS_EXPORT_CUTOFF))
    current = judged.where((F.col("submission_time") >= cut) & (F.col("validity") == "Okay"))
    return prepare.new_submissions(current, judged.where(F.col("submission_time") < cut)).select("uuid").distinct()


def derive_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """The release's derived indicators, recomputed from the answers."""
    df = prepare.derive_indicators(tables(spark, folder).interviews)
    return df.select("record_id", "individuals_20pct", "net_arrivals", "months", "submission_date")


def site_age_months(spark: SparkSession, folder: str) -> DataFrame:
    """Site age in months from the reported duration and its unit."""
    df = prepare.derive_indicators(tables(spark, folder).interviews)
    return df.select("record_id", "months")


def row_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Shelter share totals, strict and lenient, beside the stored total."""
    df = tables(spark, folder).interviews
    return df.select("record_id",
                     prepare.row_total(P.SHELTER_SHARES).cast("int").alias("strict"),
                     prepare.row_total(P.SHELTER_SHARES, skip_nulls=True).cast("int").alias("lenient"),
                     F.col("shelter_sum").alias("stored"))


def pii_column_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Filled values per column that may hold personal data."""
    df = tables(spark, folder).interviews
    text = set(string_columns(df))
    cols = [c for c in df.columns if any(p in c.lower() for p in P.PII_PATTERNS)]
    aggs = [F.count_if(~is_blank(col_of(c)) if c in text else col_of(c).isNotNull()).alias(c) for c in cols]
    wide = df.agg(*aggs)
    pairs = [F.struct(F.lit(c).alias("column"), col_of(c).cast("long").alias("filled")) for c in cols]
    return wide.select(F.inline(F.array(*pairs)))


def value_frequency(spark: SparkSession, folder: str, column: str = "ki_role") -> DataFrame:
    """Interview rows per answer of a column (here the informant role)."""
    from fieldqc.operators.reports import frequency

    return frequency(tables(spark, folder).interviews, column)


def land_audit_trails(spark: SparkSession, folder: str) -> DataFrame:
    """Land the audit trail as one event table with each event's length."""
    ev = dedupe_events(tables(spark, folder).audit_events).drop("blk")
    ev = ev.withColumn("length_ms", F.col("end") - F.col("start"))
    landed = write_run(spark, ev.select("uuid", "seq", "event", "node", "start", "end", "length_ms"),
                       dataset_table("audit_events_landed", folder))
    return landed


def pending_audit_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Interviews with an audit link whose trail has not been landed."""
    t = tables(spark, folder)
    landed = t.audit_events.select("uuid").distinct()
    links = t.interviews.where(~is_blank(F.col("audit_url"))).select("uuid", "audit_url")
    return links.join(landed, "uuid", "left_anti").distinct()


def classify_fetched_audits(interviews: DataFrame, fetched_lines: DataFrame) -> DataFrame:
    """Class each audit link's fetched body before it is landed.

    ``fetched_lines`` holds the fetched bodies as ``uuid, line_no, line`` rows
    (line 0 is the first line of the body). Every interview with a non-blank
    ``audit_url`` gets one row: ``missing`` when nothing came back, ``not
    found`` when the server answered that the attachment does not exist,
    ``usable`` when the body is a CSV trail whose header names the event,
    node, start and end fields and at least one event follows, else
    ``invalid``. Only usable bodies should be landed.
    """
    links = interviews.where(~is_blank(F.col("audit_url"))).select("uuid", "audit_url").distinct()
    classes = classify_payload_lines(fetched_lines)
    out = links.join(classes, "uuid", "left")
    return out.select("uuid", "audit_url",
                      F.coalesce(F.col("payload_class"), F.lit("missing")).alias("payload_class"),
                      F.coalesce(F.col("data_lines"), F.lit(0).cast("long")).alias("data_lines"))


def land_fetched_audits(interviews: DataFrame, fetched_lines: DataFrame) -> DataFrame:
    """The events of every usable fetched body, ready to append to the landed trail table."""
    return land_payload_lines(fetched_lines, classify_fetched_audits(interviews, fetched_lines))


def form_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Class, choices and 0/1 columns of every question that the interviews hold."""
    t = tables(spark, folder)
    return prepare.question_catalog(t.interviews, t.form_questions, t.form_choices)


def import_csv_files(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The form export's CSV files as the typed interview table, written whole; returns the written table."""
    return write_run(spark, read_large_csv(spark, path, schema), "imported_interviews")
