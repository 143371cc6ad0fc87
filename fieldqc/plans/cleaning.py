"""Jobs on the returned cleaning logs: review, apply, diff and reconcile."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.functions import col_of, is_blank, norm_change_type, norm_question, value_text
from fieldqc.operators import corrections as C
from fieldqc.operators.prepare import anonymise, apply_deletions, drop_tracked, one_row_per_key, ticked_choices
from fieldqc.operators.repair import null_sentinels
from fieldqc.plans.common import dataset_table, tables
from fieldqc.session import ensure_checkpoint_dir, new_run_id, output_root
from fieldqc.sources.files import decode_workbooks, workbook_table
from fieldqc.sources.sinks import write_release, write_run
from fieldqc.sources.tables import collect_bounded


def prepare_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """The returned log split into interviews to remove and changes to apply."""
    t = tables(spark, folder)
    out = C.prepare_log(t.cleaning_log, t.deletion_log)
    return out.select("part", "uuid", "question", "old_value", "new_value")


def review_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """Log entries that cannot be applied safely, with the reason."""
    t = tables(spark, folder)
    return C.review_findings(t.interviews, t.cleaning_log)


def apply_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """Clean interview data from the field decisions; writes the clean table and the applied log."""
    t = tables(spark, folder)
    clean, applied = C.apply_log(t.interviews, t.cleaning_log, t.deletion_log)
    paths = write_release(spark, {"clean_interviews": clean, "applied_log": applied},
                          root=f"{output_root(spark)}/{dataset_table('cleaning', folder)}")
    return spark.read.parquet(paths["applied_log"]).select("uuid", "record_id", "question", "new_value")


def sentinel_diff(raw: DataFrame) -> DataFrame:
    """Cells that nulling the 999 code changes, compared row by row without a join."""
    one = one_row_per_key(raw, "record_id")
    compared = C.diff_columns(one.columns)
    types = {f.name: f.dataType for f in one.schema.fields}
    before = one.withColumn("_before", F.struct(*[col_of(c) for c in compared]))
    after = null_sentinels(before)
    pairs = [(c, value_text(F.col("_before")[c], types[c]), value_text(col_of(c), types[c])) for c in compared]
    return C.changed_cells(after, ["record_id", "uuid"], pairs)


def cell_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cells that differ between raw interviews and their repaired version (999 nulled)."""
    out = sentinel_diff(tables(spark, folder).interviews)
    return out.select("record_id", "uuid", "question", "old_value", "new_value")


def logged_cells(log: DataFrame) -> DataFrame:
    """Distinct (uuid, question) the log says were changed or blanked."""
    kind = norm_change_type(F.col("change_type"))
    return (log.where(kind.isin(C.CHANGE, C.BLANK))
            .select("uuid", norm_question(F.col("question")).alias("question")).distinct())


def compare_log_to_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Cells logged but unchanged, and cells changed but not logged."""
    t = tables(spark, folder)
    return C.compare_log_to_diff(logged_cells(t.cleaning_log), sentinel_diff(t.interviews))


def reconcile_cleaning(spark: SparkSession, folder: str, clean: DataFrame | None = None) -> DataFrame:
    """Unapplied, mismatched or unlogged changes and deletions between raw data, clean data and the log.

    Without a ``clean`` table the log is applied afresh; what remains are then
    the entries that the review turned down.
    """
    t = tables(spark, folder)
    if clean is None:
        clean, _ = C.apply_log(t.interviews, t.cleaning_log, t.deletion_log)
    return C.reconcile(t.interviews, clean, t.cleaning_log, t.deletion_log)


def multiselect_parents(form: DataFrame, df: DataFrame) -> list[str]:
    rows = collect_bounded(form.where(F.col("type").startswith("select_multiple")).select("name").distinct(),
                           what="form_questions")
    names = {r["name"] for r in rows}
    return [c for c in df.columns if c in names]


def rebuild_multiselect_parents(spark: SparkSession, folder: str) -> DataFrame:
    """Multi-select text rebuilt from its 0/1 choice columns, and whether it changed."""
    return C.rebuild_multiselect(tables(spark, folder).interviews, P.MULTISELECT_PARENTS)


def schema_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Positions where the column names of two versions of the data differ.

    The second version adds the form's questions missing from the data, in
    form order, and drops the audit-link columns.
    """
    t = tables(spark, folder)
    left = t.interviews.columns
    ordered = t.form_questions.withColumn("_i", F.monotonically_increasing_id())
    rows = collect_bounded(ordered.groupBy("name").agg(F.min("_i").alias("_i")).orderBy("_i"),
                           what="form_questions")
    present = set(left)
    right = [c for c in left + [r["name"] for r in rows if r["name"] not in present]
             if c not in P.SENSITIVE_COLUMNS]
    return spark.createDataFrame(C.schema_diff(left, right), "position int, left_name string, right_name string")


def order_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """The returned log sorted by interview, question and old value, numbered from 1.

    The sort is range-partitioned; positions come from per-partition counts
    of the sorted data, which is checkpointed once so both passes see the
    same partitions. No task holds more than one range of the log.
    """
    log = tables(spark, folder).cleaning_log
    key = F.concat(F.col("uuid"), F.lit("_"), F.col("question"), F.lit("_"), F.col("old_value"))
    ensure_checkpoint_dir(spark)
    ordered = (log.select(key.alias("sort_key"), "uuid", "question", "old_value")
               .orderBy(F.col("sort_key").asc_nulls_last(), "uuid", "question", "old_value")
               .withColumn("_pid", F.spark_partition_id()))
    ordered = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    offset = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    sizes = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    from pyspark.sql import Window

    before = sizes.withColumn("_start", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = ordered.join(F.broadcast(before.select("_pid", "_start")), "_pid")
    return out.select((F.col("_start") + offset + 1).cast("long").alias("position"),
                      "sort_key", "uuid", "question", "old_value")


def dedupe_cleaning_log(spark: SparkSession, folder: str) -> DataFrame:
    """One entry per interview, question and old value: the first returned."""
    log = tables(spark, folder).cleaning_log
    out = C.dedupe_log(log.select("uuid", "question", "old_value", "returned_on", "source_file"))
    return out.select("uuid", "question", "old_value", "returned_on", "source_file")


def corrected_share_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Undeleted interviews whose corrected shelter shares add up to exactly 100."""
    t = tables(spark, folder)
    log = t.cleaning_log.where((norm_change_type(F.col("change_type")) == C.CHANGE)
                               & F.col("question").isin(list(P.SHELTER_QUESTIONS)))
    log = apply_deletions(log, t.deletion_log)
    per = log.groupBy("uuid").agg(F.sum(F.trim(F.col("new_value")).try_cast("double")).alias("total"))
    return per.where(F.col("total") == 100)


def latest_log_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each officer's most recent returned workbook."""
    log = tables(spark, folder).cleaning_log
    dated = log.withColumn("file_date", F.try_to_date(F.regexp_extract("source_file", r"(\d{4}-\d{2}-\d{2})", 1),
                                                      "yyyy-MM-dd"))
    dated = dated.where(F.col("file_date").isNotNull())
    latest = (dated.groupBy("officer").agg(F.max(F.struct("file_date", "source_file")).alias("_l"))
              .select(F.col("officer").alias("_o"), F.col("_l.source_file").alias("_f")))
    j = dated.join(latest, dated["officer"].eqNullSafe(latest["_o"]) & (dated["source_file"] == latest["_f"]))
    return j.drop("_o", "_f")


LOG_TEXT_COLUMNS = ("uuid", "question", "old_value", "issue", "check_id", "check_binding", "change_type", "new_value", "officer")


def import_log_workbooks(workbooks: DataFrame, sheet: str = "cleaning_log") -> DataFrame:
    """Returned cleaning-log workbooks (``path, content``) as one typed table, a row per sheet row."""
    rows = workbook_table(decode_workbooks(workbooks, sheet), [*LOG_TEXT_COLUMNS, "returned_on"])
    return rows.select(*LOG_TEXT_COLUMNS, "source_file", F.try_to_date("returned_on").alias("returned_on"))


def stack_returned_logs(spark: SparkSession, folder: str) -> DataFrame:
    """All returned logs in one table with their file, exact repeats dropped; written."""
    log = tables(spark, folder).cleaning_log
    stacked = log.withColumn("change_type", norm_change_type(F.col("change_type"))).distinct()
    return write_run(spark, stacked, dataset_table("returned_logs", folder))


def publish_shared_dataset(spark: SparkSession, folder: str, retired: Iterable[str] = P.RETIRED_VARIABLES) -> DataFrame:
    """Publish consenting clean interviews without personal data and retired variables; returns the codebook of what remains."""
    t = tables(spark, folder)
    tracker = spark.createDataFrame([(v, "Removed") for v in retired], "variable string, action string")
    drop_tracked(t.interviews, tracker)  # an unknown variable stops the job before any work is done
    clean, _ = C.apply_log(t.interviews, t.cleaning_log, t.deletion_log)
    shared = anonymise(drop_tracked(one_row_per_key(clean, "record_id").where("consent = 'yes'"), tracker), P.PERSONAL_COLUMNS)
    run_id, root = new_run_id(), f"{output_root(spark)}/{dataset_table('shared', folder)}"
    shared = spark.read.parquet(write_release(spark, {"interviews": shared}, run_id, root)["interviews"])

    names = spark.createDataFrame(list(enumerate(shared.columns, 1)), "position int, column string")
    cells = F.array(*[F.struct(F.lit(c).alias("column"), col_of(c).cast("string").alias("value")) for c in shared.columns])
    filled = shared.select(F.inline(cells)).where(~is_blank(F.col("value"))).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = filled.groupBy("column").agg(F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"))
    labels = t.form_questions.groupBy(F.col("name").alias("column")).agg(F.min("label").alias("label"))
    codebook = names.join(labels, "column", "left").join(counts, "column", "left").select(
        "position", "column", "label", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("filled", "distinct_values")])
    return spark.read.parquet(write_release(spark, {"codebook": codebook}, run_id, root)["codebook"])


def expand_other_recodes(spark: SparkSession, folder: str) -> DataFrame:
    """Recoded 'other' answers expanded into edits of the text and both dummies."""
    t = tables(spark, folder)
    return C.expand_other_recodes(t.cleaning_log, ticked_choices(t.interviews, t.form_questions, t.form_choices))

