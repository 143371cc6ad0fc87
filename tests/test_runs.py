"""The composed runs, the stream and the register, against values worked out from the tables or by hand."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.operators import timing
from fieldqc.operators import corrections as C
from fieldqc.operators.prepare import cast_by_form, repair_by_rules, with_context
from fieldqc.plans import checks as plan_checks
from fieldqc.plans import timing as plan_timing
from fieldqc.plans import cleaning, ingest, reference_sql, runs, stream
from fieldqc.sources import SurveyTables
from fieldqc.streaming import committed, incremental_checks, with_source_file
from oracle import spark_rows, sql_rows


def test_multiselect_text_follows_only_columns_that_contradict_it(spark):
    rows = [("a b", 1, 0), ("b other", None, 1), (None, 1, 1), ("x  y", None, 0), ("b", None, 0), (None, 0, None)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "record_id long, q string, q__a int, q__b int")
    got = {r["record_id"]: r["q"] for r in C.sync_multiselect(df, ["q", "absent"]).collect()}
    assert got == {0: "a", 1: "b other", 2: "a b", 3: "x  y", 4: None, 5: None}


def test_release_changes_no_answer_without_a_reason(spark, sf01):
    """Every changed cell of the release has a log entry, or is a multi-select text that a 0/1 column contradicts."""
    t = SurveyTables(spark, sf01)
    released = runs.release_clean_data(spark, sf01)
    gone = {r["uuid"] for r in C.removed_uuids(t.cleaning_log, t.deletion_log).collect()}
    raw_ids = {(r["uuid"], r["record_id"]) for r in t.interviews.select("uuid", "record_id").collect()}
    assert {(r["uuid"], r["record_id"]) for r in released.select("uuid", "record_id").collect()} == {x for x in raw_ids if x[0] not in gone}
    logged = {(r["uuid"], r["question"]) for r in C.normalized_log(t.cleaning_log).collect()}
    changed = C.cell_diff(cast_by_form(t.interviews, t.form_questions), released, ignore=("uuid",), ignore_suffix=()).collect()
    unlogged = [r for r in changed if (r["uuid"], r["question"]) not in logged]
    assert changed and {r["question"] for r in unlogged} <= set(P.MULTISELECT_PARENTS)
    flags = {r["record_id"]: r.asDict() for r in released.collect()}
    for r in unlogged:
        for choice in set((r["old_value"] or "").split()) ^ set((r["new_value"] or "").split()):
            assert flags[r["record_id"]][f"{r['question']}__{choice}"] == int(choice in (r["new_value"] or "").split())
    minutes = released.where("nfi_access_distance_min_male = '1530'").select("nfi_access_distance_min_male_minutes").distinct()
    assert [r[0] for r in minutes.collect()] == [15]


def test_repair_run_logs_exactly_the_cells_it_changed(spark, sf001):
    t = SurveyTables(spark, sf001)
    log = runs.repair_and_diff_run(spark, sf001, run_id="check")
    path = log.inputFiles()[0].split("/change_log/")[0] + "/repaired_interviews"
    kept = t.interviews.join(t.deletion_log.select("uuid"), "uuid", "left_anti")
    repaired = spark.read.parquet(path)
    assert repaired.count() == kept.select("record_id").distinct().count()
    want = C.cell_diff(kept, repaired, ignore=C.DIFF_IGNORE, ignore_suffix=())
    columns = ["record_id", "uuid", "question", "old_value", "new_value"]
    got = {tuple(r) for r in log.select(*columns).collect()}
    assert got == {tuple(r) for r in want.select(*columns).collect()}
    assert {"tent", "water_treatment_methods"} <= {r[2] for r in got}


def test_daily_run_writes_each_new_issue_once(spark, sf001):
    log = runs.daily_monitoring_run(spark, sf001)
    rows = log.collect()
    assert len(rows) == len({(r["officer"], r["uuid"], r["question"], r["old_value"], r["issue"], r["check_id"]) for r in rows}) > 0
    new = {r["uuid"] for r in ingest.new_submissions(spark, sf001).collect()}
    assert {r["uuid"] for r in rows} <= new
    want = f"""SELECT uuid, question FROM ({reference_sql()['other_text_check'].strip().rstrip(';')})"""
    other = {tuple(r) for r in sql_rows(sf001, want) if r[0] in new}
    valid = {r["uuid"] for r in rows if r["check_id"] == "other_text"}
    assert {(r["uuid"], r["question"]) for r in rows if r["check_id"] == "other_text"} == {x for x in other if x[0] in valid} != set()
    assert not {r["issue"] for r in rows} & set(P.SUPPRESSED_ISSUES)


def test_stream_gives_one_result_for_one_file_and_for_parts(spark, sf001, tmp_path):
    t = SurveyTables(spark, sf001)
    root = str(tmp_path / "parts")
    ordered = t.interviews.orderBy("export_index")
    ordered.repartitionByRange(3, "export_index").write.parquet(f"{root}/interviews.parquet")
    t.check_rules.write.parquet(f"{root}/check_rules.parquet")
    columns = ["uuid", "record_id", "check_id", "question", "old_value", "issue"]
    parts = stream.incremental_checks_stream(spark, root).select(*columns)
    assert spark_rows(parts) == spark_rows(stream.incremental_checks_stream(spark, sf001).select(*columns)) and parts.count() > 0


def test_a_lost_stream_checkpoint_neither_skips_nor_repeats_interviews(spark, sf001, tmp_path):
    """Files land before and after the checkpoint folder is replaced; outputs stay where they were."""
    t = SurveyTables(spark, sf001)
    rules = t.check_rules.limit(0).union(spark.createDataFrame([("all", "true", "seen", ["uuid"])], t.check_rules.schema))
    data = str(tmp_path / "interviews.parquet")

    def land(uuids, checkpoint):
        rows = t.interviews.dropDuplicates(["uuid"]).orderBy("uuid").limit(6).withColumn("n", F.row_number().over(Window.orderBy("uuid")))
        rows.where(F.col("n").isin(uuids)).drop("n").coalesce(1).write.mode("append").parquet(data)
        source = with_source_file(spark.readStream.schema(t.interviews.schema).parquet(data))
        incremental_checks(source, str(tmp_path / "out"), rules, lambda df: df.withColumn("validity", F.lit("Okay")),
                           str(tmp_path / checkpoint)).awaitTermination()
        return committed(spark, str(tmp_path / "out"), "issue_log").groupBy("uuid").count().collect()
    assert len(land([1, 2], "first")) == 2
    again = land([3], "second")
    assert len(again) == 3 and {r["count"] for r in again} == {1}
    # The second stream goes on, and its batch 1 is not taken for one of the first stream.
    last = land([2, 4, 5], "second")
    assert len(last) == 5 and {r["count"] for r in last} == {1}
    assert committed(spark, str(tmp_path / "out"), "files").count() >= 3
    assert spark.read.parquet(str(tmp_path / "out" / "commits")).where("stream is not null").select("stream").distinct().count() == 2


@pytest.fixture
def corrected(spark):
    """Raw rows, a log and the table that applying it gives. All values are made up."""
    raw = spark.createDataFrame([("a", 1, "x", 5, "t"), ("b", 2, "y", 6, None), ("c", 3, "z", 7, "u"), ("d", 4, "w", 8, "v")],
                                "uuid string, record_id long, q string, n int, q_other string")
    log = spark.createDataFrame([
        ("a", "q", "x", "change_response", "xx"), ("a", "q_other", "t", "blank_response", None), ("b", "n", "6", "change_response", "6"),
        ("b", "n", "6", "no_action", None), ("c", "n", "7", "change_response", "seven"), ("d", None, None, "remove_survey", None)],
        "uuid string, question string, old_value string, change_type string, new_value string").withColumn("returned_on", F.lit(dt.date(2026, 4, 1)))
    gone = spark.createDataFrame([], "uuid string")
    return raw, C.apply_log(raw, log, gone)[0], log, gone


def findings(*tables):
    return sorted(((r["uuid"], r["question"], r["status"]) for r in C.reconcile(*tables).collect()), key=str)


def test_a_correctly_applied_log_leaves_only_what_review_turned_down(corrected):
    assert findings(*corrected) == [("c", "n", "change_not_applied")]


@pytest.mark.parametrize("fault, expected", [
    (lambda df: df.withColumn("q", F.when(F.col("uuid") == "a", "x").otherwise(F.col("q"))), ("a", "q", "change_not_applied")),
    (lambda df: df.withColumn("q", F.when(F.col("uuid") == "a", "zz").otherwise(F.col("q"))), ("a", "q", "value_mismatch")),
    (lambda df: df.withColumn("q_other", F.when(F.col("uuid") == "b", "new").otherwise(F.col("q_other"))), ("b", "q_other", "change_not_logged")),
    (lambda df: df.where("uuid <> 'b'"), ("b", None, "deletion_not_logged")),
    (lambda df: df.union(df.limit(1).withColumns({"uuid": F.lit("d"), "record_id": F.lit(4).cast("long")})), ("d", None, "deletion_not_applied")),
    (lambda df: df.union(df.limit(1).withColumns({"uuid": F.lit("e"), "record_id": F.lit(9).cast("long")})), ("e", None, "survey_added")),
])
def test_each_planted_fault_is_the_only_new_finding(corrected, fault, expected):
    raw, clean, log, gone = corrected
    found = findings(raw, fault(clean), log, gone)
    assert set(found) - {("c", "n", "change_not_applied")} == {expected}


def test_reconcile_marks_a_wrong_old_value(corrected):
    raw, clean, log, gone = corrected
    log = log.withColumn("old_value", F.when(F.col("new_value") == "xx", "other").otherwise(F.col("old_value")))
    assert ("a", "q", "old_value_mismatch") in findings(raw, clean, log, gone)


def test_reconcile_stores_only_the_cells_in_question(spark, odd, monkeypatch):
    """No copy of the wide interview table is stored, and only changed or logged cells leave it."""
    kind, stored = type(spark.range(1)), []
    checkpoint = kind.checkpoint
    monkeypatch.setattr(kind, "checkpoint", lambda df, eager=True: stored.append(len(df.columns)) or checkpoint(df, eager))
    assert cleaning.reconcile_cleaning(spark, odd).count() > 0
    assert stored and max(stored) < 20
    raw = spark.createDataFrame([("a", 1, "x y", 5), ("b", 2, "z", 6)], "uuid string, record_id long, q string, n int")
    clean = raw.withColumn("q", F.when(F.col("uuid") == "a", "y x").otherwise("w"))
    cells = C.compared_cells(raw, clean, spark.createDataFrame([("a", "n"), ("c", "q")], "uuid string, question string"))
    assert sorted(map(tuple, cells.collect())) == [("a", 1, "n", "5", "5", False), ("a", 1, "q", "x y", "y x", False), ("b", 2, "q", "z", "w", True)]


def test_log_order_spreads_rows_without_a_key(spark, sf01):
    rows = cleaning.order_cleaning_log(spark, sf01).collect()
    assert sorted(r["position"] for r in rows) == list(range(1, len(rows) + 1))


def test_context_comes_from_one_whole_row(spark):
    df = spark.createDataFrame([("u", 2, 1, "late", "x"), ("u", 1, 1, None, "y")], "uuid string, export_index int, record_id int, a string, b string")
    got = with_context(spark.createDataFrame([("u",), ("v",)], "uuid string"), df, ["a", "b"]).collect()
    assert sorted((r["uuid"], r["a"], r["b"]) for r in got) == [("u", None, "y"), ("v", None, None)]


def test_first_rule_that_holds_repairs_the_first_match(spark):
    df = spark.createDataFrame([("X-1-1", True), ("X-1-1", None), ("Y-1-1", True), (None, True)], "c string, flag boolean")
    out = df.select(repair_by_rules(F.col("c"), [(F.col("flag"), "^X-", "X-2-"), (F.lit(True), "1", "1(U)")]).alias("r"))
    assert [r["r"] for r in out.collect()] == ["X-2-1-1", "X-1(U)-1", "Y-1-1", None]


def test_shared_dataset_stops_at_an_unknown_variable(spark, sf001):
    book = cleaning.publish_shared_dataset(spark, sf001)
    names = {r["column"] for r in book.collect()}
    assert "uuid" in names and not names & {*P.PERSONAL_COLUMNS, *P.RETIRED_VARIABLES}
    with pytest.raises(ValueError, match="no_such_variable"):
        cleaning.publish_shared_dataset(spark, sf001, ["no_such_variable"])


def test_follow_up_logs_hold_what_suppressed_issues_leave(spark, sf001):
    issues = {(r["uuid"], r["question"], r["issue"]) for r in plan_checks.suppress_issues(spark, sf001).collect()}
    t = SurveyTables(spark, sf001)
    open_ = {(r["uuid"], r["question"], r["issue"]) for r in plan_checks.unanswered_issues(spark, sf001).collect()}
    answered = {(r["uuid"], r["question"]) for r in C.normalized_log(t.cleaning_log).where("coalesce(kind, '') <> ''").collect()}
    removed = {r["uuid"] for r in C.removed_uuids(t.cleaning_log, t.deletion_log).collect()}
    valid = {r["uuid"] for r in plan_timing.interview_validity(spark, sf001).where("validity = 'Okay'").collect()}
    assert open_ == {i for i in issues if i[0] in valid - removed and i[:2] not in answered} != set()
    new = {r["uuid"] for r in ingest.new_submissions(spark, sf001).collect()}
    sent = plan_checks.officer_issue_logs(spark, sf001).collect()
    assert {(r["uuid"], r["question"], r["issue"]) for r in sent} == {i for i in issues if i[0] in new}
    assert len(sent) == len({(r["uuid"], r["question"], r["old_value"], r["issue"]) for r in sent})


@pytest.mark.parametrize("job", ["suppress_issues", "officer_issue_logs", "unanswered_issues"])
def test_issue_jobs_work_through_the_audit_trail_once(spark, sf001, monkeypatch, job):
    calls = []
    original = timing.audit_active_minutes
    monkeypatch.setattr(timing, "audit_active_minutes", lambda events: calls.append(1) or original(events))
    assert getattr(plan_checks, job)(spark, sf001).count() > 0
    assert len(calls) == 1
