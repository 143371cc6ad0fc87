"""Hand-worked cases for the operators, on small rows built here (all values made up)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fieldqc.operators import corrections as C
from fieldqc.operators import outliers, prepare, repair as R, reports, timing
from fieldqc.operators.prepare import repeats_after_first

AUDIT = "uuid string, seq long, event string, node string, start long, end long"


def _trail(spark, uuid="a"):
    rows = [("", 0, None), ("q1", 1000, 61000), ("q2", 61000, 181000), ("q3", 61000, 181000),
            ("geopoint", 181000, 781000), ("q4", 781000, 811000)]
    return spark.createDataFrame([(uuid, i, "question", n, s, e) for i, (n, s, e) in enumerate(rows)], AUDIT)


@pytest.mark.parametrize("block", [1 << 16, 2, 1])
def test_active_minutes_drop_first_and_repeats(spark, block):
    got = timing.audit_active_minutes(_trail(spark), block=block).collect()
    assert [(r.uuid, r.active_minutes, r.events) for r in got] == [("a", 2, 2)]


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_active_minutes_counting_first_event(spark, block):
    got = timing.audit_active_minutes(_trail(spark), drop_first=False, block=block).first()
    assert got.active_minutes == 4


def test_active_minutes_open_event_and_empty_trail(spark):
    rows = [("one", 1, "form start", "", 0, None),
            ("open", 1, "question", "q1", 0, 1000), ("open", 2, "question", "q2", 60000, None),
            ("twice", 1, "question", "q1", 0, 60000), ("twice", 1, "question", "q1", 0, 60000),
            ("twice", 2, "question", "q2", 60000, 150000)]
    got = {r.uuid: (r.active_minutes, r.events)
           for r in timing.audit_active_minutes(spark.createDataFrame(rows, AUDIT)).collect()}
    assert got == {"one": (0, 0), "open": (None, 1), "twice": (2, 1)}


def test_null_start_drops_itself_and_the_next(spark):
    rows = [("n", 1, "q", "a", 0, 60000), ("n", 2, "q", "b", None, 120000),
            ("n", 3, "q", "c", 120000, 180000), ("n", 4, "q", "d", 180000, 240000)]
    got = timing.audit_active_minutes(spark.createDataFrame(rows, AUDIT)).first()
    assert (got.active_minutes, got.events) == (1, 1)


def test_validity_bounds_and_overrides(spark):
    base = dt.datetime(2026, 3, 5, 8, 0)
    rows = [(f"u{m}", i, base, base + dt.timedelta(minutes=m) if m is not None else None)
            for i, m in enumerate([24, 25, 120, 121, None])]
    df = spark.createDataFrame(rows, "uuid string, record_id long, start timestamp, end timestamp")
    audit = spark.createDataFrame([], AUDIT)
    over = spark.createDataFrame(
        [("u24", "Okay", base, "r"), ("u24", "invalid", base, "r"), ("u121", "Okay", base, "r"),
         ("u121", None, base + dt.timedelta(days=1), "r")],
        "uuid string, validity string, decided_at timestamp, reviewer string")
    got = {r.uuid: (r.computed, r.validity) for r in timing.with_validity(df, audit, over).collect()}
    assert got["u24"] == ("invalid", "invalid")
    assert got["u25"] == ("Okay", "Okay") and got["u120"] == ("Okay", "Okay")
    assert got["u121"] == ("invalid", "Okay")
    assert got["uNone"] == ("Okay", "Okay")


def test_reinclusion_window(spark):
    df = spark.createDataFrame([(19, None), (20, " "), (24, None), (25, None), (22, "seen")],
                               "duration long, any_comments string")
    assert sorted(r.duration for r in timing.reinclusion_candidates(df).collect()) == [20, 24]


def test_collection_progress(spark):
    iv = spark.createDataFrame([(i, " s1", "Okay" if i < 5 else "invalid") for i in range(6)]
                               + [(9, "s1", "Okay"), (9, "s1", "Okay"), (20, "zz", "Okay")],
                               "record_id long, idp_code string, validity string")
    frame = spark.createDataFrame([("S1", 4), ("S2", 4), ("S3", None)], "idp_code string, sample_size int")
    got = {r.idp_code: tuple(r)[1:] for r in reports.collection_progress(iv, frame).collect()}
    assert got == {"S1": (4, 7, 6, 1, -2), "S2": (4, 0, 0, 0, 4), "S3": (None, 0, 0, 0, None)}


def test_iqr_fences(spark):
    df = spark.createDataFrame([(i, v) for i, v in enumerate([1, 2, 3, 10])], "record_id long, x int")
    got = outliers.detect_outliers(df, ["x"], "iqr").collect()
    assert [(r.value, r.issue) for r in got] == [(10, "High outlier")]


def test_sd_fences(spark):
    df = spark.createDataFrame([(i, 10) for i in range(19)] + [(19, 1000)], "record_id long, x int")
    assert [r.value for r in outliers.detect_outliers(df, ["x"], "sd").collect()] == [1000]
    df = spark.createDataFrame([(i, 10) for i in range(9)] + [(9, 1000)], "record_id long, x int")
    assert outliers.detect_outliers(df, ["x"], "sd").count() == 0


@pytest.mark.parametrize("bracketed", [False, True])
def test_exact_quantiles_match_percentile(spark, monkeypatch, bracketed):
    """Also where a sketch first brackets each quantile, with ties, skew and a column without values."""
    if bracketed:
        monkeypatch.setattr(outliers, "SKETCH_ACCURACY", 100)
        monkeypatch.setattr(outliers, "SORTED_VALUES", 1000)
    probs = (0.1, 0.25, 0.5, 0.75, 0.9, 1.0)
    df = spark.range(0, 6000, 1, 5).selectExpr(
        "id % 2 as g", "cast(pmod(id * 7919, 6007) as double) as a", "cast(if(id % 3 = 0, 5, id % 11) as double) as b",
        "if(id % 5 = 0, null, exp(id / 700)) as c", "cast(null as double) as d")
    got = {r["g"]: r["quantiles"] for r in outliers.exact_quantiles(df, [F.col(c) for c in "abcd"], ["g"], probs).collect()}
    want = {r["g"]: r[1:] for r in df.groupBy("g").agg(*[F.percentile(c, list(probs)) for c in "abcd"]).collect()}
    for g, columns in want.items():
        for mine, exact in zip(got[g], columns, strict=True):
            assert mine == ([None] * len(probs) if exact is None else pytest.approx(exact))


def test_outlier_scan_skips_columns_with_two_values(spark):
    rows = [(i, 1, 7, 5) for i in range(30)] + [(30, 900, 900, 5), (31, 1, 8, 5), (31, 1, 8, 5)]
    df = spark.createDataFrame(rows, "record_id long, two int, three int, one int")
    assert [(r["record_id"], r["question"]) for r in outliers.check_outliers(df, ["two", "three", "one"]).collect()] == [(30, "three")]


def test_repeats_after_first_hot_key_and_copies(spark):
    rows = [("hot", i, i) for i in range(50)] + [("hot", 0, 0), ("cold", 7, 7), (None, 1, 1), (None, 2, 2)]
    df = spark.createDataFrame(rows, "k string, o long, record_id long")
    got = repeats_after_first(df, ["k"], ["o"], carry=["record_id"]).collect()
    assert len(got) == 50 and all(r.k == "hot" for r in got)
    assert sorted(r.o for r in got) == list(range(50))


def test_apply_log_actions(spark):
    df = spark.createDataFrame([("u1", 1, 5, "a"), ("u2", 2, 5, "a"), ("u3", 3, 5, "a"), ("u4", 4, 5, "a")],
                               "uuid string, record_id long, x int, t string")
    log = spark.createDataFrame([
        ("u1", "x", "change_response", "7.0", dt.date(2026, 4, 1)),
        ("u2", "x", "blank_response", None, dt.date(2026, 4, 1)),
        ("u3", "x", "no_action", None, dt.date(2026, 4, 1)),
        ("u4", None, " Remove_Survey", None, dt.date(2026, 4, 1))],
        "uuid string, question string, change_type string, new_value string, returned_on date")
    dele = spark.createDataFrame([], "uuid string")
    clean, applied = C.apply_log(df, log, dele)
    assert {r.uuid: r.x for r in clean.collect()} == {"u1": 7, "u2": None, "u3": 5}
    assert sorted((r.uuid, r.new_value) for r in applied.collect()) == [("u1", "7"), ("u2", None)]


def test_cell_diff_tokens(spark):
    raw = spark.createDataFrame([(1, "a b", "a a b", "5")], "record_id long, m1 string, m2 string, n string")
    new = spark.createDataFrame([(1, "b a", "a b", None)], "record_id long, m1 string, m2 string, n string")
    got = {r.question for r in C.cell_diff(raw, new, "record_id", ignore=("record_id",), carry=()).collect()}
    assert got == {"m2", "n"}


def _one(spark, schema, row):
    return spark.createDataFrame([row], schema)


def test_item_scale(spark):
    cols = ["none"] + list(R.P.ITEM_COLUMNS)
    schema = ", ".join(f"{c} string" for c in cols)
    df = spark.createDataFrame([tuple(["all", None] + ["none"] * 6), tuple(["none"] + ["none"] * 7)], schema)
    assert [r.none for r in R.repair_item_scale(df).collect()] == ["few", "all"]


def test_health_only_sickness_becomes_dnk(spark):
    schema = ("male_sickness string, male_wounds string, male_mental_health string, "
              "male_health_problems__no_health_issues int, male_health_problems__awd_cholera int, "
              "male_health_problems__resp_problems int")
    df = _one(spark, schema, ("none", "none", "none", 0, 1, 0))
    r = R.repair_health(df, "male").first()
    assert (r.male_sickness, r.male_wounds, r.male_mental_health) == ("dnk", "none", "none")


def test_backfill_dummies(spark):
    df = spark.createDataFrame([("a", None), (None, None)], "water_treatment_methods string, water_treatment_methods__boiling int")
    assert [r[1] for r in R.backfill_dummies(df, ["water_treatment_methods"]).collect()] == [0, None]


def test_normalize_exact_and_plain(spark):
    cols = list(R.P.SHELTER_SHARES_EXACT)
    schema = ", ".join(f"{c} int" for c in cols)
    rows = [(10, 10, 10, None, None, None), (1, 1, 1, 1, 1, 1), (1, 7, None, None, None, None),
            (0, 0, None, None, None, None)]
    got = [tuple(r)[:6] for r in R.normalize_shares_exact(spark.createDataFrame(rows, schema), cols).collect()]
    assert got[0][:3] == (34, 33, 33)
    assert got[1] == (15, 17, 17, 17, 17, 17)
    assert got[2][:2] == (12, 88)
    assert got[3][:2] == (0, 0)
    schema7 = ", ".join(f"{c} int" for c in cols) + ", shelter_sum int"
    plain = R.normalize_shares(spark.createDataFrame([(10, 10, 10, None, None, None, 30), (1, 1, 1, 1, 1, 1, 6)],
                                                     schema7), cols)
    assert [tuple(r)[:6] for r in plain.collect()] == [(33, 33, 33, None, None, None), (17,) * 6]


def test_impute_by_ratio(spark):
    rows = [(200, 100), (300, 100), (800, 100), (50, 0), (0, 0), (50, None)]
    df = spark.createDataFrame(rows, "cccm_populationestimates_individuals int, cccm_populationestimates_families int")
    got = [r.calc for r in R.impute_by_ratio(df, out="calc").collect()]
    assert got == [540, 300, 800, 0, 0, 50]


def test_rescale_parts(spark):
    cols = ["a", "b", "c"]
    df = spark.createDataFrame([(10, 10, 10, 100), (0, 0, None, 10), (0, 0, None, 0)], "a int, b int, c int, t int")
    got = [tuple(r)[:3] for r in R.rescale_parts(df, cols, "t").collect()]
    assert got == [(33, 33, 33), (None, None, None), (0, 0, None)]


def test_skip_logic_order_and_separator(spark):
    rules = spark.createDataFrame([
        (1, "yes", "x", True, "evictions_landowner", "no_owner", ["evictions_tenureagreement"]),
        (2, "yes", "x", False, "evictions_tenureagreement", "yes", ["type_land_agreement"]),
        (3, "no", "x", False, "pay_rent", "yes", ["rent_payment"]),
        (4, "yes", "x", True, "edu/no_available", "1", ["edu_dist"])],
        "rule_no int, included string, expression string, inverse boolean, controller string, value string, "
        "dependants array<string>")
    df = spark.createDataFrame([("no_owner", "no", "x", "no", "r", 1, "near"),
                                (None, None, "x", "no", "r", 0, "near")],
                               "evictions_landowner string, evictions_tenureagreement string, type_land_agreement string, "
                               "pay_rent string, rent_payment string, edu__no_available int, edu_dist string")
    out = R.apply_skip_logic(df, rules).collect()
    first, second = out
    assert first.evictions_tenureagreement is None and first.type_land_agreement == "x"
    assert first.rent_payment == "r" and first.edu_dist is None
    assert sorted((m.question, m.rule_no) for m in first._skipped) == [("edu_dist", 4), ("evictions_tenureagreement", 1)]
    assert second.type_land_agreement == "x" and second.edu_dist == "near" and second._skipped == []


def test_unknown_skip_controller_is_an_error(spark):
    rules = spark.createDataFrame([(1, "yes", "x", True, "nope", "1", ["a"])],
                                  "rule_no int, included string, expression string, inverse boolean, controller string, "
                                  "value string, dependants array<string>")
    with pytest.raises(ValueError):
        R.apply_skip_logic(spark.createDataFrame([("v",)], "a string"), rules)


def _shared_brute_force(rows):
    keyed = []
    for uuid, rid, order, contact in rows:
        d = "".join(ch for ch in (contact or "") if ch.isdigit())
        d = d.removeprefix("999") if d.startswith("999") else d.removeprefix("0")
        if uuid is not None and d:
            keyed.append((uuid, rid, order, d))
    first = {}
    for uuid, _, order, k in keyed:
        rank = (order is None, order if order is not None else 0, uuid)
        if k not in first or rank < first[k]:
            first[k] = rank
    groups = {}
    for uuid, _, _, k in keyed:
        groups.setdefault(k, set()).add(uuid)
    return sorted((rid, k) for uuid, rid, _, k in keyed if len(groups[k]) > 1 and uuid != first[k][2])


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_applying_a_diff_as_a_log_leaves_no_diff(spark, folder_name):
    """cell_diff(a, b) turned into a returned log and applied to a gives b again."""
    import os

    from fieldqc.operators import repair as Rp
    from fieldqc.operators.prepare import one_row_per_key
    from fieldqc.sources import read_table

    folder = os.path.join(os.environ["TEST_DATA_DIR"], folder_name)
    raw = read_table(spark, folder, "interviews").where(F.col("uuid").isNotNull())
    a = one_row_per_key(one_row_per_key(raw, "record_id"), "uuid", order=["export_index", "record_id"])
    b = Rp.null_sentinels(Rp.apply_repairs(a, Rp.ORDERED_REPAIRS))
    diff = C.cell_diff(a, b)
    log = diff.select(
        "uuid", "question", "old_value", "new_value",
        F.when(F.col("new_value").isNull(), F.lit("blank_response")).otherwise(F.lit("change_response"))
        .alias("change_type"),
        F.lit(None).cast("string").alias("issue"), F.lit(None).cast("string").alias("check_id"),
        F.lit(dt.date(2026, 5, 1)).alias("returned_on"))
    no_deletions = spark.createDataFrame([], "uuid string, reason string, logged_on date")
    clean, _ = C.apply_log(a, log, no_deletions)
    assert diff.count() > 0
    assert C.cell_diff(clean, b).count() == 0


def test_a_recoded_other_answer_ticks_only_choices_of_the_form(spark):
    form = spark.createDataFrame([("select_multiple treat", "methods"), ("text", "methods_other"), ("select_one treat", "single")], "type string, name string")
    choices = spark.createDataFrame([("treat", "boiling"), ("treat", "other"), ("treat", "unheld"), ("else", "ash")], "list_name string, name string")
    data = spark.createDataFrame([], "methods string, methods__boiling int, methods__other int, methods__ash int, methods_other string")
    listed = prepare.ticked_choices(data, form, choices)
    assert listed == {"methods": ["boiling", "other"]}
    # A log made up for the test.
    log = spark.createDataFrame([
        ("a", "methods_other", "we boil it", "change_response", " boiling"), ("b", "methods_other", "x", "change_response", "we wait"),
        ("c", "methods_other", "x", "change_response", "ash"), ("d", "methods_other", "x", "change_response", "unheld"),
        ("e", "methods_other", "x", "no_action", "boiling"), ("f", "single_other", "x", "change_response", "boiling"),
        ("g", "methods_other", "x", "change_response", None), ("h", "methods_other", "x", "change_response", "other")],
        "uuid string, question string, old_value string, change_type string, new_value string")
    rows = C.expand_other_recodes(log, listed).collect()
    assert {(r["question"], r["old_value"], r["new_value"], r["change_type"]) for r in rows if r["from_recode"]} == {
        ("methods_other", "we boil it", None, "blank_response"), ("methods__other", "1", "0", "change_response"),
        ("methods__boiling", "0", "1", "change_response")}
    assert {r["uuid"] for r in rows if r["from_recode"]} == {"a"}
    assert sorted(r["uuid"] for r in rows if not r["from_recode"]) == list("bcdefgh")


def test_inferred_types_keep_leading_zeros_as_text(spark):
    df = spark.createDataFrame(
        [("0612", "12", "3.5", "2026-03-02", "0", "true", "5000000000", None), ("77", "-4", "0.25", "2026-12-31", "10", "False", "1", " ")],
        "phone string, whole string, part string, day string, zero string, flag string, large string, blank string")
    got = {r["column"]: r["inferred_type"] for r in prepare.infer_types(df).collect()}
    assert got == {"phone": "string", "whole": "int", "part": "double", "day": "date", "zero": "int", "flag": "boolean", "large": "bigint", "blank": "string"}


def test_types_of_texts_that_only_resemble_numbers_or_dates(spark):
    columns = {"padded": " 12", "signed": "-5", "large": "+3000000000", "point": ".5", "zero": "0", "fraction": "0.5", "infinite": "-Infinity", "nan": "NaN",
               "code": "012", "control": "\x0112", "letters": "12 b", "name": "nancy", "day": "2026-02-28", "no_day": "2026-02-30", "moment": "2026-02-28 10:00", "truth": "True"}
    got = {r["column"]: r["inferred_type"] for r in prepare.infer_types(spark.createDataFrame([tuple(columns.values())], list(columns))).collect()}
    assert got == {"padded": "int", "signed": "int", "large": "bigint", "point": "double", "zero": "int", "fraction": "double", "infinite": "double", "nan": "double",
                   "code": "string", "control": "int", "letters": "string", "name": "string", "day": "date", "no_day": "string", "moment": "timestamp", "truth": "boolean"}
