"""Jobs whose result SQL cannot state directly, checked against brute force or properties."""

import itertools
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fieldqc.operators import duplicates
from fieldqc.plans import cleaning, ingest, reference_sql, spatial, stream
from fieldqc.operators.duplicates import nearest_neighbours
from fieldqc.operators.prepare import select_one_questions
from fieldqc.operators.spatial import find_district
from fieldqc.sources import SurveyTables
from oracle import duck, spark_rows


def _on_segment(x, y, a, b):
    (x1, y1), (x2, y2) = a, b
    cross = (x2 - x1) * (y - y1) - (y2 - y1) * (x - x1)
    return cross == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2)


def _in_ring(x, y, ring):
    """Inside or on the ring, by ray casting."""
    edges = list(zip(ring, ring[1:]))
    if any(_on_segment(x, y, a, b) for a, b in edges):
        return True
    inside = False
    for (x1, y1), (x2, y2) in edges:
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return inside


def _on_ring(x, y, ring):
    return any(_on_segment(x, y, a, b) for a, b in zip(ring, ring[1:]))


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_district_point_check_matches_plain_point_in_polygon(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    shapes = {}
    for district, rings in con.execute("SELECT district, rings FROM district_bounds").fetchall():
        shapes[district.strip().lower()] = [[(p["lon"], p["lat"]) for p in r] for r in rings]
    rows = con.execute("SELECT record_id, district_name, geopoint_longitude, geopoint_latitude FROM interviews").fetchall()
    con.close()
    want = []
    for rid, name, x, y in rows:
        rings = shapes.get(name.strip().lower()) if name is not None else None
        if rings is None or x is None or y is None:
            want.append((rid, None))
            continue
        area = _in_ring(x, y, rings[0]) and not any(_in_ring(x, y, h) and not _on_ring(x, y, h) for h in rings[1:])
        want.append((rid, not area))
    got = spark_rows(spatial.district_point_check(spark, folder))
    assert got == Counter(want)


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_found_district_equals_testing_every_shape(spark, request, which):
    folder = request.getfixturevalue(which)
    con = duck(folder)
    shapes = [(d, g, [[(p["lon"], p["lat"]) for p in r] for r in rings])
              for d, g, rings in con.execute("SELECT district, region, rings FROM district_bounds ORDER BY encode(district)").fetchall()]
    rows = con.execute("SELECT record_id, district_name, geopoint_longitude, geopoint_latitude FROM interviews").fetchall()
    con.close()
    want = []
    for rid, name, x, y in rows:
        at = (None, None)
        if x is not None and y is not None:
            at = next(((d, g) for d, g, r in shapes
                       if _in_ring(x, y, r[0]) and not any(_in_ring(x, y, h) and not _on_ring(x, y, h) for h in r[1:])), at)
        want.append((rid, *at, None if name is None or at[0] is None else name.strip().lower() == at[0].strip().lower()))
    assert spark_rows(spatial.find_gps_district(spark, folder)) == Counter(want)


def test_district_of_points_on_borders_holes_and_outside(spark):
    """Two squares side by side, the second with a hole, and a far smaller area within the first."""
    def square(x, y, side):
        return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)]
    bounds = spark.createDataFrame(
        [("b", "R1", [square(0.0, 0.0, 4.0)]), ("a", "R2", [square(4.0, 0.0, 4.0), square(5.0, 1.0, 2.0)]), ("c", "R1", [square(1.0, 1.0, 0.01)])],
        "district string, region string, rings array<array<struct<lon double, lat double>>>")
    points = {(1.0, 3.0): "b", (4.0, 2.0): "a", (6.0, 2.0): None, (5.0, 2.0): "a", (1.005, 1.005): "b", (9.0, 1.0): None, (-0.1, 0.0): None,
              (0.0, 0.0): "b", (8.0, 4.0): "a", (None, 1.0): None}
    df = spark.createDataFrame([(*p, "b") for p in points] * 2, "geopoint_longitude double, geopoint_latitude double, district string")
    got = find_district(df, bounds).collect()
    assert len(got) == 2 * len(points)
    assert {(r[0], r[1]): r["district"] for r in got} == points
    assert {r["district"] for r in find_district(df, bounds.limit(0)).collect()} == {None}


def test_standardize_column_names_follows_the_renaming_rules(spark, sf01):
    cols = SurveyTables(spark, sf01).interviews.columns
    want = []
    for i, c in enumerate(cols, start=1):
        new = {"_uuid": "uuid", "localisation_site": "idp_site"}.get(c, c)
        if c == "uuid" and "_uuid" in cols:
            new = "survey_uuid"
        want.append((i, c, new.replace("/", "__")))
    got = sorted(tuple(r) for r in ingest.standardize_column_names(spark, sf01).collect())
    assert got == want


def test_soft_duplicates_match_brute_force(spark, sf001):
    t = SurveyTables(spark, sf001)
    cols = [q for q, _ in select_one_questions(t.interviews, t.form_questions)]
    pdf = pd.read_parquet(f"{sf001}/interviews.parquet").drop_duplicates("record_id")
    pdf["site"] = pdf["idp_code"].str.strip().str.upper().replace("", None)
    pdf = pdf[pdf["site"].notna()]
    want = {}
    for site, g in pdf.groupby("site"):
        recs = g[["record_id"] + cols].to_dict("records")
        for a in recs:
            ds = []
            for b in recs:
                if a["record_id"] == b["record_id"]:
                    continue
                ds.append(sum(1 for c in cols if a[c] != "dnk" and b[c] != "dnk"
                              and not (a[c] is None and b[c] is None) and a[c] != b[c]))
            want[a["record_id"]] = (site, min(ds) if ds else None)
    for block in (512, 5):
        got = {r.record_id: (r.site, r.nearest) for r in nearest_neighbours(t.interviews, cols, block_rows=block).collect()}
        assert got == want


def test_large_sites_are_compared_in_few_large_blocks(spark, monkeypatch):
    """Least differences from matrix products equal a plain count, with unknown answers and a question of many answers; rows are copied to few units."""
    rng = np.random.default_rng(4)
    codes = rng.integers(0, 4, (700, 9))
    codes[:, 8] = rng.integers(0, 90, 700)
    codes[codes == 3] = duplicates.UNKNOWN_CODE
    known = codes != duplicates.UNKNOWN_CODE
    plain = ((codes[:, None] != codes) & known[:, None] & known).sum(axis=2).astype(float)
    monkeypatch.setattr(duplicates, "ROWS_AT_ONCE", 100)
    to_b, to_a = duplicates._least_differences(codes[:300], codes[300:], False)
    assert (to_b == plain[:300, 300:].min(axis=1)).all() and (to_a == plain[:300, 300:].min(axis=0)).all()
    np.fill_diagonal(plain, np.inf)
    assert (duplicates._least_differences(codes, codes, True)[0] == plain.min(axis=1)).all()

    sent = []
    df = spark.range(3000).select(F.col("id").alias("record_id"), F.lit("s").alias("idp_code"), (F.col("id") % 7).alias("q"))
    mapped = type(df).mapInArrow
    monkeypatch.setattr(type(df), "mapInArrow", lambda self, *a, **k: (sent.append(self.count()), mapped(self, *a, **k))[1])
    assert {r["nearest"] for r in nearest_neighbours(df, ["q"]).collect()} == {0}
    assert sent == [3000]


def test_order_cleaning_log_positions(spark, sf01):
    rows = cleaning.order_cleaning_log(spark, sf01).collect()
    assert sorted(r.position for r in rows) == list(range(1, len(rows) + 1))
    keys = [r.sort_key for r in sorted(rows, key=lambda r: r.position)]
    present = [k for k in keys if k is not None]
    assert present == sorted(present) and keys[len(present):] == [None] * (len(keys) - len(present))


def test_schema_diff_positions(spark, sf01):
    rows = cleaning.schema_diff(spark, sf01).collect()
    t = SurveyTables(spark, sf01)
    left = t.interviews.columns
    assert all(r.left_name != r.right_name for r in rows)
    assert rows[0].position == left.index("audit") + 1


def test_incremental_stream_rerun_adds_nothing(spark, sf001):
    first = stream.incremental_checks_stream(spark, sf001).count()
    again = stream.incremental_checks_stream(spark, sf001).count()
    assert first == again and first > 0


@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_reconcile_cleaning_reports_the_entries_that_review_turned_down(spark, request, which):
    from fieldqc.operators import corrections as C

    folder = request.getfixturevalue(which)
    t = SurveyTables(spark, folder)
    reviewed = C.review_log(t.interviews, t.cleaning_log).where("kind in ('change_response', 'blank_response')").collect()
    rejected = {(r["uuid"], r["question"]) for r in reviewed if r["findings"]}
    got = [r for r in cleaning.reconcile_cleaning(spark, folder).collect() if r["status"] != "old_value_mismatch"]
    assert got and {r["status"] for r in got} == {"change_not_applied"}
    assert {(r["uuid"], r["question"]) for r in got} <= rejected
