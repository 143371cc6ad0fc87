"""Spatial checks, file sources and sinks, on small inputs built by the tests (all made up)."""

import cProfile
import csv
import io
import os
import tempfile
import tracemalloc
import zipfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fieldqc.operators import spatial as G
from fieldqc.sources import files
from fieldqc.sources.files import read_large_csv

RINGS = "district string, rings array<array<struct<lon:double,lat:double>>>"


def _square(x0, y0, x1, y1):
    x0, y0, x1, y1 = float(x0), float(y0), float(x1), float(y1)
    return [{"lon": x0, "lat": y0}, {"lon": x1, "lat": y0}, {"lon": x1, "lat": y1}, {"lon": x0, "lat": y1},
            {"lon": x0, "lat": y0}]


def test_point_in_district_with_hole_and_edges(spark):
    bounds = spark.createDataFrame([("Alpha", [_square(0, 0, 10, 10), _square(4, 4, 6, 6)])], RINGS)
    pts = [(1, " alpha ", 1.0, 1.0), (2, "ALPHA", 5.0, 5.0), (3, "Alpha", 4.0, 5.0), (4, "Alpha", 10.0, 3.0),
           (5, "Alpha", 11.0, 3.0), (6, "Beta", 1.0, 1.0), (7, "Alpha", None, 1.0)]
    df = spark.createDataFrame(pts, "record_id long, district_name string, geopoint_longitude double, "
                                    "geopoint_latitude double")
    got = {r.record_id: r.outside for r in G.check_district(df, bounds).collect()}
    assert got == {1: False, 2: True, 3: False, 4: False, 5: True, 6: None, 7: None}


def test_site_distance(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0045), (0.0, 0.0, None, 1.0)],
                               "geopoint_latitude double, geopoint_longitude double, pt_sample_lat double, "
                               "pt_sample_lon double")
    got = G.check_site_distance(df).collect()
    assert abs(got[0].metres - 500.38) < 0.05 and got[0].too_far is True
    assert got[1].metres is None and got[1].too_far is None


def test_read_audit_trails(spark):
    root = tempfile.mkdtemp(prefix="trails-")
    for uuid, text in [("u1", "event,node,start,end\nform start,,0,\nquestion,\"a,b\",10,20\n"),
                       ("u2", "event,node\nquestion,a\n"), ("u3", "event,node,start,end\n")]:
        os.makedirs(os.path.join(root, uuid))
        with open(os.path.join(root, uuid, "audit.csv"), "w") as f:
            f.write(text)
    got = sorted(tuple(r) for r in files.read_audit_trails(spark, root).collect())
    assert got == [("u1", 1, "form start", None, 0, None), ("u1", 2, "question", "a,b", 10, 20)]


def test_classify_payloads(spark):
    bodies = [None, "  ", "Attachment not found", "<html>", "event,node,start,end\n",
              "event,node,start,end\nquestion,q1,1,2\n"]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = [r[0] for r in df.select(files.classify_payload(F.col("body"))).collect()]
    assert got == ["missing", "missing", "not found", "invalid", "invalid", "usable"]


def _xlsx(path, rows):
    strings = sorted({v for r in rows for v in r if isinstance(v, str)})
    idx = {s: i for i, s in enumerate(strings)}
    cells = []
    for i, r in enumerate(rows, start=1):
        cs = []
        for j, v in enumerate(r):
            ref = chr(65 + j) + str(i)
            if v is None:
                continue
            if isinstance(v, str):
                cs.append(f'<c r="{ref}" t="s"><v>{idx[v]}</v></c>')
            else:
                cs.append(f'<c r="{ref}"><v>{v}</v></c>')
        cells.append(f'<row r="{i}">{"".join(cs)}</row>')
    ns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rns = 'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships"'
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", f'<workbook {ns} {rns}><sheets><sheet name="log" sheetId="1" r:id="rId1"/>'
                                      f'</sheets></workbook>')
        z.writestr("xl/_rels/workbook.xml.rels",
                   '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
                   '<Relationship Id="rId1" Target="worksheets/sheet1.xml"/></Relationships>')
        z.writestr("xl/sharedStrings.xml", f'<sst {ns}>' + "".join(f"<si><t>{s}</t></si>" for s in strings) + "</sst>")
        z.writestr("xl/worksheets/sheet1.xml", f'<worksheet {ns}><sheetData>{"".join(cells)}</sheetData></worksheet>')


def test_read_workbooks(spark):
    root = tempfile.mkdtemp(prefix="books-")
    _xlsx(os.path.join(root, "a_2026-04-01.xlsx"), [["uuid", "new_value"], ["u1", 7], ["u2", None]])
    _xlsx(os.path.join(root, "b_2026-04-02.xlsx"), [["uuid", "new_value"], ["u3", "x, y"]])
    cells = files.read_workbooks(spark, os.path.join(root, "*.xlsx"), sheet="log")
    table = files.workbook_table(cells, ["uuid", "new_value"])
    got = sorted((os.path.basename(r.source_file), r.uuid, r.new_value) for r in table.collect())
    assert got == [("a_2026-04-01.xlsx", "u1", "7"), ("a_2026-04-01.xlsx", "u2", None),
                   ("b_2026-04-02.xlsx", "u3", "x, y")]
    latest = files.latest_snapshot(table)
    assert {r.uuid for r in latest.collect()} == {"u3"}


def test_memory_for_a_workbook_does_not_grow_with_its_rows(tmp_path):
    def peak(rows):
        path = tmp_path / f"{rows}.xlsx"
        _xlsx(path, [["uuid", "new_value"], *(("u1", i) for i in range(rows))])
        packed = path.read_bytes()
        tracemalloc.start()
        assert sum(1 for _ in files._sheet_rows(packed, "log")) == rows + 1
        most = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return most - len(packed)
    assert peak(20000) < 2 * peak(2000)


def test_odd_cells_of_a_workbook(spark, tmp_path):
    """Gaps, rows longer than the header, repeated names, empty rows, formatted and escaped text. The sheet is made up."""
    path = tmp_path / "a.xlsx"
    _xlsx(path, [["id", None, "id"], []])
    odd = ('<row r="3"><c r="A3" t="inlineStr"><is><r><rPr><b/></rPr><t>a &amp; </t></r><r><t xml:space="preserve"> b\n</t></r></is></c><c r="B3"/>'
           '<c r="C3" t="str"><f>1+1</f><v>x</v></c><c r="AB3"><v>1.50</v></c></row>'
           '<row r="4"><c r="B4" t="inlineStr"><is/></c><c r="C4"><v></v></c></row></sheetData><extLst><t>no cell</t></extLst>')
    with zipfile.ZipFile(path) as z:
        parts = {n: z.read(n).decode() for n in z.namelist()}
    parts["xl/worksheets/sheet1.xml"] = parts["xl/worksheets/sheet1.xml"].replace("</sheetData>", odd)
    with zipfile.ZipFile(path, "w") as z:
        for name, text in parts.items():
            z.writestr(name, text)
    got = [tuple(r)[1:] for r in files.read_workbooks(spark, str(path)).collect()]
    gap = [(1, f"column_{i}", None) for i in range(4, 28)]
    assert got == [(0, "id", "id"), (0, "column_2", None), (0, "id", "id"), (1, "id", "a &  b\n"), (1, "column_2", None), (1, "id", "x"), *gap, (1, "column_28", "1.50"),
                   (2, "id", None), (2, "column_2", ""), (2, "id", None)]


def test_few_steps_are_taken_per_cell_of_a_workbook(tmp_path):
    _xlsx(tmp_path / "a.xlsx", [["uuid", "new_value"], *(("u1", i) for i in range(5000))])
    packed = (tmp_path / "a.xlsx").read_bytes()
    profile = cProfile.Profile()
    profile.runcall(lambda: sum(1 for _ in files._sheet_rows(packed, "log")))
    assert sum(entry.callcount for entry in profile.getstats()) < 30 * 10_000


def test_read_csv_null_tokens(spark):
    path = tempfile.mkdtemp(prefix="csv-") + "/x.csv"
    with open(path, "w") as f:
        f.write('﻿a,b\n"1, 2",NA\n" ",3\n')
    got = [tuple(r) for r in files.read_csv(spark, path).collect()]
    assert got == [("1, 2", None), (None, "3")]


def test_broadcast_only_within_rows_and_bytes(spark):
    from fieldqc.sources.tables import broadcast_bounded

    df = spark.createDataFrame([(i, "x" * 100) for i in range(50)], "k int, v string")
    other = spark.range(10).withColumnRenamed("id", "k")

    def broadcasts(side):
        return "BroadcastHashJoin" in other.join(side, "k")._jdf.queryExecution().executedPlan().toString()

    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k in keys:
        spark.conf.set(k, "-1")
    try:
        assert broadcasts(broadcast_bounded(df, limit=100))
        assert not broadcasts(broadcast_bounded(df, limit=10))
        assert not broadcasts(broadcast_bounded(df, limit=100, max_bytes=1000))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_land_usable_payload_lines_by_header_position(spark):
    # Bodies made up for the test: reordered and quoted header, quoted node with a comma, CRLF, bad rows.
    bodies = {
        "u1": ['"start","END",event,node\r', '1,2,question,"/a,b"\r', '5,,form exit,\r'],
        "u2": ["event,node,start,end", "question,/c,x,4", "", "q,/d,7,8"],
        "u3": ["time,where", "1,2"],
        "u4": ["Attachment not found"],
    }
    lines = spark.createDataFrame([(k, i, line) for k, b in bodies.items() for i, line in enumerate(b)],
                                  "uuid string, line_no long, line string")
    classes = files.classify_payload_lines(lines)
    got = sorted(tuple(r) for r in files.land_payload_lines(lines, classes).collect())
    assert got == [("u1", 1, "question", "/a,b", 1, 2), ("u1", 2, "form exit", "", 5, None),
                   ("u2", 1, "question", "/c", None, 4), ("u2", 3, "q", "/d", 7, 8)]


def test_lines_of_payloads_are_not_sorted_to_class_them(spark):
    """Sorting would hold a task's whole share of the lines in memory."""
    lines = spark.createDataFrame([("a", 0, ' "Event",node , START,end'), ("a", 1, "q,event node start end,1,2"), ("b", 0, "x"), ("b", 1, "event,node,start,end"),
                                   ("c", 0, "event,node,start,end")], "uuid string, line_no long, line string")
    classes = files.classify_payload_lines(lines)
    assert {tuple(r) for r in classes.collect()} == {("a", "usable", 1), ("b", "invalid", 1), ("c", "invalid", 0)}
    assert "SortAggregate" not in classes._jdf.queryExecution().executedPlan().toString()


def test_audit_files_are_read_by_header_whatever_their_width(spark, tmp_path):
    """Columns in another order, forty unused ones before them, and a quoted comma. The trails are made up."""
    spare = ",".join(f"x{i}" for i in range(40))
    trails = {
        "u1": "event,node,latitude,start,end\nquestion,/a,1.5,10,20\nform exit,,,30,\n",
        "u2": f'{spare},end,"start",node,event\r\n{"," * 40}7,5,"/b, ""c""",question\r\n',
        "u3": "event,node,start\nquestion,/a,1\n",
        "u4": "event,node,start,end\n",
    }
    for name, text in trails.items():
        (tmp_path / name).mkdir()
        (tmp_path / name / "audit.csv").write_bytes(text.encode())
    got = sorted(tuple(r) for r in files.read_audit_trails(spark, str(tmp_path)).collect())
    assert got == [("u1", 1, "question", "/a", 10, 20), ("u1", 2, "form exit", None, 30, None), ("u2", 1, "question", '/b, "c"', 5, 7)]


def test_audit_texts_are_made_once_and_odd_ones_kept(spark):
    # Trails made up for the test: an empty and a missing part, blank lines, a quote that never closes, one file twice, no uuid, a reply in place of a file.
    texts = [("u1", 0, ""), ("u1", 1, "start,event,node,end"), ("u1", 2, None), ("u1", 3, '1,a,"/x\ny",2\n  \n\n3,b,,z'), ("u1", 4, '5,"c,/d,6\n7,e'),
             ("u2", 0, "event,node,start,end\nq,/a,1,2"), ("u2", 0, "event,node,start,end\nq,/a,1,2"), (None, 0, "event,node,start,end\nq,/a,1,2"),
             ("u3", 0, "event,node,start,end"), ("u3", 1, "q,/a,1,2"), ("u3", 2, "Attachment NOT found"), ("u4", 0, "event,node,start,end"), ("u4", 1, "\n \n")]
    events = files.parse_audit_texts(spark.createDataFrame(texts, "uuid string, part int not null, text string"))
    got = sorted(map(tuple, events.collect()), key=str)
    repeated = [("u2", 2, "event", "node", None, None)] * 4 + [("u2", 3, "q", "/a", 1, 2)] * 4
    assert got == [("u1", 1, "a", "/x\ny", 1, 2), ("u1", 3, "b", None, 3, None), ("u1", 4, None, None, 5, None), ("u1", 5, "/d", "6", None, None),
                   ("u1", 6, "e", None, 7, None), *repeated]
    plan = events._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("Scan ExistingRDD") == 1


def test_long_audit_files_are_read_in_parts(spark, tmp_path, monkeypatch):
    """No text holds a whole long trail, and events keep their numbers across parts. The trail is made up."""
    lines = [f'{i},"/q{i}\nin ""two"" lines",question,{i + 1}' if i % 5 == 0 else f"{i},/q{i},question," for i in range(400)]
    (tmp_path / "u1").mkdir()
    (tmp_path / "u1" / "audit.csv").write_text("\n".join(["start,node,event,end", *lines]))
    texts, parse = [], files.parse_audit_texts
    monkeypatch.setattr(files, "parse_audit_texts", lambda df: (texts.append(df), parse(df))[1])
    monkeypatch.setattr(files, "PART_LINES", 50)
    got = sorted(tuple(r) for r in files.read_audit_trails(spark, str(tmp_path)).collect())
    assert got == [("u1", i + 1, "question", f'/q{i}\nin "two" lines' if i % 5 == 0 else f"/q{i}", i, None if i % 5 else i + 1) for i in range(400)]
    assert max(len(r["text"].splitlines()) for r in texts[0].collect()) <= 51


@pytest.mark.parametrize("part_bytes", ["128m", "300"])
def test_csv_read_in_parts_equals_the_text_written(spark, tmp_path, part_bytes):
    """Files written with Python's csv module; with small parts, records and even single fields span several of them."""
    # Answers made up for the test.
    answers = ["plain", 'with "quotes"', "a, b", "line\nbreak", "x\n\n\"\n,y", "", " ", "NA", "  kept ", "\r\n inside", "long\n" * 150, None, "Ééø ☃\n☃"]
    rows = [(i, answers[i % len(answers)], i / 7) for i in range(200)]
    orders = [("id", "note", "share"), ("share", "other", "note", "id")]
    for n, order in enumerate(orders):
        with open(tmp_path / f"part{n}.csv", "w", newline="", encoding="utf-8") as f:
            out = csv.DictWriter(f, order, restval="NA", lineterminator=("\n", "\r\n")[n])
            out.writeheader()
            for i, note, share in rows[n::2]:
                out.writerow({"id": i, "share": share, "note": "NA" if note is None else note, **({"other": '"'} if n else {})})
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
        spark.conf.set("spark.sql.files.openCostInBytes", "1")
        schema = StructType.fromDDL("id long, note string, share double, absent int")
        got = sorted(map(tuple, read_large_csv(spark, str(tmp_path), schema).collect()))
        parts = spark.read.text(str(tmp_path)).rdd.getNumPartitions()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert parts > 20 or part_bytes != "300"
    assert got == [(i, None if note in ("", " ", "NA") else note, share, None) for i, note, share in rows]


def test_csv_texts_are_scanned_twice_and_odd_rows_kept(spark, tmp_path):
    """Once for the quotes in each part and once for the records."""
    # Texts made up for the test: repeated and unknown columns, only a header, short, long and empty rows, a row that comes twice, a quote that never closes.
    texts = {
        "a.csv": 'id,note,id\n1,x,9\n\n2\n3,"a\n\nb",4,5\n1,x,9\n,,\nq,"",7\n',
        "b.csv": "id,note\n",
        "c.csv": "other\n5\n",
        "d.csv": 'note,id\nk,6\nan "open,7\nrest,8\n',
        "e.csv": "",
    }
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    table = read_large_csv(spark, str(tmp_path), StructType.fromDDL("id long, note string"))
    got = sorted(map(tuple, table.collect()), key=str)
    assert got == sorted([(1, "x"), (2, None), (3, "a\n\nb"), (1, "x"), (None, None), (None, None), (None, None), (6, "k"), (None, 'an "open')], key=str)
    plan = table._jdf.queryExecution().executedPlan().toString().partition("== Initial Plan ==")[0]
    assert plan.count("FileScan text") == 2
