"""Raw files: CSV exports, per-interview audit trails, returned workbooks.

Files are listed and read by Spark; where a format has no Spark reader
(workbooks) the bytes are decoded inside tasks with the standard library,
one file per task, so work spreads by file count.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import sys
import zipfile
from collections.abc import Iterable, Iterator
from functools import reduce
from operator import and_
from typing import IO
from xml.etree import ElementTree
from xml.parsers import expat

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from fieldqc.functions import is_blank
from fieldqc.session import ensure_checkpoint_dir
from fieldqc.sources.tables import broadcast_bounded

# Decoding runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_TOKENS = ("NA", "", " ")


def read_csv(spark: SparkSession, path: str, schema=None, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """CSV with a header; quoted fields may hold commas and quotes; tokens become null."""
    reader = spark.read.option("header", True).option("escape", '"').option("multiLine", True)
    df = reader.schema(schema).csv(path) if schema is not None else reader.csv(path)
    tokens = list(null_tokens)
    return df.select(*[F.when(F.col(f"`{c}`").cast("string").isin(tokens), None).otherwise(F.col(f"`{c}`")).alias(c)
                       for c in df.columns])


def _quotes(line: Column) -> Column:
    return F.length(line) - F.length(F.replace(line, F.lit('"'), F.lit("")))


def _file_lines(spark: SparkSession, path: str, **options) -> DataFrame:
    """``file, part, at, line``: lines with their place; ``at`` rises within a part of a file."""
    meta = F.col("_metadata")
    return spark.read.options(**options).option("lineSep", "\n").text(path).select(
        meta["file_path"].alias("file"), meta["file_block_start"].alias("part"), F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))


def _placed_records(spark: SparkSession, path: str, **options) -> DataFrame:
    """The records of CSV files, ``file, at, record``, also where quoted fields hold line breaks; ``at`` is the part and line they begin in.

    Files are read in parts by several tasks. A line with an odd number of
    quotes opens or closes a record of several lines, so the count of such lines
    before a line tells whether it begins inside quotes, and in which record.
    They are counted per part and summed up over a file's parts. Records on one
    line, nearly all, stay where they are; only lines of longer ones are brought
    together.
    """
    lines = _file_lines(spark, path, **options)
    odd = _quotes(F.col("line")) % 2
    earlier = Window.partitionBy("file").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = lines.groupBy("file", "part").agg(F.sum(odd).alias("odd")).select("file", "part", F.coalesce(F.sum("odd").over(earlier), F.lit(0)).alias("before"))

    # A part is at most spark.sql.files.maxPartitionBytes, so its lines fit in one task.
    in_part = Window.partitionBy("file", "part").orderBy("at")
    so_far = in_part.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = lines.withColumns({"n": F.row_number().over(in_part), "so_far": F.sum(odd).over(so_far)}).join(before, ["file", "part"]).select(
        "file", F.struct("part", "n").alias("at"), "line", odd.alias("odd"), (F.col("before") + F.col("so_far") - odd).alias("switches"))

    alone = (F.col("odd") == 0) & (F.col("switches") % 2 == 0)
    whole = counted.where(alone).select("file", "at", F.col("line").alias("record"))
    joined = counted.where(~alone).groupBy("file", F.floor(F.col("switches") / 2)).agg(F.sort_array(F.collect_list(F.struct("at", "line"))).alias("lines"))
    return whole.unionByName(joined.select("file", F.get("lines.at", F.lit(0)).alias("at"), F.array_join("lines.line", "\n").alias("record")))


def csv_file_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of CSV files, ``file, first, record``; ``first`` marks each file's first one, its header."""
    return _placed_records(spark, path).select(
        "file", ((F.col("at.part") == 0) & (F.col("at.n") == 1)).alias("first"), F.regexp_replace("record", r"\r\z", "").alias("record"))


def read_large_csv(spark: SparkSession, path: str, schema: StructType, null_tokens: Iterable[str] = NULL_TOKENS) -> DataFrame:
    """CSV files with a header each, as a typed table; large files are read by several tasks.

    Fields are taken by the names in their file's own header; a column that a
    file lacks is null there. Texts in ``null_tokens`` become null, quoted or
    not; other text stays as written. Text that doesn't fit its column's type
    becomes null. Empty lines are no records, and a header is one line.
    """
    ensure_checkpoint_dir(spark)
    header = F.regexp_replace(F.min_by("line", "at"), r"^\uFEFF|\r\z", "")
    names = _file_lines(spark, path).where("part = 0").groupBy("file").agg(csv_fields(header).alias("names"))
    # Where a file has each column is looked up once per file, not for each value.
    places = names.select("file", F.array(*[F.array_position("names", c).cast("int") - 1 for c in schema.names]).alias("places")).checkpoint()
    rows = csv_file_records(spark, path).where("not first and record <> ''").select("file", csv_fields(F.col("record")).alias("fields")).join(
        broadcast_bounded(places), "file")
    tokens = list(null_tokens)

    def value(i: int, field: StructField) -> Column:
        text = F.get("fields", F.col("places")[i])
        text = F.when(~text.isin(tokens), text)
        return (text if field.dataType.typeName() == "string" else text.try_cast(field.dataType)).alias(field.name)
    return rows.select(*[value(i, field) for i, field in enumerate(schema.fields)])


# Lines of an audit file held as one text.
PART_LINES = 10_000


def read_audit_trails(spark: SparkSession, root: str, file_name: str = "audit.csv") -> DataFrame:
    """Audit files ``<root>/<uuid>/audit.csv``, the uuid being the folder name; see :func:`parse_audit_texts`."""
    records = _placed_records(spark, root, recursiveFileLookup=True, pathGlobFilter=file_name)
    part = F.struct(F.col("at.part").alias("block"), F.floor(F.col("at.n") / PART_LINES).alias("piece"))
    texts = records.groupBy("file", part.alias("part")).agg(F.array_join(F.sort_array(F.collect_list(F.struct("at", "record")))["record"], "\n").alias("text"))
    return parse_audit_texts(texts.select(F.regexp_extract("file", r"([^/]+)/[^/]+$", 1).alias("uuid"), "part", "text"))


def parse_audit_texts(texts: DataFrame) -> DataFrame:
    """Events of audit files given as ``uuid, text``: ``uuid, seq, event, node, start, end``.

    A long file may come as several texts, cut between records and put in order
    by a column ``part``; it is then never held as a whole. ``seq`` numbers
    events in file order from 1. Fields are taken by the name that the file's
    own header gives them, so their order and further columns do not matter;
    quoted ones may hold commas, quotes and line breaks. Files whose header
    lacks one of the fields, or without rows, give nothing; an empty field is
    null.
    """
    part = F.col("part") if "part" in texts.columns else F.lit(0)
    # Dealt out once for both uses below. A filter on the lines here or there would part the two and read everything before twice.
    dealt = texts.select("uuid", part.alias("part"), "text").repartition("uuid", "part")
    parts = dealt.select("uuid", "part", "text", csv_records(F.col("text")).alias("lines"))
    places = F.struct(*[at.alias(name) for name, at in _header_places(F.get("lines", F.lit(0))).items()])
    facts = parts.select(
        "uuid", "part", F.array_size("lines").cast("long").alias("n"), F.array_size(F.filter("lines", lambda x: ~_is_blank_line(x))).alias("filled"),
        _not_found(F.col("text")).alias("not_found"), F.when(F.array_size("lines") > 0, places).alias("places"))
    # Only numbers about the parts are brought together, the lines stay where they are.
    file = Window.partitionBy("uuid")
    so_far = file.orderBy("part")
    about = facts.select("uuid", "part", (F.sum("n").over(so_far) - F.col("n")).alias("before"), F.sum("filled").over(file).alias("filled"),
                         F.max("not_found").over(file).alias("not_found"), F.first("places", ignorenulls=True).over(so_far).alias("places"))
    usable = about.where("filled > 1 and not not_found").select("uuid", "part", "before", "places.*").where(reduce(and_, [F.col(p) > 0 for p in _PLACES]))
    lines = parts.join(usable, ["uuid", "part"]).select("uuid", "before", *_PLACES, F.posexplode_outer("lines").alias("i", "line"))
    rows = lines.withColumn("seq", F.col("before") + F.col("i")).where((F.col("seq") > 0) & ~_is_blank_line(F.col("line")))
    return _event_fields(rows, "uuid", F.col("seq"), "line").withColumn("node", F.nullif("node", F.lit("")))


def csv_records(text: Column) -> Column:
    """The records of a CSV text: lines, but for breaks inside quotes."""
    return F.regexp_extract_all(text, F.lit(r'((?:[^"\n]++|"(?:[^"]++|"")*+")++)'), F.lit(1))


def csv_fields(line: Column) -> Column:
    """The fields of one CSV line, however many; quoted ones may hold commas and doubled quotes."""
    found = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(r',("(?:[^"]++|"")*+"|[^,]*)'), F.lit(1))
    return F.transform(found, lambda x: F.when(x.startswith('"') & (F.length(x) > 1), F.replace(x.substr(F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"')))
                       .otherwise(x))


DATE_IN_NAME = r"(\d{4}-\d{2}-\d{2})"


def latest_snapshot(df: DataFrame, path_col: str = "source_file", by: Iterable[str] = ()) -> DataFrame:
    """Rows of the newest file (per group ``by``): greatest date in the name, then the name."""
    by = list(by)
    dated = df.withColumn("file_date", F.try_to_date(F.regexp_extract(path_col, DATE_IN_NAME, 1), "yyyy-MM-dd"))
    dated = dated.where(F.col("file_date").isNotNull())
    latest = dated.groupBy(*by).agg(F.max(F.struct("file_date", path_col)).alias("_l"))
    latest = latest.select(*[F.col(b).alias(f"_k_{b}") for b in by], F.col(f"_l.{path_col}").alias("_f"))
    cond = dated[path_col] == latest["_f"]
    for b in by:
        cond = cond & dated[b].eqNullSafe(latest[f"_k_{b}"])
    return dated.join(latest, cond).drop("_f", *[f"_k_{b}" for b in by])


def pending_attachments(df: DataFrame, landed: DataFrame, url_col: str = "audit_url",
                        key: str = "uuid") -> DataFrame:
    """Interviews with a link whose attachment has not been landed."""
    have = landed.select(key).distinct()
    return df.where(~is_blank(F.col(url_col))).select(key, url_col).join(have, key, "left_anti").distinct()


REQUIRED_AUDIT_FIELDS = ("event", "node", "start", "end")


def _names_all(header: Column, required: Iterable[str]) -> Column:
    """True when a CSV header line names every required field (any case, quotes and spaces ignored)."""
    fields = F.transform(F.split(header, ","), lambda x: F.lower(F.regexp_replace(x, r'^\s+|\s+$|"', "")))
    has_all = F.lit(True)
    for r in required:
        has_all = has_all & F.coalesce(F.array_contains(fields, r), F.lit(False))
    return has_all


def _may_name_all(line: Column, required: Iterable[str]) -> Column:
    """A quick look that rules out nearly all lines that are no header."""
    plain = F.lower(F.replace(line, F.lit('"'), F.lit("")))
    return reduce(and_, [plain.contains(name) for name in required], F.lit(True))


_PLACES = [f"_p_{f}" for f in REQUIRED_AUDIT_FIELDS]


def _header_places(line: Column) -> dict[str, Column]:
    """Where a header line names each required field, from 1; null or 0 where it doesn't."""
    names = F.transform(F.split(line, ","), lambda x: F.lower(F.regexp_replace(x, r'^\s+|\s+$|"', "")))
    is_header = _may_name_all(line, REQUIRED_AUDIT_FIELDS)
    return {p: F.when(is_header, F.array_position(names, f).cast("int")) for p, f in zip(_PLACES, REQUIRED_AUDIT_FIELDS)}


def _is_blank_line(line: Column) -> Column:
    return F.coalesce(line.rlike(r"^\s*$"), F.lit(True))


def _not_found(line: Column) -> Column:
    return F.coalesce(F.lower(line).contains("attachment not found"), F.lit(False))


def _event_fields(rows: DataFrame, key: str, seq: Column, text: str) -> DataFrame:
    """``key, seq, event, node, start, end`` of event lines that stand beside the places of their file's header."""
    rows = rows.withColumn("_f", csv_fields(F.regexp_replace(F.col(text), r"\r$", "")))

    def at(name):
        return F.nullif(F.get("_f", F.col(f"_p_{name}") - 1), F.lit(""))

    return rows.select(key, seq.cast("long").alias("seq"), at("event").alias("event"), F.coalesce(at("node"), F.lit("")).alias("node"),
                       at("start").try_cast("long").alias("start"), at("end").try_cast("long").alias("end"))


def classify_payload(body: Column, required: Iterable[str] = REQUIRED_AUDIT_FIELDS) -> Column:
    """``missing``, ``not found``, ``invalid`` or ``usable`` for a fetched attachment body.

    A body is usable when its first line is a CSV header naming every
    required field and at least one data line follows.
    """
    first = F.regexp_extract(body, r"^([^\r\n]*)", 1)
    has_all = _names_all(first, required)
    has_row = F.regexp_extract(body, r"^[^\r\n]*\r?\n\s*([^\s])", 1) != ""
    return (F.when(F.coalesce(body.rlike(r"^\s*$"), F.lit(True)), F.lit("missing"))
            .when(F.lower(body).contains("attachment not found"), F.lit("not found"))
            .when(has_all & has_row, F.lit("usable"))
            .otherwise(F.lit("invalid")))


def classify_payload_lines(lines: DataFrame, key: str = "uuid", line_no: str = "line_no", text: str = "line",
                           required: Iterable[str] = REQUIRED_AUDIT_FIELDS) -> DataFrame:
    """The ``classify_payload`` classes for bodies held as lines, one row per ``key``.

    A body is given as ``(key, line_no, text)`` rows, so a very long trail is
    never assembled into one value: the header is the line with the lowest
    number, and the rest is counted. Every part is a partial aggregate, so a
    key holding a large share of all lines is reduced map-side before the
    shuffle. Returns ``key, payload_class, data_lines`` (non-blank lines after
    the header).
    """
    blank = _is_blank_line(F.col(text))
    # What counts about the header is found per line: an aggregate that holds texts would sort all lines, one of flags doesn't.
    per_key = lines.groupBy(key).agg(
        F.min_by(F.when(_may_name_all(F.col(text), required), _names_all(F.col(text), required)).otherwise(F.lit(False)), F.col(line_no)).alias("_all"),
        F.min_by(blank, F.col(line_no)).alias("_blank"),
        F.count(F.when(~blank, 1)).alias("_filled"),
        F.bool_or(_not_found(F.col(text))).alias("_nf"))
    has_all = F.coalesce("_all", F.lit(False))
    header_filled = F.when(F.coalesce("_blank", F.lit(True)), 0).otherwise(1)
    data_lines = (F.col("_filled") - header_filled).cast("long")
    cls = (F.when(F.col("_filled") == 0, F.lit("missing"))
           .when(F.col("_nf"), F.lit("not found"))
           .when(has_all & (data_lines > 0), F.lit("usable"))
           .otherwise(F.lit("invalid")))
    return per_key.select(key, cls.alias("payload_class"), data_lines.alias("data_lines"))


def land_payload_lines(lines: DataFrame, classes: DataFrame, key: str = "uuid", line_no: str = "line_no",
                       text: str = "line") -> DataFrame:
    """Events of the usable bodies: ``key, seq, event, node, start, end``.

    Fields are taken by the position their name has in the body's own header
    line, so columns may come in any order. ``seq`` counts lines after the
    header. Each line is parsed as CSV (quoted fields may hold commas) of any
    width; a number that does not parse is null.
    """
    usable = classes.where(F.col("payload_class") == "usable").select(key)
    body = lines.join(usable, key, "left_semi")
    headers = body.groupBy(key).agg(F.min(line_no).alias("_h_no"), *[F.min_by(at, F.col(line_no)).alias(p) for p, at in _header_places(F.col(text)).items()])
    rows = body.join(headers, key).where((F.col(line_no) > F.col("_h_no")) & ~_is_blank_line(F.col(text)))
    return _event_fields(rows, key, F.col(line_no) - F.col("_h_no"), text)


CELL_COLUMNS = ["source_file", "row", "column", "value"]
# Cells of a workbook held as Python objects at one time.
CELLS_AT_ONCE = 50_000

# Built-in number formats that show a date or time.
DATE_FORMATS = {*range(14, 23), *range(45, 48)}


def _date_styles(styles: ElementTree.Element) -> set[str]:
    """Cell styles whose number format shows a date: built in, or with day, month or year letters outside quotes."""
    own = {f.get("numFmtId") for f in styles.findall(".//{*}numFmt")
           if re.search("[dmy]", re.sub(r'"[^"]*"|\\[[^\]]*\]|\\\\.', "", f.get("formatCode", "")), re.IGNORECASE)}
    formats = [x.get("numFmtId", "0") for cells in styles.findall(".//{*}cellXfs") for x in cells]
    return {str(i) for i, f in enumerate(formats) if f in own or int(f) in DATE_FORMATS}


def _date_text(serial: str) -> str:
    """A date cell's day count as ISO text, with the time where there is one."""
    moment = dt.datetime(1899, 12, 30) + dt.timedelta(seconds=round(float(serial) * 86400))
    return moment.date().isoformat() if moment.time() == dt.time() else moment.isoformat(sep=" ")


def _cell_text(cell: dict[str, str], v: str | None, inline: str | None, shared: list[str], dates: set[str]) -> str | None:
    """A cell's text from its attributes, its value and its own text; the last two are None where it has no such element."""
    kind = cell.get("t")
    if kind == "s" and v is not None:
        return shared[int(v)]
    if kind == "inlineStr":
        return inline
    if v and kind in (None, "n") and cell.get("s") in dates:
        return _date_text(v)
    return v or None


def _col_index(ref: str) -> int:
    n = 0
    for ch in ref.rstrip("0123456789"):
        n = n * 26 + ord(ch) - 64
    return n - 1


def _row_cells(part: IO[bytes]) -> Iterator[list[list]]:
    """Per row of a sheet's XML its cells, ``[attributes, value, own text]``; read without a tree, as sheets have very many cells."""
    rows, cells, field = [], None, None

    def start(name: str, attributes: dict[str, str]) -> None:
        nonlocal cells, field
        tag = name.rpartition("}")[2]
        if tag == "row":
            cells = []
        elif cells is None:
            return
        elif tag == "c":
            cells.append([attributes, None, None])
        elif tag == "v":
            field, cells[-1][1] = 1, ""
        elif tag == "is":
            cells[-1][2] = ""
        elif tag == "t":
            field = 2

    def text(data: str) -> None:
        if field:
            cells[-1][field] += data

    def end(name: str) -> None:
        nonlocal cells, field
        field = None
        if name.endswith("}row"):
            rows.append(cells)
            cells = None

    parser = expat.ParserCreate(namespace_separator="}")
    parser.buffer_text = True
    parser.StartElementHandler, parser.CharacterDataHandler, parser.EndElementHandler = start, text, end
    while block := part.read(1 << 14):
        parser.Parse(block)
        yield from rows
        rows.clear()
    parser.Parse(b"", True)


def _elements(part: IO[bytes], name: str) -> Iterator[ElementTree.Element]:
    """The elements of that name in an XML stream, each forgotten once the next is asked for."""
    above = []
    for event, element in ElementTree.iterparse(part, ("start", "end")):
        if event == "start":
            above.append(element)
            continue
        above.pop()
        if element.tag.endswith("}" + name):
            yield element
            if above:
                above[-1].remove(element)


def _sheet_rows(data: bytes, sheet: str | None) -> Iterator[list[str | None]]:
    """The rows of a sheet that hold cells, read one after the other."""
    with zipfile.ZipFile(io.BytesIO(data)) as z:
        names = z.namelist()
        shared = []
        if "xl/sharedStrings.xml" in names:
            with z.open("xl/sharedStrings.xml") as part:
                shared = ["".join(t.text or "" for t in si.iter() if t.tag.endswith("}t")) for si in _elements(part, "si")]
        dates = _date_styles(ElementTree.fromstring(z.read("xl/styles.xml"))) if "xl/styles.xml" in names else set()
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        sheets = [s for s in book.iter() if s.tag.endswith("}sheet")]
        rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        targets = {r.get("Id"): r.get("Target") for r in rels.iter() if r.tag.endswith("}Relationship")}
        pick = sheets[0] if sheet is None else next((s for s in sheets if s.get("name") == sheet), None)
        if pick is None:
            return
        rid = next(v for k, v in pick.attrib.items() if k.endswith("}id"))
        target = targets[rid].lstrip("/")
        target = target if target.startswith("xl/") else "xl/" + target
        with z.open(target) as part:
            for row in _row_cells(part):
                cells = {_col_index(c["r"]): _cell_text(c, v, inline, shared, dates) for c, v, inline in row}
                if cells:
                    yield [cells.get(i) for i in range(max(cells) + 1)]


def read_workbooks(spark: SparkSession, glob: str, sheet: str | None = None) -> DataFrame:
    """Cells of one sheet of every workbook matching ``glob``, in nested folders too; see :func:`decode_workbooks`."""
    return decode_workbooks(spark.read.format("binaryFile").option("recursiveFileLookup", True).load(glob), sheet)


def decode_workbooks(files: DataFrame, sheet: str | None = None) -> DataFrame:
    """Cells of one sheet of workbooks given as ``path, content``, as long text.

    Returns ``source_file, row, column, value``: row 0 is the header row. Date
    cells give ISO dates, number cells the text they hold, empty ones null.
    Each workbook is decoded in one task with the standard library, which
    holds its packed bytes and shared texts, but only some rows at a time.
    """
    files = files.select("path", "content")

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                names, rows, columns, cells = [], [], [], []
                for r, values in enumerate(_sheet_rows(bytes(content), sheet)):
                    if r == 0:
                        names = [f"column_{c}" if name is None else name for c, name in enumerate(values, 1)]
                    names += [f"column_{c + 1}" for c in range(len(names), len(values))]
                    rows += [r] * len(values)
                    columns += names[:len(values)]
                    cells += values
                    if len(cells) >= CELLS_AT_ONCE:
                        yield pd.DataFrame(dict(zip(CELL_COLUMNS, (path, rows, columns, cells))))
                        rows, columns, cells = [], [], []
                yield pd.DataFrame(dict(zip(CELL_COLUMNS, (path, rows, columns, cells))))

    return files.mapInPandas(decode, "source_file string, row long, column string, value string")


def workbook_table(cells: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Pivot :func:`read_workbooks` cells into a wide table of the named columns (as text)."""
    cols = list(columns)
    data = cells.where(F.col("row") > 0)
    return (data.groupBy("source_file", "row").pivot("column", cols).agg(F.first("value"))
            .select("source_file", "row", *cols))
