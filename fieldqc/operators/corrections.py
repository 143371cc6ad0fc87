"""Applying and auditing the corrections field officers return.

The returned log is long (one row per interview, question and decision).
It is applied with one join: the edits of one interview are collected into a
map keyed by question, and each column of the wide table is replaced where
its name is in the map. Diffs go the other way, from two wide versions to a
long table of changed cells, exploding only the cells that differ.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldqc.functions import (
    col_of,
    integral_columns,
    is_whole_number_text,
    norm_change_type,
    norm_question,
    text_to_int,
    value_text,
)
from fieldqc.functions.text import strip_ws
from fieldqc.operators.prepare import apply_deletions, one_row_per_key
from fieldqc.session import ensure_checkpoint_dir

CHANGE, BLANK, KEEP, REMOVE = "change_response", "blank_response", "no_action", "remove_survey"
CHANGE_TYPES = (CHANGE, BLANK, KEEP, REMOVE)


def typed_from_text(text: Column, dtype: T.DataType) -> Column:
    """Text converted to a column's type; ``12.0`` is 12 for integer columns."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return text_to_int(text).cast(dtype)
    if isinstance(dtype, T.LongType):
        return strip_ws(text).try_cast("decimal(38,10)").cast("long")
    if isinstance(dtype, T.DateType):
        return F.try_to_date(strip_ws(text))
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.try_to_timestamp(strip_ws(text))
    return strip_ws(text).try_cast(dtype)


def apply_cell_map(df: DataFrame, map_col: str, names: Iterable[str]) -> DataFrame:
    """Replace each named column where ``map_col`` has its name as a key.

    The map's value is text; a null value blanks the cell.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    m = F.col(map_col)
    repl = {}
    for c in names:
        if c in schema and c != map_col:
            hit = F.coalesce(F.map_contains_key(m, F.lit(c)), F.lit(False))
            repl[c] = F.when(hit, typed_from_text(F.element_at(m, F.lit(c)), schema[c])).otherwise(col_of(c))
    return df.withColumns(repl) if repl else df


def normalized_log(log: DataFrame) -> DataFrame:
    """The log with ``kind`` (change type stripped, lower-cased) and ``/`` read as ``__``."""
    return log.withColumns({"kind": norm_change_type(F.col("change_type")),
                            "question": norm_question(F.col("question"))})


def prepare_log(log: DataFrame, deletion_log: DataFrame) -> DataFrame:
    """Interviews to remove (``part = remove``) and changes to apply (``part = change``)."""
    n = normalized_log(log)
    remove = n.where(F.col("kind") == REMOVE).withColumn("part", F.lit("remove"))
    change = apply_deletions(n.where(F.col("kind") == CHANGE), deletion_log).withColumn("part", F.lit("change"))
    return remove.unionByName(change)


def review_log(df: DataFrame, log: DataFrame, key: str = "uuid") -> DataFrame:
    """Entries that cannot be applied safely, with the reason.

    Returns the normalised log rows with an array ``findings``; an empty array
    means the entry is safe. Findings: unknown uuid, unknown question, unknown
    change type, missing new value, bad new value (not a whole number for an
    integer column) and conflicting edits (two different non-null new values
    for one cell).
    """
    n = normalized_log(log)
    known = df.select(F.col(key).alias("_known")).where(F.col("_known").isNotNull()).distinct()
    cols = df.columns
    ints = integral_columns(df)
    cell_values = (n.where(F.col("new_value").isNotNull())
                   .groupBy(key, "question").agg(F.count_distinct("new_value").alias("_nv")))
    n = (n.join(known, n[key] == known["_known"], "left")
         .join(cell_values, [key, "question"], "left"))
    q_ok = F.col("question").isNotNull() & F.coalesce(F.col("question").isin(cols), F.lit(False))
    kind_ok = F.coalesce(F.col("kind").isin(list(CHANGE_TYPES)), F.lit(False))
    is_change = F.coalesce(F.col("kind") == CHANGE, F.lit(False))
    to_int = F.coalesce(F.col("question").isin(ints), F.lit(False))
    findings = F.array(
        F.when(F.col("_known").isNull(), F.lit("unknown uuid")),
        F.when((F.col("kind").isNull() | (F.col("kind") != REMOVE)) & ~q_ok, F.lit("unknown question")),
        F.when(~kind_ok, F.lit("unknown change type")),
        F.when(is_change & F.col("new_value").isNull(), F.lit("missing new value")),
        F.when(is_change & F.col("new_value").isNotNull() & to_int
               & ~is_whole_number_text(F.col("new_value")), F.lit("bad new value")),
        F.when(F.coalesce(F.col("_nv"), F.lit(0)) > 1, F.lit("conflicting edits")))
    return (n.withColumn("findings", F.filter(findings, lambda x: x.isNotNull()))
            .drop("_known", "_nv"))


def review_findings(df: DataFrame, log: DataFrame) -> DataFrame:
    """Distinct ``uuid, question, finding`` of :func:`review_log`."""
    r = review_log(df, log)
    return r.select("uuid", "question", F.explode("findings").alias("finding")).distinct()


def removed_uuids(log: DataFrame, deletion_log: DataFrame) -> DataFrame:
    """Uuids in the deletion log or with a ``remove_survey`` entry."""
    n = normalized_log(log)
    a = n.where(F.col("kind") == REMOVE).select("uuid")
    b = deletion_log.select("uuid")
    return a.unionByName(b).where(F.col("uuid").isNotNull()).distinct()


def cell_edits(reviewed: DataFrame) -> DataFrame:
    """The edits to apply: ``uuid, question, new_value`` (null to blank), one per cell.

    ``reviewed`` comes from :func:`review_log`; only entries without findings
    count. Where a cell has both a change and a blank, the later returned one
    wins, then the change.
    """
    ok = reviewed.where(F.size("findings") == 0).where(F.col("kind").isin(CHANGE, BLANK))
    ranked = F.struct(F.col("returned_on"), (F.col("kind") == CHANGE).alias("is_change"),
                      F.when(F.col("kind") == CHANGE, F.col("new_value")).alias("value"))
    return (ok.groupBy("uuid", "question").agg(F.max(ranked).alias("_e"))
            .select("uuid", "question", F.col("_e.value").alias("new_value")))


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType)):
        return "int"
    if isinstance(dtype, T.LongType):
        return "long"
    if isinstance(dtype, (T.FloatType, T.DoubleType, T.DecimalType)):
        return "double"
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return "timestamp"
    return "string"


def typed_text(text: Column, question: Column, df: DataFrame) -> Column:
    """A new value as the text of its column's type (``12.0`` in an int column is ``12``).

    Looks the column's kind up in a literal map, so the expression stays the
    same size however wide the table is.
    """
    kinds = F.create_map(*[x for f in df.schema.fields for x in (F.lit(f.name), F.lit(_kind(f.dataType)))])
    kind = F.try_element_at(kinds, question)
    return (F.when(kind == "int", value_text(typed_from_text(text, T.IntegerType()), T.IntegerType()))
            .when(kind == "long", value_text(typed_from_text(text, T.LongType()), T.LongType()))
            .when(kind == "double", value_text(typed_from_text(text, T.DoubleType()), T.DoubleType()))
            .when(kind == "date", value_text(typed_from_text(text, T.DateType()), T.DateType()))
            .when(kind == "timestamp", value_text(typed_from_text(text, T.TimestampType()), T.TimestampType()))
            .otherwise(text))


def apply_log(df: DataFrame, log: DataFrame, deletion_log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean data and the applied edits.

    Rows whose uuid is deleted or has a ``remove_survey`` entry are dropped.
    Safe ``change_response`` entries set cells (cast to the column type),
    ``blank_response`` nulls them and ``no_action`` leaves them; every row of a
    uuid, copies included, changes. Returns ``(clean, applied)`` where
    ``applied`` is ``uuid, record_id, question, new_value`` (typed value as
    text, null for blanks), one row per submission and edited cell.

    Only columns that some edit names are rewritten. The edits are stored once
    in the shared folder, so the log is reviewed once for all their uses.
    """
    ensure_checkpoint_dir(df.sparkSession)
    kept = df.join(removed_uuids(log, deletion_log), "uuid", "left_anti")
    edits = cell_edits(review_log(df, log)).checkpoint(eager=True)
    per_uuid = edits.groupBy("uuid").agg(
        F.map_from_entries(F.collect_list(F.struct("question", "new_value"))).alias("_edits"))
    # Reviewed edits name columns of the table only, so there are no more names than columns.
    edited = {r[0] for r in edits.select("question").distinct().collect()}
    names = [c for c in df.columns if c != "uuid" and c in edited]
    clean = apply_cell_map(kept.join(per_uuid, "uuid", "left"), "_edits", names).drop("_edits")
    subs = kept.select("uuid", "record_id").distinct()
    applied = edits.join(subs, "uuid").select(
        "uuid", "record_id", "question",
        F.when(F.col("new_value").isNotNull(), typed_text(F.col("new_value"), F.col("question"), df)).alias("new_value"))
    return clean, applied


# --- diffs -----------------------------------------------------------------

def tokens(text: Column) -> Column:
    """Space-separated tokens, sorted; null and empty give an empty array."""
    parts = F.split(F.coalesce(text, F.lit("")), r"\s+")
    return F.array_sort(F.filter(parts, lambda x: x != ""))


def changed_cells(df: DataFrame, keep: list[str], pairs: list[tuple[str, Column, Column]]) -> DataFrame:
    """Explode ``question, old_value, new_value`` for the pairs whose tokens differ.

    ``pairs`` are (question, old text, new text). Values compare as sorted
    space-separated tokens, repeats counted; null equals empty.
    """
    cells = F.array(*[F.struct(F.lit(q).alias("question"), o.alias("old_value"), n.alias("new_value"))
                      for q, o, n in pairs])
    long = df.select(*keep, F.inline(cells))
    o, n = F.col("old_value"), F.col("new_value")
    same_text = F.coalesce(o, F.lit("")) == F.coalesce(n, F.lit(""))
    return long.where(~same_text).where(tokens(o) != tokens(n))


DIFF_IGNORE = ("uuid", "record_id", "export_index", "start", "end", "submission_time", "today",
               "any_comments")


def diff_columns(columns: Iterable[str], ignore: Iterable[str] = DIFF_IGNORE,
                 ignore_suffix: str | tuple[str, ...] = "_other") -> list[str]:
    skip = set(ignore)
    return [c for c in columns if c not in skip and not c.endswith(ignore_suffix)]


def cell_diff(raw: DataFrame, clean: DataFrame, key: str = "record_id",
              ignore: Iterable[str] = DIFF_IGNORE, carry: Iterable[str] = ("uuid",),
              ignore_suffix: str | tuple[str, ...] = "_other") -> DataFrame:
    """One row per cell that differs between two versions aligned on ``key``.

    Copies of a key collapse. Columns present in both versions are compared,
    except ``ignore`` and names ending in ``ignore_suffix`` (an empty tuple for none).
    """
    carry = [c for c in carry if c != key]
    r = one_row_per_key(raw, key)
    c = one_row_per_key(clean, key)
    shared = [x for x in diff_columns(raw.columns, ignore, ignore_suffix) if x in set(clean.columns)]
    rs = {f.name: f.dataType for f in raw.schema.fields}
    cs = {f.name: f.dataType for f in clean.schema.fields}
    left = r.select(key, *carry, *[col_of(x).alias(f"l\u0001{x}") for x in shared])
    right = c.select(key, *[col_of(x).alias(f"r\u0001{x}") for x in shared])
    j = left.join(right, key)
    pairs = [(x, value_text(col_of(f"l\u0001{x}"), rs[x]), value_text(col_of(f"r\u0001{x}"), cs[x]))
             for x in shared]
    return changed_cells(j, [key, *carry], pairs)


def schema_diff(left: list[str], right: list[str]) -> list[tuple[int, str | None, str | None]]:
    """Positions (from 1) where two column lists differ; a missing name is None."""
    out = []
    for i in range(max(len(left), len(right))):
        a = left[i] if i < len(left) else None
        b = right[i] if i < len(right) else None
        if a != b:
            out.append((i + 1, a, b))
    return out


def rebuild_multiselect(df: DataFrame, parents: Iterable[str], sep: str = "__",
                        key: str = "record_id") -> DataFrame:
    """Parent text rebuilt from its 0/1 dummies, with whether it changed.

    Choices whose dummy is 1, in table column order, joined by one space; null
    when none is 1. ``changed`` compares with the stored parent, null and
    empty being equal.
    """
    rows = []
    for p in parents:
        dummies = [c for c in df.columns if c.startswith(p + sep)]
        picks = [F.when(col_of(d) == 1, F.lit(d[len(p) + len(sep):])) for d in dummies]
        rebuilt = F.nullif(F.concat_ws(" ", *picks), F.lit("")) if picks else F.lit(None).cast("string")
        stored = F.coalesce(col_of(p).cast("string"), F.lit("")) if p in df.columns else F.lit("")
        rows.append(F.struct(F.lit(p).alias("question"), rebuilt.alias("rebuilt"),
                             (F.coalesce(rebuilt, F.lit("")) != stored).alias("changed")))
    return df.select(key, F.inline(F.array(*rows)))


def _without(values: Column, gone: Column) -> Column:
    """``values`` in order, repeats included, but for those in ``gone``."""
    return F.filter(values, lambda x: ~F.array_contains(gone, x))


def sync_multiselect(df: DataFrame, parents: Iterable[str], sep: str = "__") -> DataFrame:
    """Multi-select texts brought in line with their 0/1 choice columns, row by row.

    A choice whose column is 1 is added where the text lacks it, one whose
    column is 0 leaves it. Choices without a column, or with a null one, stay,
    as does the whole text where nothing contradicts it.
    """
    texts = {}
    for p in [p for p in parents if p in df.columns]:
        choices = {c[len(p) + len(sep):]: F.coalesce(col_of(c), F.lit(-1)) for c in df.columns if c.startswith(p + sep)}
        if not choices:
            continue
        given = F.filter(F.split(F.coalesce(col_of(p), F.lit("")), r"\s+"), lambda x: x != "")
        on, off = (F.array_compact(F.array(*[F.when(v == flag, F.lit(name)) for name, v in choices.items()])) for flag in (1, 0))
        right = F.concat(_without(given, off), F.array_except(on, given))
        texts[p] = F.when(right == given, col_of(p)).otherwise(F.nullif(F.array_join(right, " "), F.lit("")))
    return df.withColumns(texts) if texts else df


def dedupe_log(log: DataFrame, keys=("uuid", "question", "old_value"),
               order=("returned_on", "source_file")) -> DataFrame:
    """One entry per key (nulls match nulls): the first by ``order``."""
    keys, order = list(keys), list(order)
    rest = [c for c in log.columns if c not in keys and c not in order]
    packed = F.struct(*order, *rest)
    return (log.groupBy(*keys).agg(F.min(packed).alias("_r"))
            .select(*keys, *[F.col("_r")[c].alias(c) for c in order + rest]))


def compare_log_to_diff(logged: DataFrame, changed: DataFrame) -> DataFrame:
    """Cells logged but unchanged and cells changed but unlogged."""
    a = logged.select("uuid", "question").distinct().withColumn("_l", F.lit(True))
    b = changed.select("uuid", "question").distinct().withColumn("_c", F.lit(True))
    j = a.join(b, ["uuid", "question"], "full")
    status = (F.when(F.col("_c").isNull(), F.lit("logged_not_changed"))
              .when(F.col("_l").isNull(), F.lit("changed_not_logged")))
    return j.withColumn("status", status).where(F.col("status").isNotNull()).select("uuid", "question", "status")


STATUSES = ("change_not_applied", "value_mismatch", "old_value_mismatch", "change_not_logged",
            "deletion_not_applied", "deletion_not_logged", "survey_added")


def compared_cells(raw: DataFrame, clean: DataFrame, asked: DataFrame) -> DataFrame:
    """Cells of submissions in both tables that differ or that ``asked`` (``uuid, question``) names, as texts ``before`` and ``now``.

    ``changed`` is false where only the order of words or the white space differs.

    The names go to the submissions, so the wide rows of each table are moved
    once, and only the cells in question leave them.
    """
    before, now = ({f.name: f.dataType for f in df.schema.fields} for df in (raw, clean))
    names = diff_columns(raw.columns, ("uuid", "record_id"), ())
    questions = (asked.join(raw.select("uuid", "record_id").distinct(), "uuid")
                 .groupBy("record_id").agg(F.collect_set("question").alias("_asked")))
    # As one value each, wide rows are sorted and joined by short code.
    left = one_row_per_key(raw.select("uuid", "record_id", F.struct(*map(col_of, names)).alias("_before")), "record_id")
    right = one_row_per_key(clean.select("record_id", F.struct("record_id", *[col_of(x) for x in names if x in now]).alias("_now")), "record_id")

    def cell(name: str) -> Column:
        """The cell where it may count, else null."""
        old, shared = F.col("_before")[name], name in now
        new = F.col("_now")[name] if shared else F.lit(None).cast("string")
        texts = value_text(old, before[name]), value_text(new, now.get(name, T.StringType()))
        equal = (old.eqNullSafe(new) if before[name] == now[name] else texts[0].eqNullSafe(texts[1])) if shared else F.lit(True)
        return F.when(~equal | F.array_contains("_asked", F.lit(name)), F.struct(
            F.lit(name).alias("question"), texts[0].alias("before"), texts[1].alias("now"), F.lit(shared).alias("shared")))

    # Most cells are left out before they become rows.
    cells = left.join(right, "record_id").join(questions, "record_id", "left").select(
        "uuid", "record_id", F.inline(F.array_compact(F.array(*map(cell, names)))))
    return cells.select("uuid", "record_id", "question", "before", "now",
                        (F.col("shared") & (tokens(F.col("before")) != tokens(F.col("now")))).alias("changed"))


def reconcile(raw: DataFrame, clean: DataFrame, log: DataFrame, deletion_log: DataFrame) -> DataFrame:
    """Where a clean table departs from the raw data and the returned log: ``uuid, record_id, question, status``.

    Every logged change or blank is compared with the clean cell, typed as its
    column: ``change_not_applied`` when the cell still holds the raw value,
    ``value_mismatch`` when it holds a third one. Entries that the review
    rejects are judged like any other, so one left out on purpose shows as not
    applied; an edit to the value the cell had is in order. Where a cell has
    several accepted entries, only the one that wins counts.
    ``old_value_mismatch`` marks an accepted change whose logged old value is
    not the raw one. ``change_not_logged`` is a changed cell, free texts
    included, without any entry. Interviews missing or added are judged against
    both removal sources.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    reviewed = review_log(raw, log).where(F.col("kind").isin(CHANGE, BLANK)).checkpoint(eager=True)
    value = F.when(F.col("kind") == CHANGE, F.col("new_value"))
    accepted = cell_edits(reviewed)
    given = (reviewed.where(F.size("findings") == 0).where(F.col("kind") == CHANGE)
             .groupBy("uuid", "question", F.col("new_value").alias("_v")).agg(F.collect_set("old_value").alias("old_values")))
    accepted = (accepted.join(given.withColumnsRenamed({"uuid": "_u", "question": "_q"}),
                              (F.col("uuid") == F.col("_u")) & (F.col("question") == F.col("_q")) & F.col("new_value").eqNullSafe(F.col("_v")), "left")
                .select("uuid", "question", "new_value", "old_values", F.lit(False).alias("rejected")))
    rejected = reviewed.where(F.size("findings") > 0).select("uuid", "question", value.alias("new_value"),
                                                             F.lit(None).cast("array<string>").alias("old_values"), F.lit(True).alias("rejected")).distinct()
    entries = accepted.unionByName(rejected)

    kept = clean.select("uuid", "record_id").distinct().checkpoint(eager=True)
    records = raw.select("uuid", "record_id").distinct().join(kept.select("record_id").distinct(), "record_id")
    cells = compared_cells(raw, clean, entries.select("uuid", "question")).checkpoint(eager=True)
    judged = entries.join(records, "uuid", "left").join(
        cells.select("record_id", "question", "before", "now", F.lit(True).alias("asked")), ["record_id", "question"], "left").withColumn(
        "wanted", typed_text(F.col("new_value"), F.col("question"), raw))
    gone = removed_uuids(log, deletion_log).checkpoint(eager=True)
    same = lambda a, b: tokens(F.col(a)) == tokens(F.col(b))
    applied = same("now", "wanted") & F.col("record_id").isNotNull() & F.col("asked").isNotNull()
    old_known = F.exists("old_values", lambda v: tokens(v) == tokens(F.col("before")))
    untouched = same("now", "before") | F.col("record_id").isNull() | F.col("rejected")
    status = (F.when(~applied & untouched, F.lit("change_not_applied"))
              .when(~applied, F.lit("value_mismatch"))
              .when((F.size("old_values") > 0) & ~old_known, F.lit("old_value_mismatch")))
    raw_ids, clean_ids = raw.select("uuid").distinct(), kept.select("uuid").distinct()
    missing = raw_ids.join(clean_ids, "uuid", "left_anti")
    # A whole interview that is wrongly there or missing is one finding, not one per cell.
    found = judged.join(gone, "uuid", "left_anti").join(missing, "uuid", "left_anti").select("uuid", "record_id", "question", status.alias("status")).where("status is not null").distinct()

    logged = reviewed.select("uuid", "question").distinct()
    unlogged = cells.where("changed").join(logged, ["uuid", "question"], "left_anti").join(gone, "uuid", "left_anti").select("uuid", "record_id", "question", F.lit("change_not_logged").alias("status"))

    surveys = [clean_ids.join(gone, "uuid", "left_semi"), missing.join(gone, "uuid", "left_anti"),
               clean_ids.join(raw_ids, "uuid", "left_anti")]
    for ids, name in zip(surveys, STATUSES[4:]):
        found = found.unionByName(ids.select("uuid", F.lit(None).cast("long").alias("record_id"),
                                             F.lit(None).cast("string").alias("question"), F.lit(name).alias("status")))
    return found.unionByName(unlogged)


def expand_other_recodes(log: DataFrame, choices: Mapping[str, Iterable[str]], sep: str = "__",
                         other_suffix: str = "_other", other_choice: str = "other") -> DataFrame:
    """Turn a recoded 'other' answer into three edits.

    ``choices`` gives each multi-select question the choices that have a 0/1
    column. A ``change_response`` on ``<parent>_other`` whose new value is one
    of them becomes: the text blanked, ``<parent>__other`` from 1 to 0 and
    ``<parent>__<choice>`` from 0 to 1. Other entries pass unchanged, among
    them new texts that name no choice: they correct the text itself.
    """
    n = normalized_log(log)
    parent, listed = F.lit(None).cast("string"), F.lit(False)
    for p, names in choices.items():
        asked = F.col("question") == F.lit(p + other_suffix)
        parent = F.when(asked, F.lit(p)).otherwise(parent)
        listed = F.when(asked, strip_ws(F.col("new_value")).isin([c for c in names if c != other_choice])).otherwise(listed)
    n = n.withColumn("_parent", parent)
    hit = F.col("_parent").isNotNull() & (F.col("kind") == CHANGE) & listed
    base = [c for c in log.columns if c not in ("question", "old_value", "new_value", "change_type")]
    choice = strip_ws(F.col("new_value"))
    edits = F.array(
        F.struct(F.col("question").alias("question"), F.col("old_value").alias("old_value"),
                 F.lit(None).cast("string").alias("new_value"), F.lit(BLANK).alias("change_type")),
        F.struct(F.concat(F.col("_parent"), F.lit(sep + other_choice)).alias("question"),
                 F.lit("1").alias("old_value"), F.lit("0").alias("new_value"), F.lit(CHANGE).alias("change_type")),
        F.struct(F.concat(F.col("_parent"), F.lit(sep), choice).alias("question"),
                 F.lit("0").alias("old_value"), F.lit("1").alias("new_value"), F.lit(CHANGE).alias("change_type")))
    expanded = n.where(hit).select(*base, F.inline(edits), F.lit(True).alias("from_recode"))
    rest = (n.where(~F.coalesce(hit, F.lit(False)))
            .select(*base, "question", "old_value", "new_value", "change_type", F.lit(False).alias("from_recode")))
    return expanded.unionByName(rest)
