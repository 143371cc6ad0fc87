"""Preparing the raw export: names, types, filters, recodes, lookups and keys."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldqc.functions import (
    blank_to_null,
    col_of,
    district_key,
    half_even,
    isin_safe,
    site_code,
    string_columns,
    text_to_int,
    title_words,
)
from fieldqc.sources.tables import broadcast_bounded, collect_bounded

# --- names -----------------------------------------------------------------

def standard_names(columns: list[str], renames: Mapping[str, str] | None = None,
                   sep: str = "__") -> list[str]:
    """Standard names for export columns.

    ``_uuid`` becomes ``uuid`` (an export's own ``uuid`` then becomes
    ``survey_uuid``), ``localisation_site`` becomes ``idp_site`` and every
    ``/`` becomes ``sep``. Two columns that end up with one name are an error.
    """
    has_meta_uuid = "_uuid" in columns
    fixed = {"_uuid": "uuid", "localisation_site": "idp_site"}
    fixed.update(renames or {})
    out = []
    for name in columns:
        if name == "uuid" and has_meta_uuid:
            new = "survey_uuid"
        else:
            new = fixed.get(name, name)
        out.append(new.replace("/", sep))
    seen: dict[str, str] = {}
    for raw, new in zip(columns, out):
        if new in seen:
            raise ValueError(f"columns {seen[new]!r} and {raw!r} would both be named {new!r}")
        seen[new] = raw
    return out


def standardize_names(df: DataFrame, renames: Mapping[str, str] | None = None) -> DataFrame:
    return df.toDF(*standard_names(df.columns, renames))


# --- types -----------------------------------------------------------------

def form_integer_questions(form: DataFrame) -> list[str]:
    rows = collect_bounded(form.where(F.col("type") == "integer").select("name").distinct(),
                           what="form_questions")
    return sorted(r["name"] for r in rows)


def text_integer_questions(df: DataFrame, form: DataFrame) -> list[str]:
    """Integer questions of the form that the data holds as text."""
    text = set(string_columns(df))
    ints = set(form_integer_questions(form))
    return [c for c in df.columns if c in text and c in ints]


def cast_by_form(df: DataFrame, form: DataFrame) -> DataFrame:
    """Cast integer questions held as text to int; bad text becomes null."""
    cols = text_integer_questions(df, form)
    return df.withColumns({c: text_to_int(col_of(c)) for c in cols}) if cols else df


def infer_types(df: DataFrame, keep_string: Iterable[str] = ()) -> DataFrame:
    """Per text column, the narrowest type all its non-blank values fit.

    The text columns are unpivoted to ``(column, value)`` and one grouped
    aggregate counts, per column, the values each candidate type rejects:
    int, bigint, double, date, timestamp and boolean, else string. A number
    written with leading zeros, such as a phone number or a code, is text, as
    a number would lose them. Columns in ``keep_string`` stay text. Returns ``column, inferred_type, values``.
    """
    keep = set(keep_string)
    cols = [c for c in string_columns(df) if c not in keep]
    if not cols:
        return df.sparkSession.createDataFrame([], "column string, inferred_type string, values bigint")

    # A failed parse of a number or date costs far more than a look at the text, so only what resembles one is parsed.
    def number(kind: str):
        return lambda v: F.when(F.col("numeric"), v.try_cast(kind).isNotNull())

    tests = {
        "int": number("int"),
        "bigint": number("bigint"),
        "double": number("double"),
        "date": lambda v: F.when(v.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), F.try_to_timestamp(v, F.lit("yyyy-MM-dd")).isNotNull()),
        "timestamp": lambda v: F.when(v.rlike("[0-9]"), F.try_to_timestamp(v).isNotNull()),
        "boolean": lambda v: F.lower(v).isin("true", "false"),
    }
    pairs = [F.struct(F.lit(c).alias("column"), col_of(c).alias("value")) for c in cols]
    long = (df.select(F.inline(F.array(*pairs)))
            .select("column", blank_to_null(F.col("value")).alias("v"))
            .where(F.col("v").isNotNull())
            .withColumn("numeric", F.col("v").rlike(r"^[\x00-\x20\x7F]*[+-]?(?!0[0-9])(?:[0-9.]|(?i:inf|nan))")))
    v = F.col("v")
    counts = long.groupBy("column").agg(
        F.count(F.lit(1)).alias("values"),
        *[F.count_if(~F.coalesce(test(v), F.lit(False))).alias(f"bad_{t}") for t, test in tests.items()])
    choice = F.lit("string")
    for t in reversed(list(tests)):
        choice = F.when(F.col(f"bad_{t}") == 0, F.lit(t)).otherwise(choice)
    present = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    out = present.join(counts, "column", "left")
    return out.select("column", F.when(F.col("values") > 0, choice).otherwise(F.lit("string")).alias("inferred_type"),
                      F.coalesce(F.col("values"), F.lit(0)).alias("values"))


# --- projections -----------------------------------------------------------


def anonymise(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop sensitive columns; names that are absent are ignored."""
    present = set(df.columns)
    return df.drop(*[c for c in columns if c in present])


def drop_tracked(df: DataFrame, tracker: DataFrame, action: str = "Removed") -> DataFrame:
    """Drop the variables the tracker marks ``Removed``; an unknown name is an error."""
    names = [r[0] for r in collect_bounded(
        tracker.where(F.col("action") == action).select("variable").distinct(), what="tracker")]
    unknown = sorted(set(names) - set(df.columns))
    if unknown:
        raise ValueError(f"tracked variables not in the data: {', '.join(unknown)}")
    return df.drop(*names)


# --- filters ---------------------------------------------------------------

def filter_eligible(df: DataFrame, since: str | None = None,
                    equals: Mapping[str, str] | None = None, date_col: str = "today") -> DataFrame:
    """Rows on or after ``since`` whose columns equal the given values exactly."""
    cond = F.lit(True)
    if since:
        cond = cond & (F.col(date_col) >= F.to_date(F.lit(since)))
    for c, v in (equals or {}).items():
        cond = cond & (col_of(c) == F.lit(v))
    return df.where(F.coalesce(cond, F.lit(False)))


def filter_coverage(df: DataFrame, regions: Iterable[str], col: str = "localisation_region") -> DataFrame:
    """Rows whose region is one of ``regions`` (exact text)."""
    return df.where(isin_safe(F.col(col), regions))


# --- cell patches and recodes ----------------------------------------------

def patch_cells(df: DataFrame, patches: DataFrame, key: str = "uuid") -> DataFrame:
    """Set single cells from ``patches`` (``uuid, question, value`` as text).

    The patches for one uuid become a map joined once; each patched column is
    replaced where its name is in the map, cast back to the column's type.
    Two patches of one cell resolve to the greater value.
    """
    from fieldqc.operators.corrections import apply_cell_map

    one = patches.groupBy(key, "question").agg(F.max("value").alias("value"))
    per_key = (one.groupBy(key)
               .agg(F.map_from_entries(F.collect_list(F.struct("question", "value"))).alias("_patch")))
    names = [r[0] for r in collect_bounded(patches.select("question").distinct(), what="patches")]
    return apply_cell_map(df.join(per_key, key, "left"), "_patch", names).drop("_patch")


def repair_by_rules(c: Column, rules: Iterable[tuple[Column, str, str]]) -> Column:
    """The first rule (condition, pattern, replacement) whose condition holds rewrites the text's first match; later ones are not tried."""
    out = c
    for condition, pattern, replacement in reversed(list(rules)):
        # Only the first match goes: the rest of the text is taken along in the pattern.
        repaired = F.regexp_replace(c, f"(?s)^(.*?)(?:{pattern})(.*)$", f"$1{replacement}$2")
        out = F.when(F.coalesce(condition, F.lit(False)), repaired).otherwise(out)
    return out


def recode_exact(c: Column, mapping: Mapping[str, str]) -> Column:
    """Exact-text recode; other values, null included, stay as they are."""
    out = c
    for k, v in mapping.items():
        out = F.when(c == F.lit(k), F.lit(v)).otherwise(out)
    return out


def recode_prefix(c: Column, mapping: Mapping[str, str]) -> Column:
    """First prefix that matches gives the value; no match gives null."""
    out = F.lit(None).cast("string")
    for k, v in reversed(list(mapping.items())):
        out = F.when(c.startswith(k), F.lit(v)).otherwise(out)
    return out


def band_to_number(c: Column, mapping: Mapping[str, int], default: int | None = None) -> Column:
    """Bands to numbers by exact text; anything else gives ``default``."""
    m = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    looked = F.try_element_at(m, c)
    return (F.coalesce(looked, F.lit(default)) if default is not None else looked).cast("int")


def row_total(cols: Iterable[str], skip_nulls: bool = False) -> Column:
    """Row sum; strict sums are null when any part is null, lenient ones count null as 0."""
    parts = [col_of(c) for c in cols]
    if skip_nulls:
        parts = [F.coalesce(p, F.lit(0)) for p in parts]
    total = parts[0]
    for p in parts[1:]:
        total = total + p
    return total


def site_age_months(n: Column, unit: Column) -> Column:
    """Months from a duration and its unit (``years`` or ``months``)."""
    return (F.when(unit == "years", n * 12).when(unit == "months", n)).cast("int")


def derive_indicators(df: DataFrame) -> DataFrame:
    """Recompute the release's derived indicators."""
    n = text_to_int(F.col("duration_site_established"))
    return df.withColumns({
        "individuals_20pct": half_even(
            F.col("cccm_populationestimates_individuals").cast("long") * 20 / F.lit(100.0)).cast("int"),
        "net_arrivals": F.try_subtract(F.col("cccm_idps_arrived"), F.col("cccm_idps_departed")),
        "months": site_age_months(n, F.col("time_site_established")),
        "submission_date": F.to_date(F.col("submission_time")),
    })


# --- lookups ---------------------------------------------------------------

def site_officers(frame: DataFrame, officers: DataFrame, code_col: str = "idp_code",
                  frame_district: str = "district", no_owner: str = "No_FO") -> DataFrame:
    """One officer per canonical site code.

    Districts match after stripping and capitalising each word; ``/`` in an
    officer's name becomes ``_``. A site whose district has several officers
    is ambiguous and gets ``no_owner``, as does one whose officer is blank.
    """
    areas = broadcast_bounded(officers.select(
        district_key(F.col("district")).alias("_d"),
        F.replace(F.col("officer"), F.lit("/"), F.lit("_")).alias("officer")).distinct())
    sites = (frame.where(F.col(code_col).isNotNull())
             .select(site_code(F.col(code_col)).alias("site_code"),
                     district_key(F.col(frame_district)).alias("_d")))
    pairs = sites.join(areas, "_d").select("site_code", "officer").distinct()
    per_site = pairs.groupBy("site_code").agg(
        F.count(F.lit(1)).alias("_n"), F.first("officer").alias("_o"))
    return per_site.select(
        "site_code",
        F.when((F.col("_n") == 1) & (F.trim(F.col("_o")) != ""), F.col("_o"))
        .otherwise(F.lit(no_owner)).alias("officer"))


def assign_owner(df: DataFrame, frame: DataFrame, officers: DataFrame,
                 code_col: str = "idp_code", no_owner: str = "No_FO") -> DataFrame:
    """Add ``site_code`` and ``officer`` (``No_FO`` when none is known)."""
    owners = site_officers(frame, officers, code_col, no_owner=no_owner)
    out = df.withColumn("site_code", site_code(F.col(code_col))).join(owners, "site_code", "left")
    return out.withColumn("officer", F.coalesce(F.col("officer"), F.lit(no_owner)))


def choice_labels(choices: DataFrame) -> DataFrame:
    """One label per (list, choice): a row with a region wins, then the smallest label."""
    pick = F.min(F.struct(F.col("region").isNull().alias("no_region"),
                          F.col("label").isNull().alias("no_label"), F.col("label")))
    return (choices.groupBy("list_name", "name").agg(pick.alias("_p"))
            .select("list_name", "name", F.col("_p.label").alias("label")))


def select_one_questions(df: DataFrame, form: DataFrame) -> list[tuple[str, str]]:
    """(question, list) of the form's select_one questions present in ``df``."""
    rows = collect_bounded(form.where(F.col("type").startswith("select_one "))
                           .select("name", "type").distinct(), what="form_questions")
    present = set(df.columns)
    found = {r["name"]: r["type"].split(" ", 1)[1].strip() for r in rows if r["name"] in present}
    return [(c, found[c]) for c in df.columns if c in found]


def question_catalog(df: DataFrame, form: DataFrame, choices: DataFrame) -> DataFrame:
    """The form's questions that ``df`` holds: ``question, label, class, list_name, choices, dummies``.

    The class is ``integer``, ``geopoint``, ``select_one``, ``select_multiple``
    or ``other``. Select questions have the name of their list and the number
    of its choices; ``dummies`` counts the columns ``<question>__...``.
    """
    prefixes = Counter(c[:m.start()] for c in df.columns for m in re.finditer("(?=__)", c))
    # One row per column of the table, or per name that its columns begin with.
    held = F.broadcast(df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string"))
    dummies = F.broadcast(df.sparkSession.createDataFrame(list(prefixes.items()), "question string, dummies int"))
    kind = F.col("type")
    cls = (F.when(kind.isin("integer", "geopoint"), kind).when(kind.contains("select_one"), "select_one")
           .when(kind.contains("select_multiple"), "select_multiple").otherwise("other"))
    asked = form.select("name", "type", "label").dropDuplicates(["name"]).join(held, F.col("name") == F.col("column"), "left_semi")
    asked = asked.select(F.col("name").alias("question"), "label", cls.alias("class"), F.when(
        cls.startswith("select"), F.regexp_extract("type", r"^[^ ]* (.*)$", 1)).alias("list_name"))
    sizes = choices.groupBy("list_name").agg(F.count_distinct("name").alias("choices"))
    return asked.join(sizes, "list_name", "left").join(dummies, "question", "left").select(
        "question", "label", "class", "list_name", F.when(F.col("list_name").isNotNull(), F.coalesce("choices", F.lit(0))).alias("choices"),
        F.coalesce("dummies", F.lit(0)).alias("dummies"))


def ticked_choices(df: DataFrame, form: DataFrame, choices: DataFrame) -> dict[str, list[str]]:
    """For each multi-select question, its choices that have a 0/1 column in ``df``."""
    lists = form.where(F.col("type").startswith("select_multiple ")).select(
        "name", F.regexp_extract("type", r"^[^ ]* (.*)$", 1).alias("list_name")).distinct()
    named = lists.join(choices.select("list_name", F.col("name").alias("choice")).distinct(), "list_name")
    held = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    # At most one row per column of the table.
    rows = named.join(F.broadcast(held), F.concat_ws("__", "name", "choice") == F.col("column")).select("name", "choice").collect()
    return {q: sorted(r["choice"] for r in rows if r["name"] == q) for q in sorted({r["name"] for r in rows})}


def attach_labels(df: DataFrame, form: DataFrame, choices: DataFrame, key: str = "record_id") -> DataFrame:
    """Long table ``key, question, answer, label`` of coded select_one answers."""
    qs = select_one_questions(df, form)
    pairs = [F.struct(F.lit(q).alias("question"), F.lit(lst).alias("list_name"),
                      col_of(q).cast("string").alias("answer")) for q, lst in qs]
    long = (df.select(key, F.inline(F.array(*pairs)))
            .where(F.col("answer").isNotNull()))
    labels = broadcast_bounded(choice_labels(choices))
    joined = long.join(labels, (long.list_name == labels.list_name) & (long.answer == labels.name), "left")
    return joined.select(key, "question", "answer", "label")


# --- keys and sets ---------------------------------------------------------

def new_submissions(df: DataFrame, previous: DataFrame, key: str = "uuid") -> DataFrame:
    """Rows of ``df`` whose key is absent from ``previous``."""
    seen = previous.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(seen, key, "left_anti")


def apply_deletions(df: DataFrame, deletion_log: DataFrame, key: str = "uuid") -> DataFrame:
    """Rows whose key is not listed in the deletion log (a null never matches)."""
    gone = deletion_log.select(key).where(F.col(key).isNotNull()).distinct()
    return df.join(gone, df[key] == gone[key], "left_anti")


def with_context(log: DataFrame, df: DataFrame, columns: Iterable[str], order: Iterable[str] = ("export_index", "record_id"),
                 key: str = "uuid") -> DataFrame:
    """Add interview columns to each issue, all from one whole row per key: the first by ``order``."""
    columns, order = list(columns), list(order)
    first = one_row_per_key(df.select(key, *dict.fromkeys([*order, *columns])), key, order=order)
    return log.join(first.select(key, *columns), key, "left")


def first_per_key(df: DataFrame, key: str, order: list[str]) -> DataFrame:
    """The first row of each key by ``order``; ties are identical copies.

    Implemented as a grouped ``min`` of a struct led by the order columns, so
    a key with many rows is reduced map-side rather than sorted in one task.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[col_of(c) for c in order], *[col_of(c) for c in rest])
    return (df.groupBy(key).agg(F.min(packed).alias("_r"))
            .select(key, *[F.col("_r")[c].alias(c) for c in order + rest])
            .select(*[col_of(c) for c in df.columns]))


def one_row_per_key(df: DataFrame, key: str, order: list[str] | None = None,
                    count_as: str | None = None) -> DataFrame:
    """One row per key (the first by ``order``), optionally with the row count per key.

    A window over the key passes rows through a sort without building
    aggregation buffers, which matters for wide tables; keys here are
    submission ids, which are small groups.
    """
    from pyspark.sql import Window

    w = Window.partitionBy(key).orderBy(*[F.col(c) for c in (order or [key])])
    cols = {"_rn": F.row_number().over(w)}
    if count_as:
        cols[count_as] = F.count(F.lit(1)).over(Window.partitionBy(key)).cast("int")
    return df.withColumns(cols).where(F.col("_rn") == 1).drop("_rn")


def repeats_after_first(df: DataFrame, keys: list[str], order: list[str],
                        carry: list[str] | None = None) -> DataFrame:
    """Every row of a key after its first by ``order``; identical copies count.

    Rows are first counted per (keys, order, carry), a map-side reduction.
    The first order value of each key comes from a grouped ``min``; joining
    it back lets adaptive execution split a hot key across tasks. A counted
    row is emitted ``n`` times, or ``n - 1`` times for the first one.
    Rows with a null key are never repeats.
    """
    carry = [c for c in (carry or []) if c not in keys and c not in order]
    cols = keys + order + carry
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    counted = (df.where(present)
               .groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
               .withColumn("_ord", F.struct(*order)))
    firsts = counted.groupBy(*keys).agg(F.min("_ord").alias("_first"))
    joined = counted.join(firsts, keys)
    times = F.when(F.col("_ord") == F.col("_first"), F.col("_n") - 1).otherwise(F.col("_n"))
    return (joined.withColumn("_times", times).where(F.col("_times") > 0)
            .withColumn("_i", F.explode(F.sequence(F.lit(1), F.col("_times"))))
            .select(*cols))

