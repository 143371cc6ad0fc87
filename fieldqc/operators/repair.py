"""Rule-based repairs, normalisation and imputation of answers.

Each repair is a function from DataFrame to DataFrame made of one
``withColumns`` projection, so the entries of one step all read the values
as they were before it, and the next step sees its results. Ordered rule
sets apply the steps in turn.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldqc import presets as P
from fieldqc.functions import col_of, half_even, isin_safe, numeric_columns, text_to_int, value_text
from fieldqc.operators.prepare import row_total, site_age_months
from fieldqc.sources.tables import collect_bounded

Step = Callable[[DataFrame], DataFrame]


def apply_repairs(df: DataFrame, steps: Iterable[Step]) -> DataFrame:
    """Apply steps in order; each sees the results of the earlier ones."""
    for step in steps:
        df = step(df)
    return df


def _eq(c: Column, v) -> Column:
    return F.coalesce(c == F.lit(v), F.lit(False))


# --- single repairs --------------------------------------------------------

def repair_item_scale(df: DataFrame, col: str = "none", items: Sequence[str] = P.ITEM_COLUMNS) -> DataFrame:
    """Make the 'no items' answer agree with the item answers.

    ``all``/``dnk`` becomes ``few`` when any item is outside ``none``/``dnk``
    (null counts as outside); ``none`` becomes ``all`` when every item is ``none``.
    """
    c = col_of(col)
    any_held = F.lit(False)
    all_none = F.lit(True)
    for i in items:
        any_held = any_held | ~isin_safe(col_of(i), ["none", "dnk"])
        all_none = all_none & _eq(col_of(i), "none")
    fixed = (F.when(isin_safe(c, ["all", "dnk"]) & any_held, F.lit("few"))
             .when(_eq(c, "none") & all_none, F.lit("all")).otherwise(c))
    return df.withColumn(col, fixed)


def repair_water_sources(df: DataFrame) -> DataFrame:
    """No water source at the site: primary cleared, domestic set to trucking."""
    none_present = _eq(F.col("water_sources_present"), 0)
    return df.withColumns({
        "water_sources_primary": F.when(none_present, F.lit(None).cast("string"))
        .otherwise(F.col("water_sources_primary")),
        "water_sources_domestic": F.when(
            none_present, F.when(F.col("water_sources_domestic").isNotNull(), F.lit("water_trucking_distrib")))
        .otherwise(F.col("water_sources_domestic")),
    })


def repair_treatment_proportion(df: DataFrame, parent: str = "water_treatment_methods") -> DataFrame:
    """A share treating water becomes ``none`` when 'do not treat' is ticked."""
    p = F.col("water_treatment_proportion")
    dnt = col_of(f"{parent}{P.CHOICE_SEP}do_not_treat")
    return df.withColumn("water_treatment_proportion",
                         F.when(isin_safe(p, ["all", "few", "many", "some"]) & _eq(dnt, 1), F.lit("none"))
                         .otherwise(p))


def enforce_exclusive_choice(df: DataFrame, parent: str = "water_treatment_methods",
                             share: str = "water_treatment_proportion", exclusive: str = "do_not_treat",
                             others: Sequence[str] = P.TREATMENT_OTHER_CHOICES,
                             when_values: Sequence[str] = ("none", "dnk")) -> DataFrame:
    """When the share is ``none``/``dnk`` the exclusive choice stands alone.

    If the exclusive dummy is 0, the parent becomes the share's value, the
    other dummies 0 and the free text null. Then the exclusive dummy becomes
    1 for every row whose share is ``none``/``dnk``.
    """
    sep = P.CHOICE_SEP
    s = F.col(share)
    hit = isin_safe(s, when_values)
    ex = col_of(f"{parent}{sep}{exclusive}")
    reset = hit & _eq(ex, 0)
    upd = {parent: F.when(reset, s).otherwise(col_of(parent)),
           f"{parent}_other": F.when(reset, F.lit(None).cast("string")).otherwise(col_of(f"{parent}_other"))}
    for o in others:
        name = f"{parent}{sep}{o}"
        if name in df.columns:
            upd[name] = F.when(reset, F.lit(0)).otherwise(col_of(name))
    df = df.withColumns(upd)
    return df.withColumn(f"{parent}{sep}{exclusive}", F.when(hit, F.lit(1)).otherwise(ex))


def null_unless_total(df: DataFrame, parts: Sequence[str] | None = None, total_col: str = "total_water_prop",
                      flag_col: str = "water_collection_check", total: int = 100) -> DataFrame:
    """Shares whose stored total is not ``total`` are discarded; a null total changes nothing."""
    parts = list(parts or [f"{g}_collect_water" for g in P.WATER_GROUPS])
    off = F.coalesce(F.col(total_col) != F.lit(total), F.lit(False))
    upd = {p: F.when(off, F.lit(None).cast("int")).otherwise(col_of(p)) for p in parts}
    upd[flag_col] = F.when(off, F.lit("no")).otherwise(col_of(flag_col))
    return df.withColumns(upd)


def keep_if_positive(df: DataFrame, groups: Sequence[str] = P.WATER_GROUPS) -> DataFrame:
    """Each group's access time is kept only if its share is above 0."""
    return df.withColumns({
        f"water_access_time_{g}": F.when(F.col(f"{g}_collect_water") > 0, F.col(f"water_access_time_{g}"))
        for g in groups})


def repair_health(df: DataFrame, sex: str) -> DataFrame:
    """Health scales agree with ticked problems for one sex (two steps)."""
    sep = P.CHOICE_SEP
    fields = [f"{sex}_sickness", f"{sex}_wounds", f"{sex}_mental_health"]
    no_issues = _eq(col_of(f"{sex}_health_problems{sep}no_health_issues"), 1)
    df = df.withColumns({f: F.when(no_issues, F.lit("none")).otherwise(F.col(f)) for f in fields})
    all_none = _eq(F.col(fields[0]), "none") & _eq(F.col(fields[1]), "none") & _eq(F.col(fields[2]), "none")
    ill = (_eq(col_of(f"{sex}_health_problems{sep}awd_cholera"), 1)
           | _eq(col_of(f"{sex}_health_problems{sep}resp_problems"), 1))
    return df.withColumn(fields[0], F.when(all_none & ill, F.lit("dnk")).otherwise(F.col(fields[0])))


def repair_health_answers(df: DataFrame, sexes: Sequence[str] = P.HEALTH_SEXES) -> DataFrame:
    for s in sexes:
        df = repair_health(df, s)
    return df


def repair_food_access(df: DataFrame) -> DataFrame:
    """Food access and its distance band agree (two steps)."""
    a, d = F.col("foodsecurity_access"), F.col("foodsecurity_access_distance_min")
    df = df.withColumn("foodsecurity_access_distance_min",
                       F.when(_eq(a, "yes") & isin_safe(d, ["more_60", "3160"]), F.lit("1530")).otherwise(d))
    d = F.col("foodsecurity_access_distance_min")
    return df.withColumn("foodsecurity_access",
                         F.when(_eq(a, "no") & _eq(d, "less_15"), F.lit("yes")).otherwise(a))


BATHING = ("bathing_male", "bathing_female", "bathing_non_gendered")


def repair_handwashing(df: DataFrame, col: str = "hygiene_handwashingfacilities") -> DataFrame:
    """Handwashing agrees with the strict total of bathing facilities."""
    b = row_total(BATHING)
    h = F.col(col)
    fixed = (F.when((b == 0) & isin_safe(h, ["all", "many"]), F.lit("few"))
             .when(_eq(h, "none") & (b >= 100), F.lit("many"))
             .when(_eq(h, "none") & (b >= 50), F.lit("some"))
             .when(_eq(h, "none") & (b >= 10), F.lit("few"))
             .otherwise(h))
    return df.withColumn(col, fixed)


def derive_site_age(df: DataFrame) -> DataFrame:
    """Site age in months from the reported duration and its unit."""
    n = F.col("duration_site_established")
    n = text_to_int(n) if isinstance(df.schema["duration_site_established"].dataType, T.StringType) else n
    return df.withColumn("duration_site_established_in_months",
                         site_age_months(n, F.col("time_site_established")))


# The project's ordered repairs; each step sees the results of earlier ones.
ORDERED_REPAIRS: tuple[Step, ...] = (
    repair_item_scale,
    repair_water_sources,
    repair_treatment_proportion,
    enforce_exclusive_choice,
    null_unless_total,
    keep_if_positive,
    repair_health_answers,
    repair_food_access,
    repair_handwashing,
    derive_site_age,
)


# --- column families -------------------------------------------------------

def dummy_columns(df: DataFrame, parent: str, sep: str = P.CHOICE_SEP) -> list[str]:
    """Integer 0/1 columns named ``parent`` + ``sep`` + choice (prefix match)."""
    ints = {f.name for f in df.schema.fields
            if isinstance(f.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType))}
    return [c for c in df.columns if c.startswith(parent + sep) and c in ints]


def backfill_dummies(df: DataFrame, parents: Sequence[str] = P.MULTISELECT_PARENTS) -> DataFrame:
    """Null dummies become 0 where the multi-select was answered."""
    upd = {}
    for p in parents:
        if p not in df.columns:
            continue
        for d in dummy_columns(df, p):
            upd[d] = F.when(col_of(p).isNotNull(), F.coalesce(col_of(d), F.lit(0))).otherwise(col_of(d))
    return df.withColumns(upd) if upd else df


def sentinel_columns(df: DataFrame, exclude: Iterable[str] = P.KEY_COLUMNS) -> list[str]:
    skip = set(exclude)
    return [c for c in numeric_columns(df) if c not in skip]


def null_sentinels(df: DataFrame, value: int = P.NULLED_SENTINEL, exclude: Iterable[str] = P.KEY_COLUMNS,
                   count_col: str | None = None) -> DataFrame:
    """``value`` becomes null in numeric columns other than keys; optionally count the cells."""
    cols = sentinel_columns(df, exclude)
    upd = {c: F.when(_eq(col_of(c), value), F.lit(None).cast(df.schema[c].dataType)).otherwise(col_of(c))
           for c in cols}
    if count_col:
        hits = [F.when(_eq(col_of(c), value), 1).otherwise(0) for c in cols]
        total = hits[0]
        for h in hits[1:]:
            total = total + h
        df = df.withColumn(count_col, total.cast("int"))
    return df.withColumns(upd) if upd else df


def _sum_present(parts: Sequence[Column]) -> Column:
    """Sum of the non-null parts; null when all are null."""
    total = F.coalesce(parts[0], F.lit(0))
    for p in parts[1:]:
        total = total + F.coalesce(p, F.lit(0))
    any_present = F.greatest(*[p.isNotNull() for p in parts]) if len(parts) > 1 else parts[0].isNotNull()
    return F.when(any_present, total)


def normalize_shares_exact(df: DataFrame, cols: Sequence[str] = P.SHELTER_SHARES_EXACT,
                           total: int = 100, total_col: str = "total") -> DataFrame:
    """Whole percentages that sum exactly to ``total``.

    When the sum of non-null parts is positive and not ``total``, each part
    becomes ``round(x * total / s)`` (halves to even) and the first part with
    the largest rounded value absorbs the residue. Null parts stay null.
    Computed in stages (sum, rounded parts, residue and winner, result) so
    each stage reads the previous one's columns instead of repeating them.
    """
    cols = list(cols)
    tmp = [f"_r{i}" for i in range(len(cols))]
    df = df.withColumn("_s", _sum_present([col_of(c) for c in cols]))
    rescale = F.coalesce((F.col("_s") > 0) & (F.col("_s") != total), F.lit(False))
    df = df.withColumns({"_rescale": rescale, **{
        t: F.when(rescale, half_even(col_of(c) * F.lit(float(total)) / F.col("_s")).cast("int"))
        for t, c in zip(tmp, cols)}})
    rounded = [F.col(t) for t in tmp]
    first = F.lit(None).cast("int")
    top = F.greatest(*rounded)
    for i in reversed(range(len(cols))):
        first = F.when(F.col(tmp[i]) == top, F.lit(i)).otherwise(first)
    df = df.withColumns({"_residue": F.lit(total) - _sum_present(rounded), "_first": first})
    out = {c: F.when(F.col("_rescale"),
                     F.when(F.col("_first") == i, F.col(t) + F.col("_residue")).otherwise(F.col(t)))
           .otherwise(col_of(c)) for i, (t, c) in enumerate(zip(tmp, cols))}
    df = df.withColumns(out).drop("_s", "_rescale", "_residue", "_first", *tmp)
    return df.withColumn(total_col, _sum_present([col_of(c) for c in cols]))


def normalize_shares(df: DataFrame, cols: Sequence[str] = P.SHELTER_SHARES, stored: str = "shelter_sum",
                     total: int = 100, total_col: str = "total") -> DataFrame:
    """Shares rescaled toward ``total`` by plain rounding, where the stored total is off.

    Rows whose stored total is null, 0 or ``total`` are copied; otherwise each
    non-null part becomes ``round(x * total / s)``, so 99 or 102 can result.
    """
    parts = [col_of(c) for c in cols]
    s = _sum_present(parts)
    st = F.col(stored)
    off = F.coalesce((st != 0) & (st != total), F.lit(False)) & F.coalesce(s > 0, F.lit(False))
    df = df.withColumns({c: F.when(off, half_even(p * F.lit(float(total)) / s).cast("int")).otherwise(p)
                         for c, p in zip(cols, parts)})
    return df.withColumn(total_col, _sum_present([col_of(c) for c in cols]))


def impute_by_ratio(df: DataFrame, num: str = "cccm_populationestimates_individuals",
                    den: str = "cccm_populationestimates_families", lo: float = P.RATIO_LOW,
                    hi: float = P.RATIO_HIGH, factor: float = P.PEOPLE_PER_FAMILY,
                    out: str | None = None) -> DataFrame:
    """Implausible counts replaced by ``round(families * factor)``.

    Zero families with people is an infinite ratio and gives 0; 0/0 and
    nulls keep the reported count.
    """
    i, f = F.col(num), F.col(den)
    ratio = F.try_divide(i, f)
    imputed = half_even(f * F.lit(factor)).cast("int")
    calc = (F.when((f == 0) & (i > 0), F.lit(0))
            .when(i.isNotNull() & (f > 0) & ((ratio < lo) | (ratio > hi)), imputed)
            .otherwise(i))
    return df.withColumn(out or f"{num}_calc", calc.cast("int"))


def rescale_parts(df: DataFrame, cols: Sequence[str] = P.AGE_SEX_GROUPS,
                  total_col: str = "cccm_populationestimates_individuals", out_total: str = "total") -> DataFrame:
    """Scale group counts so they match the reported total, truncating.

    A null total, or a zero sum with a non-zero total, nulls every group; a
    sum equal to the total keeps them; null groups stay null.
    """
    t = F.col(total_col)
    parts = [col_of(c) for c in cols]
    s = _sum_present(parts)
    s0 = F.coalesce(s, F.lit(0))
    wipe = t.isNull() | ((s0 == 0) & (t != 0))
    same = s0 == t
    scaled = {c: F.when(wipe, F.lit(None).cast("int")).when(same, p)
              .otherwise(F.try_divide(p.cast("long") * t, s0).cast("int")) for c, p in zip(cols, parts)}
    df = df.withColumns(scaled)
    return df.withColumn(out_total, _sum_present([col_of(c) for c in cols]))


# --- skip logic ------------------------------------------------------------

def skip_rule_list(rules: DataFrame) -> list[dict]:
    """Included rules in rule order, controllers with ``/`` read as ``__``."""
    rows = collect_bounded(rules.where(F.col("included") == "yes"), what="skip_rules")
    out = []
    for r in sorted(rows, key=lambda r: r["rule_no"]):
        out.append({"rule_no": r["rule_no"], "controller": r["controller"].replace("/", P.CHOICE_SEP),
                    "value": r["value"], "inverse": bool(r["inverse"]),
                    "dependants": list(r["dependants"] or [])})
    return out


def apply_skip_logic(df: DataFrame, rules: DataFrame, track: str | None = "_skipped") -> DataFrame:
    """Blank answers the form should have skipped, rule by rule.

    A rule fires when its controller, as text, equals its value (inverse) or
    differs from it (not inverse); a null controller never fires. Firing
    nulls each dependant and every ``dependant__`` choice column. With
    ``track``, an array of ``(question, rule_no)`` records each cell that a
    rule turned from non-null to null.
    """
    schema = {f.name: f.dataType for f in df.schema.fields}
    if track:
        df = df.withColumn(track, F.array().cast("array<struct<question:string,rule_no:int>>"))
    for r in skip_rule_list(rules):
        ctrl = r["controller"]
        if ctrl not in schema:
            raise ValueError(f"skip rule {r['rule_no']}: unknown controller {ctrl!r}")
        text = value_text(col_of(ctrl), schema[ctrl])
        fires = (text == F.lit(r["value"])) if r["inverse"] else (text != F.lit(r["value"]))
        fires = F.coalesce(fires, F.lit(False))
        targets = []
        for d in r["dependants"]:
            targets += [c for c in df.columns if c == d or c.startswith(d + P.CHOICE_SEP)]
        targets = [t for t in dict.fromkeys(targets) if t != track]
        upd = {t: F.when(fires, F.lit(None).cast(schema[t])).otherwise(col_of(t)) for t in targets}
        if track and targets:
            marks = [F.when(fires & col_of(t).isNotNull(),
                            F.struct(F.lit(t).alias("question"), F.lit(r["rule_no"]).cast("int").alias("rule_no")))
                     for t in targets]
            upd[track] = F.concat(F.col(track), F.filter(F.array(*marks), lambda m: m.isNotNull()))
        if upd:
            df = df.withColumns(upd)
    return df

