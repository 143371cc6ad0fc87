"""Outlier detection over many numeric columns at once.

Copies of an interview are removed first. All statistics of all columns then
come from one aggregate over the wide rows, and every row is compared with its
group's statistics in place: only outliers become rows of their own, and no
value is shuffled.

Quartiles are exact, with linear interpolation between order statistics. A
quantile sketch brackets each one, and only values inside the bracket, a few
thousandths of all, are counted and sorted.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fieldqc.functions import col_of
from fieldqc.operators.prepare import one_row_per_key
from fieldqc.session import ensure_checkpoint_dir
from fieldqc.sources.tables import broadcast_bounded

HIGH, LOW = "High outlier", "Low outlier"
ALL = "_all"

# Accuracy of the quantile sketch, and how many values a group must have before its quartiles are bracketed.
SKETCH_ACCURACY = 10_000
SORTED_VALUES = 10 * SKETCH_ACCURACY


def _per_group(df: DataFrame) -> DataFrame:
    """Statistics with one row per group, computed once and broadcast after a check of their size."""
    ensure_checkpoint_dir(df.sparkSession)
    return broadcast_bounded(df.checkpoint())


def _one_each(df: DataFrame, columns: Iterable[str], key: str, by: Sequence[str], carry: Sequence[str] = ()) -> tuple[DataFrame, list[str]]:
    """One row per key with the needed columns only, stored as several aggregates read it; and the grouping columns, never none."""
    rows = one_row_per_key(df.select(key, *by, *carry, *[col_of(c) for c in columns]), key)
    ensure_checkpoint_dir(df.sparkSession)
    return (rows if by else rows.withColumn(ALL, F.lit(0))).checkpoint(), list(by) or [ALL]


def exact_quantiles(rows: DataFrame, values: Sequence[Column], groups: Sequence[str], probs: Sequence[float] = (0.25, 0.75)) -> DataFrame:
    """``groups..., quantiles``: for every value column an array with its quantiles; null where a group has no value."""
    margin = 2 / SKETCH_ACCURACY
    ends = F.array(*[F.lit(min(max(p + d, 0.0), 1.0)) for p in probs for d in (-margin, margin)])

    def bracket(v: Column) -> Column:
        # Smaller groups are sorted whole.
        return F.struct(F.count(v).alias("n"), F.when(F.count(v) > SORTED_VALUES, F.percentile_approx(v, ends, SKETCH_ACCURACY)).alias("ends"))

    brackets = _per_group(rows.groupBy(*groups).agg(F.array(*map(bracket, values)).alias("brackets")))
    placed = rows.join(brackets, list(groups))

    def end(column: int, prob: int, upper: int) -> Column:
        return F.get(F.col("brackets")[column]["ends"], F.lit(2 * prob + upper))

    places = [(c, p) for c in range(len(values)) for p in range(len(probs))]
    below = placed.groupBy(*groups).agg(F.first("brackets").alias("brackets"), F.array(
        *[F.count_if(values[c] < end(c, p, 0)) for c, p in places]).alias("below"))
    inside = F.filter(F.array(*[F.struct(F.lit(n).alias("place"), F.when(
        F.coalesce(values[c].between(end(c, p, 0), end(c, p, 1)), F.lit(True)), values[c]).alias("x")) for n, (c, p) in enumerate(places)]),
        lambda e: e["x"].isNotNull())
    counts = placed.select(*groups, F.inline(inside)).groupBy(*groups, "place", "x").count()
    so_far = Window.partitionBy(*groups, "place").orderBy("x")
    ranked = counts.withColumn("reach", F.sum("count").over(so_far)).join(_per_group(below), list(groups)).withColumn(
        "reach", F.col("reach") + F.get("below", F.col("place")))
    prob = F.array(*[F.lit(float(p)) for p in probs])[F.col("place") % len(probs)]
    position = prob * (F.get("brackets", F.floor(F.col("place") / len(probs)).cast("int"))["n"] - 1)
    found = ranked.withColumn("position", position).groupBy(*groups, "place").agg(
        F.min(F.when(F.col("reach") > F.floor("position"), F.col("x"))).alias("lo"),
        F.min(F.when(F.col("reach") > F.ceil("position"), F.col("x"))).alias("hi"), F.first(F.col("position") - F.floor("position")).alias("part"))
    by_place = found.groupBy(*groups).agg(F.map_from_entries(F.collect_list(F.struct(
        "place", F.col("lo") + (F.col("hi") - F.col("lo")) * F.col("part")))).alias("q"))
    return by_place.select(*groups, F.array(*[F.array(*[F.try_element_at("q", F.lit(c * len(probs) + p)) for p in range(len(probs))])
                                              for c in range(len(values))]).alias("quantiles"))


def _fences(rows: DataFrame, values: Sequence[Column], groups: Sequence[str], base: str, k: float) -> DataFrame:
    """``groups..., fences``: lowest and highest usual value of every value column."""
    if base == "sd":
        return rows.groupBy(*groups).agg(F.array(*[F.struct(
            (F.avg(v) - k * F.stddev_samp(v)).alias("lo"), (F.avg(v) + k * F.stddev_samp(v)).alias("hi")) for v in values]).alias("fences"))
    if base != "iqr":
        raise ValueError(f"unknown outlier method {base!r}")
    return exact_quantiles(rows, values, groups).select(*groups, F.transform("quantiles", lambda q: F.struct(
        (q[0] - k * (q[1] - q[0])).alias("lo"), (q[1] + k * (q[1] - q[0])).alias("hi"))).alias("fences"))


def _answers(columns: Iterable[str]) -> Column:
    return F.array(*[F.struct(F.lit(c).alias("question"), col_of(c).alias("value")) for c in columns])


def _findings(columns: Iterable[str], statistics: str, issue) -> Column:
    """Rows ``question, value, issue`` for the answers that ``issue(value, statistics)`` names."""
    judged = F.zip_with(_answers(columns), F.col(statistics), lambda a, s: F.struct(
        a["question"].alias("question"), a["value"].alias("value"), issue(a["value"], s).alias("issue")))
    return F.inline(F.filter(judged, lambda x: x["issue"].isNotNull()))


def detect_outliers(df: DataFrame, columns: Iterable[str], method: str, k: float | None = None,
                    key: str = "record_id", by: Iterable[str] = ()) -> DataFrame:
    """Outliers by ``sd``, ``sd_log``, ``iqr`` or ``iqr_log``.

    Returns ``key, by..., question, value, issue``. Log methods use the
    natural logarithm of values above 0 only; zeros and negatives never flag.
    """
    columns, by = list(columns), list(by)
    log = method.endswith("_log")
    base = method.removesuffix("_log")

    def scaled(v: Column) -> Column:
        return F.when(v > 0, F.ln(v.cast("double"))) if log else v.cast("double")

    rows, groups = _one_each(df, columns, key, by)
    width = (3.0 if base == "sd" else 1.5) if k is None else k
    fences = _per_group(_fences(rows, [scaled(col_of(c)) for c in columns], groups, base, width))

    def issue(value: Column, fence: Column) -> Column:
        return F.when(scaled(value) > fence["hi"], HIGH).when(scaled(value) < fence["lo"], LOW)

    return rows.join(fences, groups).select(key, *by, _findings(columns, "fences", issue))


NORMAL_ISSUE = "outlier (normal distribution)"
LOG_ISSUE = "outlier (log distribution)"


def check_outliers(df: DataFrame, columns: Iterable[str], by: Iterable[str] = (), k: float = 3.0,
                   key: str = "record_id", carry: Iterable[str] = ()) -> DataFrame:
    """Form-wide scan of whole-number columns on normal and log scales together; the normal label wins.

    Columns with fewer than three distinct values in a group are skipped there.
    A value outside mean -/+ k sd is a normal-scale outlier; otherwise a
    positive value whose logarithm is outside the same fences computed over the
    logarithms of positive values is a log-scale one.
    """
    columns, by, carry = list(columns), list(by), list(carry)
    rows, groups = _one_each(df, columns, key, by, carry)

    def varied(v: Column) -> Column:
        """Whether some value lies between the least and the greatest: the sum of (x - least) * (greatest - x) is then above 0."""
        whole = v.cast("decimal(18,0)")
        least, most = F.min(v).cast("decimal(18,0)"), F.max(v).cast("decimal(18,0)")
        return (least + most) * F.sum(v).cast("decimal(19,0)") - F.count(v) * (least * most) > F.sum(whole * whole)

    def moments(name: str) -> Column:
        v = col_of(name)
        x, lx = v.cast("double"), F.when(v > 0, F.ln(v.cast("double")))
        return F.when(varied(v), F.struct(F.avg(x).alias("m"), F.stddev_samp(x).alias("s"), F.avg(lx).alias("lm"), F.stddev_samp(lx).alias("ls")))

    stats = _per_group(rows.groupBy(*groups).agg(F.array(*map(moments, columns)).alias("moments")))

    def issue(value: Column, s: Column) -> Column:
        x, lx = value.cast("double"), F.when(value > 0, F.ln(value.cast("double")))
        return (F.when((x > s["m"] + k * s["s"]) | (x < s["m"] - k * s["s"]), NORMAL_ISSUE)
                .when((lx > s["lm"] + k * s["ls"]) | (lx < s["lm"] - k * s["ls"]), LOG_ISSUE))

    return rows.join(stats, groups).select(key, *by, *carry, _findings(columns, "moments", issue))
