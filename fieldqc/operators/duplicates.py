"""Near-identical interviews at one site.

For each interview the job needs the least number of differing answers to
any other interview at the same site. Sites are split into blocks of about
``block_rows`` interviews by a hash of the record id; every pair of
blocks of a site (a block with itself included) becomes one unit of work,
so no task ever holds more than two blocks, however large a site is. A unit
compares its rows by matrix products and emits only each row's smallest
difference; a grouped ``min`` then combines the units. No pair of interviews
is ever written out as a row. The number of comparisons is still quadratic in
a site's interviews, as any two of them may be nearest.

Answers are compared through 64-bit hashes of their text. Null and the
``unknown`` answer, which never counts as a difference, have fixed codes.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc.functions import col_of, site_code

# The per-unit functions run in Python workers; ship them by value so the
# workers need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NULL_CODE = -7_046_029_254_386_353_131
UNKNOWN_CODE = 5_871_781_006_564_002_453
# Rows whose differences to a block are held at one time.
ROWS_AT_ONCE = 512
# Questions with more answers than this in a block are compared one by one instead of by a column per answer.
MOST_ANSWERS = 32


def _encode(df: DataFrame, columns: Sequence[str], unknown: str) -> DataFrame:
    return df.withColumn("_codes", F.array(*[
        F.when(col_of(c).isNull(), F.lit(NULL_CODE)).when(col_of(c).cast("string") == F.lit(unknown), F.lit(UNKNOWN_CODE))
        .otherwise(F.xxhash64(col_of(c).cast("string"))) for c in columns]))


def _least_differences(a: np.ndarray, b: np.ndarray, same: bool) -> tuple[np.ndarray, np.ndarray]:
    """Fewest differing answers of every row of ``a`` to any of ``b``, and of every row of ``b`` to any of ``a``.

    Answers that differ are those known on both sides, less the equal ones. One
    matrix product counts both, over a column per question and one per answer.
    """
    known_a, known_b = a != UNKNOWN_CODE, b != UNKNOWN_CODE
    left, right, varied = [known_a], [known_b.astype(np.float32)], []
    for c in range(a.shape[1]):
        answers = np.unique(a[:, c])
        if len(answers) > MOST_ANSWERS:
            varied.append(c)
        else:
            answers = answers[answers != UNKNOWN_CODE]
            left.append(a[:, [c]] == answers)
            right.append(-(b[:, [c]] == answers).astype(np.float32))
    left, right = np.concatenate(left, axis=1, dtype=np.float32), np.ascontiguousarray(np.concatenate(right, axis=1).T)
    least_a, least_b = np.empty(len(a), np.float32), np.full(len(b), np.inf, np.float32)
    for start in range(0, len(a), ROWS_AT_ONCE):
        rows = slice(start, start + ROWS_AT_ONCE)
        found = left[rows] @ right
        for c in varied:
            found -= (a[rows, c, None] == b[:, c]) & known_a[rows, c, None]
        if same:
            own = np.arange(len(found))
            found[own, start + own] = np.inf
        least_a[rows] = found.min(axis=1)
        np.minimum(least_b, found.min(axis=0), out=least_b)
    return least_a, least_b


def _unit_minima(codes: np.ndarray, side: np.ndarray, same: bool) -> np.ndarray:
    """Smallest difference per row within one unit (a block pair of one site); infinite without another row."""
    if len(codes) <= 32 and same:
        known = codes != UNKNOWN_CODE
        found = ((codes[:, None] != codes) & known[:, None] & known).sum(axis=2).astype(np.float32)
        np.fill_diagonal(found, np.inf)
        return found.min(axis=1)
    if same:
        return _least_differences(codes, codes, True)[0]
    least, first = np.full(len(codes), np.inf, np.float32), side == 0
    if first.any() and not first.all():
        least[first], least[~first] = _least_differences(codes[first], codes[~first], False)
    return least


def _scan_units(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows arrive sorted by unit; the last unit of a batch waits for the next one."""
    def minima(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks()
        ids, side, codes = (rows[c].combine_chunks() for c in ("_id", "_side", "_codes"))
        side, codes = side.to_numpy(), codes.flatten().to_numpy().reshape(len(rows), -1)
        bounds = [0, *_unit_starts(rows), len(rows)]
        same = (rows["_bi"].to_numpy() == rows["_bj"].to_numpy())
        least = np.concatenate([_unit_minima(codes[i:j], side[i:j], same[i]) for i, j in zip(bounds, bounds[1:])])
        there = np.isfinite(least)
        return pa.RecordBatch.from_arrays([ids.filter(pa.array(there)), pa.array(least[there].astype(np.int64))], names=["_id", "nearest"])

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        # A unit may go on from the last row waiting.
        joint = pa.Table.from_batches([waiting[-1].slice(waiting[-1].num_rows - 1), batch]) if waiting else pa.Table.from_batches([batch])
        starts = _unit_starts(joint)
        if len(starts):
            cut = starts[-1] - bool(waiting)
            yield minima(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = [batch.slice(cut)]
        else:
            waiting.append(batch)
    if waiting:
        yield minima(pa.Table.from_batches(waiting))


def _unit_starts(rows: pa.Table) -> np.ndarray:
    """Places, but for the first row, where another unit begins."""
    new = np.zeros(max(len(rows) - 1, 0), bool)
    for name in ("site", "_bi", "_bj"):
        values = rows[name].to_numpy()
        new |= values[1:] != values[:-1]
    return np.flatnonzero(new) + 1


def nearest_neighbours(df: DataFrame, columns: Sequence[str], key: str = "record_id",
                       code_col: str = "idp_code", unknown: str = "dnk", block_rows: int = 16384) -> DataFrame:
    """``key, site, nearest``: least differing answers to another row of the site.

    Rows are distinct keys with a non-null site; ``nearest`` is null for a
    site with one row. Columns where either answer is ``unknown`` are skipped;
    null equals null.
    """
    rows = (df.withColumn("site", site_code(F.col(code_col))).where(F.col("site").isNotNull())
            .dropDuplicates([key]))
    rows = _encode(rows.select(key, "site", *[col_of(c) for c in columns]), columns, unknown)
    rows = rows.select(key, "site", "_codes")
    sizes = rows.groupBy("site").agg(F.count(F.lit(1)).alias("_n"))
    rows = rows.join(sizes, "site").withColumn(
        "_m", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_rows))).cast("long"))
    rows = rows.withColumn("_b", F.pmod(F.xxhash64(F.col(key)), F.col("_m")))
    units = (rows.withColumn("_k", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_m") - 1)))
             .withColumns({"_bi": F.least("_b", "_k"), "_bj": F.greatest("_b", "_k"),
                           "_side": F.when(F.col("_b") <= F.col("_k"), 0).otherwise(1)})
             .select(F.col(key).alias("_id"), "site", "_bi", "_bj", "_side", "_codes"))
    units = units.repartition("site", "_bi", "_bj").sortWithinPartitions("site", "_bi", "_bj")
    minima = units.mapInArrow(_scan_units, "_id long, nearest long")
    best = minima.groupBy(F.col("_id").alias(key)).agg(F.min("nearest").alias("nearest"))
    out = rows.select(key, "site").join(best, key, "left")
    return out.select(key, "site", F.col("nearest").cast("int").alias("nearest"))


def check_soft_duplicates(df: DataFrame, columns: Sequence[str], threshold: int = 7, **kw) -> DataFrame:
    """Add ``flagged``: the nearest other interview differs in at most ``threshold`` answers."""
    out = nearest_neighbours(df, columns, **kw)
    return out.withColumn("flagged", F.col("nearest") <= threshold)
