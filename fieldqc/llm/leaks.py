"""Benchmark passages in training documents, found with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.screen import bit_table, may_hold
from fieldqc.sources.tables import broadcast_bounded

# Runs of letters, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text as they stand; case is folded when windows are compared."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0))


def _starts(words: Column, length: int | Column) -> Column:
    """Every position at which a window of this length fits."""
    last = F.size(words) - length
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>"))


def _word_hash(word: Column) -> Column:
    """Equal for words that differ in case only; `lower` also folds other scripts, which the exact comparison undoes."""
    return F.xxhash64(F.lower(word))


def _screen_hash(codes: Column, start: Column | int, n: Column | int) -> Column:
    """Hash of four words spread over a window, from its words' hashes."""
    n = F.lit(n)
    return F.xxhash64(*[codes[(start + step).cast("int")] for step in (F.lit(0), F.floor(n / 3), F.floor(n * 2 / 3), n - 1)])


def benchmark_windows(benchmark: DataFrame, length: int, item_id: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct ``window, item, n, screen``: every window of ``length`` words, or all words of a shorter item."""
    words, start, n = F.col("words"), F.col("start"), F.col("n")
    items = benchmark.select(benchmark[item_id].alias("item"), words_of(benchmark[text]).alias("words")).where(F.size("words") > 0)
    windows = items.withColumn("n", F.least(F.size("words"), F.lit(length))).withColumn("start", F.explode(_starts(words, n)))
    window = F.slice(words, start + 1, n)
    return windows.select(
        F.translate(F.array_join(window, " "), UPPER, LOWER).alias("window"), "item", "n",
        _screen_hash(F.transform(window, _word_hash), F.lit(0), n).alias("screen")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, length: int = 10, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find benchmark windows in every whole text.

    Returns per document row its id, ``n_words``, ``hits`` (sorted, distinct word ranges
    ``start`` to ``end``, end exclusive, each one window) and ``items`` (ids of
    the benchmark items with a window in the document, as sorted strings).

    Every window of a text is hashed in place, by four of its words, and looked up in a fixed-size bit
    table; the few that pass are compared as text with the benchmark's windows,
    which are broadcast after a check of their size. No row is made for a
    window that does not pass.

    Null and empty texts have no words and no hits, as has every text when the
    benchmark is empty. Rows that share an id, null ones too, are searched one by one. Other columns are
    not read.
    """
    windows = benchmark_windows(benchmark, length)
    lengths = sorted(r["n"] for r in windows.select("n").distinct().collect())  # at most `length` rows
    words, codes = F.col("words"), F.col("codes")

    def found(n: int) -> Column:
        """Windows of ``n`` words whose hash is in the bit table. Words are reached by index: slices would copy the text each time."""
        return F.transform(F.filter(_starts(words, n), lambda start: may_hold(F.col("screen"), F.col(f"hashes_{n}")[start])), lambda start: F.struct(
            start.alias("start"), (start + n).alias("end"),
            F.translate(F.concat_ws(" ", *[words[start + k] for k in range(n)]), UPPER, LOWER).alias("window")))

    def hashes(n: int) -> Column:
        return F.transform(_starts(words, n), lambda start: _screen_hash(codes, start, n)).alias(f"hashes_{n}")

    coded = docs.select(F.monotonically_increasing_id().alias("row"), docs[doc_id].alias("id"), words_of(docs[text]).alias("words")).withColumn("codes", F.transform("words", _word_hash))
    scanned = coded.select("row", "id", "words", bit_table(windows, "screen").alias("screen"), *map(hashes, lengths))
    none = F.array().cast("array<struct<start:int,end:int,window:string>>")
    return (
        scanned.select("row", "id", F.size("words").alias("n_words"), F.explode_outer(F.concat(none, *map(found, lengths))).alias("w"))
        .select("row", "id", "n_words", "w.*")
        .join(broadcast_bounded(windows.select("window", "item"), 5_000_000, 256 << 20), "window", "left")
        .groupBy("row", "id").agg(
            F.max("n_words").cast("long").alias("n_words"),
            F.sort_array(F.collect_set(F.when(F.col("item").isNotNull(), F.struct("start", "end")))).alias("hits"),
            F.sort_array(F.collect_set(F.col("item").cast("string"))).alias("items"))
        .drop("row").withColumnRenamed("id", doc_id))


def covered_words(hits: Column) -> Column:
    """How many words the sorted ranges cover together."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("reach"))
    return F.aggregate(hits, start, lambda a, h: F.struct(
        (a["n"] + F.greatest(F.lit(0), h["end"] - F.greatest(a["reach"], h["start"]))).alias("n"),
        F.greatest(a["reach"], h["end"]).alias("reach")))["n"].cast("long")
