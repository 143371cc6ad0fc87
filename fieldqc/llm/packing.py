"""Packing documents into fixed-length token sequences with little padding."""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldqc.llm.encoder import load_encoder
from fieldqc.llm.texts import map_texts, stored


def cut_documents(docs: DataFrame, vocabulary: str, capacity: int, end_id: int,
                  doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode each whole text, close it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are cut; their first piece takes
    the remainder, all others are full. Returns one row per piece: the id,
    ``piece`` (from 0), ``start`` (tokens before it), ``length`` and
    ``ids_crc32`` (checksum of its ids as little-endian 32-bit integers). Null
    and empty texts hold the end id alone.
    """
    def encode(texts: list[str]) -> dict[str, list]:
        pieces = []
        for ids in load_encoder(vocabulary)(texts):
            data = np.append(ids, end_id).astype("<u4").tobytes()
            total = len(data) // 4
            first = total % capacity or capacity
            cuts = [0, *range(first, total + 1, capacity)]
            pieces.append([{"piece": k, "start": a, "length": b - a, "ids_crc32": zlib.crc32(data[4 * a:4 * b])}
                           for k, (a, b) in enumerate(zip(cuts, cuts[1:]))])
        return {"pieces": pieces}

    return map_texts(docs, "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>",
                     encode, (doc_id,), text).select(doc_id, F.inline("pieces"))


Plan = list[tuple[tuple[int, ...], int]]


def plan_sequences(available: dict[int, int], capacity: int) -> Plan:
    """Combinations of lengths that share a sequence of ``capacity``, each with how often it is used.

    Works on counts per length, so its cost does not depend on the number of
    pieces. Exact pairs and triples leave no gap, but use up short pieces that
    may fill more elsewhere; so the plan is made with singles only, with pairs
    and with triples, and the one with the fewest sequences is taken.
    """
    plans = [_plan(available, capacity, partners) for partners in (1, 2, 3)]
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def _plan(available: dict[int, int], capacity: int, partners: int) -> Plan:
    """From the longest length down, up to ``partners`` lengths whose sum fills the rest of the sequence exactly are used
    as often as the counts allow. What remains is packed best-fit: the longest length left goes into the fullest open
    sequence that takes it.
    """
    left = {n: c for n, c in available.items() if c > 0}
    plan: Plan = []

    pairs: dict[int, list[tuple[int, int]]] = defaultdict(list)
    for a, b in combinations_with_replacement(sorted(left, reverse=True), 2):
        if a + b < capacity:
            pairs[a + b].append((a, b))

    def use(*lengths: int) -> None:
        times = min(left.get(n, 0) // lengths.count(n) for n in lengths)
        if times:
            plan.append((lengths, times))
            for n in lengths:
                left[n] -= times

    def complements(gap: int) -> Iterator[tuple[int, ...]]:
        """Singles, pairs and triples of lengths with this sum."""
        yield (gap,) if gap else ()
        if partners > 1:
            yield from pairs[gap]
        if partners > 2:
            for a in [n for n in left if n < gap and left[n]]:
                yield from ((a, b, c) for b, c in pairs[gap - a] if a >= b and left[a])

    for longest in sorted(left, reverse=True):
        for rest in complements(capacity - longest):
            if not left[longest]:
                break
            use(longest, *rest)

    # Open sequences in groups of equal ones: free tokens, lengths held, how many.
    groups: list[tuple[int, tuple[int, ...], int]] = []
    for n in sorted(left, reverse=True):
        while left[n]:
            k = bisect_left(groups, (n,))
            free, held, times = groups.pop(k) if k < len(groups) else (capacity, (), left[n])
            each = min(free // n, left[n])
            used = min(times, left[n] // each)
            insort(groups, (free - each * n, held + (n,) * each, used))
            if held and times > used:
                insort(groups, (free, held, times - used))
            left[n] -= used * each
    return plan + [(held, times) for _, held, times in groups]


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Only the number of pieces per length, at most ``capacity`` rows, reaches
    the driver. The plan made from it says where in which sequences each length
    stands; pieces of one length are interchangeable, so each takes the place
    that its rank within its length points to. Ranks are taken within the
    table's partitions and shifted by the counts of the partitions before, so a
    very frequent length is spread over all of them.

    Other columns pass through; ``sequence_id`` and ``offset`` replace columns
    of the same name. Repeated rows are packed as often as they occur. An empty
    table stays empty.
    """
    spark = pieces.sparkSession
    names = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    parted = stored(pieces.select(F.struct(*[pieces[c] for c in names]).alias("row"), pieces["length"].cast("long").alias("length"),
                                  F.spark_partition_id().alias("part")))
    counts = parted.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    per_length = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    places, sequence, taken = [], 0, dict.fromkeys(per_length, 0)
    for lengths, times in plan_sequences(per_length, capacity):
        offset = 0
        for n in lengths:
            places.append((n, taken[n], taken[n] + times, sequence, offset))
            taken[n] += times
            offset += n
        sequence += times
    # One row per length: at most `capacity` rows, with few places each.
    by_length = spark.createDataFrame(places, "length long, low long, high long, first long, offset long").groupBy("length").agg(
        F.collect_list(F.struct("low", "high", "first", "offset")).alias("places"))

    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    earlier = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"))
    within = Window.partitionBy("part", "length").orderBy("row")
    ranked = (parted.withColumn("nth", F.row_number().over(within) - 1).join(earlier, ["part", "length"])
              .withColumn("rank", F.col("nth") + F.col("earlier")).join(F.broadcast(by_length), "length"))
    place = F.filter("places", lambda p: (p["low"] <= F.col("rank")) & (F.col("rank") < p["high"]))[0]
    return ranked.withColumn("place", place).select(
        "row.*", (F.col("place.first") + F.col("rank") - F.col("place.low")).alias("sequence_id"), F.col("place.offset").alias("offset"))
