"""Long passages that stand in more than one place, found by sorting suffixes a bucket at a time.

Sorting the suffix at every byte of a corpus would move many times its size.
Only strings of LENGTH bytes matter here, so suffixes are sampled by a cover: in
every LENGTH-byte string, the position of its least SAMPLE-byte hash. The string
alone decides that position, so equal strings are sampled at equal offsets
wherever they stand. (A difference cover of fixed positions also meets for any
two suffixes, but only at an offset that depends on both, which forces every
suffix into the sort.)

Consecutive strings with one sample position form a run. Runs fall into buckets
by the sampled bytes. A bucket with one run holds no repeat; where all runs of a
bucket are the same bytes, all repeat; both are told by the runs' ranks alone.
What remains are the edges of repeated passages. Their buckets are sorted string
by string, one after the other, in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.rolling import Stretches
from fieldqc.llm.texts import SLICE_BYTES, let_workers_import, map_texts, stored

LENGTH = 200
SAMPLE = 32
REACH = LENGTH - SAMPLE + 1

# Low bits of a sample's rank hold its position, so that the first of equal samples is least.
PLACE = np.uint64((1 << 24) - 1)
# Longer texts are sampled in overlapping stretches of this size.
STRETCH = 1 << 22

# Buckets with more distinct runs than this are sorted by all tasks together instead of one.
BUCKET_RUNS = 50_000


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, from running minima in blocks of that width."""
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(np.uint64).max, np.uint64)
    blocks[:len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(values) - width + 1
    return np.minimum(behind[:n], ahead[width - 1:width - 1 + n])


def runs_of(data: np.ndarray, owner: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of LENGTH-byte strings within one owner that share a sample: ``start, count, sample, run`` (the last two as hashes)."""
    if len(data) < LENGTH:
        return {k: np.zeros(0, np.int64) for k in ("start", "count", "sample", "run")}
    hashes = Stretches(data)
    at = np.arange(len(data) - SAMPLE + 1)
    samples = hashes.hash(at, at + SAMPLE)
    place = (_least(samples & ~PLACE | at.astype(np.uint64), REACH) & PLACE).astype(np.int64)
    inside = owner[:len(place)] == owner[LENGTH - 1:]
    edge = np.ones(len(place) + 1, bool)
    edge[1:-1] = (place[1:] != place[:-1]) | (inside[1:] != inside[:-1]) | (owner[1:len(place)] != owner[:len(place) - 1])
    edges = np.flatnonzero(edge)
    start, end = edges[:-1][inside[edges[:-1]]], edges[1:][inside[edges[:-1]]]
    return {"start": start, "count": end - start, "sample": samples[place[start]].view(np.int64),
            "run": hashes.hash(start, end - 1 + LENGTH).view(np.int64)}


def _sample_texts(texts: list[str]) -> dict[str, list]:
    """Runs of every text, long ones stretch by stretch."""
    found: list[list[dict]] = [[] for _ in texts]
    held: list[tuple[int, int, bytes]] = []

    def flush() -> None:
        data = np.frombuffer(b"".join(part for _, _, part in held), np.uint8)
        sizes = [len(part) for _, _, part in held]
        offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        runs = runs_of(data, np.repeat(np.arange(len(held)), sizes))
        cuts = np.searchsorted(runs["start"], offsets)
        for k, (text, begin, _) in enumerate(held):
            part = {name: values[cuts[k]:cuts[k + 1]] for name, values in runs.items()}
            found[text].append(part | {"start": part["start"] - offsets[k] + begin})
        held.clear()

    for k, text in enumerate(texts):
        raw = text.encode()
        for begin in range(0, max(1, len(raw) - LENGTH + 1), STRETCH - LENGTH + 1):
            part = raw[begin:begin + STRETCH]
            if held and sum(len(x) for _, _, x in held) + len(part) > STRETCH:
                flush()
            held.append((k, begin, part))
    if held:
        flush()
    return {name: [np.concatenate([x[name] for x in parts]) for parts in found] for name in ("start", "count", "sample", "run")}


SPANS = "id string, start long, count long"


def _cut_runs(texts: list[str], wanted: pa.Array) -> dict[str, list]:
    """The bytes of the wanted runs of each text."""
    out = []
    for text, runs in zip(texts, wanted.to_pylist()):
        raw = text.encode()
        out.append([{**run, "bytes": raw[run["start"]:run["start"] + run["count"] - 1 + LENGTH]} for run in runs])
    return {"runs": out}


def _string_hashes(runs: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every LENGTH-byte string of every run, and where each run's strings begin."""
    data = np.frombuffer(b"".join(runs), np.uint8)
    sizes = np.array([len(r) for r in runs])
    counts = sizes - LENGTH + 1
    first = np.concatenate([[0], np.cumsum(counts)])
    at = np.arange(first[-1]) + np.repeat(np.cumsum(sizes) - sizes - first[:-1], counts)
    return Stretches(data).hash(at, at + LENGTH), first


def _sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated strings of runs that stand alone. Rows come bucket by bucket; whole buckets are sorted together up to a slice's size."""
    schema = pa.schema([("id", pa.string()), ("start", pa.int64()), ("count", pa.int64())])

    def sort(rows: list[dict]) -> pa.RecordBatch:
        hashes, first = _string_hashes([r["bytes"] for r in rows])
        order = np.argsort(hashes, kind="stable")
        same = hashes[order][1:] == hashes[order][:-1]
        repeated = np.zeros(len(hashes) + 1, np.int8)
        repeated[order[1:][same]] = repeated[order[:-1][same]] = 1
        spans = []
        for row, a, b in zip(rows, first, first[1:]):
            if row["alone"] and repeated[a:b].any():
                change = np.flatnonzero(np.diff(np.concatenate([[0], repeated[a:b], [0]])))
                spans += [(row["id"], row["start"] + int(x), int(y - x)) for x, y in zip(change[::2], change[1::2])]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*spans) if spans else ([], [], []), schema)], schema=schema)

    held, size = [], 0
    for batch in batches:
        for row in batch.to_pylist():
            if size > SLICE_BYTES and row["sample"] != held[-1]["sample"]:
                yield sort(held)
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield sort(held)


def _sort_together(edges: DataFrame) -> DataFrame:
    """The same for buckets too large for one task: every string is a row, and equal ones merge before the shuffle."""
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, first = _string_hashes(batch.column(3).to_pylist()) if len(batch) else (np.zeros(0, np.uint64), np.zeros(1, np.int64))
            lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(values.view(np.int64)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], lists], names=["id", "start", "alone", "strings"])

    strings = (edges.select("id", "start", "alone", "bytes")
               .mapInArrow(hashes, "id string, start long, alone boolean, strings array<long>")
               .select("id", "start", "alone", F.posexplode("strings").alias("nth", "string")))
    repeated = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return strings.where("alone").join(repeated, "string").select("id", (F.col("start") + F.col("nth")).alias("start"), F.lit(1).cast("long").alias("count"))


def _remove_spans(texts: list[str], spans: pa.Array) -> dict[str, list]:
    """Sizes, removed bytes, maximal removed stretches and the remaining bytes' digest of each text."""
    out: dict[str, list] = {k: [] for k in ("n_bytes", "removed", "kept_sha256")}
    for text, found in zip(texts, spans.to_pylist()):
        raw = text.encode()
        removed: list[dict] = []
        for start, end in sorted((s["start"], s["start"] + s["count"] - 1 + LENGTH) for s in found or ()):
            if removed and start <= removed[-1]["end"]:
                removed[-1]["end"] = max(end, removed[-1]["end"])
            else:
                removed.append({"start": start, "end": end})
        edges = [0, *(x for r in removed for x in (r["start"], r["end"])), len(raw)]
        digest = hashlib.sha256()
        for a, b in zip(edges[::2], edges[1::2]):
            digest.update(raw[a:b])
        for name, value in zip(out, (len(raw), removed, digest.hexdigest())):
            out[name].append(value)
    return out


def find_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find every byte covered by a LENGTH-byte string that also starts anywhere else, in the same text or another.

    Texts count as UTF-8; strings never cross documents and are judged on the
    texts as given. Returns the id, ``n_bytes``, ``removed`` (maximal ``start,
    end`` stretches of such bytes) and ``kept_sha256``, the digest of the
    remaining bytes. Removal may cut a character, which is why bytes, not texts,
    are described.

    Null texts count as empty and have no repeats, like all shorter than LENGTH.
    Repeated rows repeat each other's texts; rows with equal ids and texts get
    equal results. Columns other than the id and text are not read. Strings are
    compared by 64-bit hashes.
    """
    let_workers_import(docs.sparkSession)
    whole = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(docs[doc_id].alias("doc"), whole.alias("text"),
                        F.concat_ws(":", docs[doc_id].cast("string"), F.xxhash64(whole)).alias("id"))
    sampled = map_texts(keyed, "start array<long>, count array<long>, sample array<long>, run array<long>", _sample_texts, ("id",))
    runs = sampled.select("id", F.explode(F.arrays_zip("start", "count", "sample", "run")).alias("r")).select("id", "r.*")

    buckets = (runs.groupBy("sample").agg(F.count(F.lit(1)).alias("n"), F.min("run").alias("low"), F.max("run").alias("high"))
               .where("n > 1").select("sample", (F.col("low") != F.col("high")).alias("mixed")))
    met = stored(runs.join(buckets, "sample"))
    mixed = met.where("mixed")
    ranks = stored(mixed.groupBy("sample", "run").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start", "count")).alias("first")))
    same = met.where("not mixed").select("id", "start", "count").union(
        mixed.join(ranks.where("n > 1").select("sample", "run"), ["sample", "run"]).select("id", "start", "count"))

    wanted = ranks.select("first.id", F.struct("first.start", "first.count", "sample", (F.col("n") == 1).alias("alone")).alias("w")).groupBy("id").agg(
        F.collect_list("w").alias("wanted"))
    fields = "runs array<struct<start: long, count: long, sample: long, alone: boolean, bytes: binary>>"
    edges = stored(map_texts(keyed.dropDuplicates(["id"]).join(wanted, "id"), fields, _cut_runs, ("id",), "text", "wanted")
                   .select("id", F.explode("runs").alias("r")).select("id", "r.start", "r.alone", "r.sample", "r.bytes"))
    sizes = edges.groupBy("sample").agg(F.count(F.lit(1)).alias("n"))
    large = sizes.where(F.col("n") > BUCKET_RUNS).select("sample")
    sorted_here = (edges.join(large, "sample", "left_anti").repartition("sample").sortWithinPartitions("sample")
                   .mapInArrow(_sort_buckets, SPANS))
    spans = same.union(sorted_here).union(_sort_together(edges.join(large, "sample")))

    removed = spans.groupBy("id").agg(F.collect_list(F.struct("start", "count")).alias("spans"))
    return map_texts(keyed.join(removed, "id", "left"), "n_bytes long, removed array<struct<start: long, end: long>>, kept_sha256 string",
                     _remove_spans, ("doc",), "text", "spans").withColumnRenamed("doc", doc_id)
