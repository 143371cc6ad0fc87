"""Documents that share most of their word n-grams, by a blocked sparse product of documents and n-grams.

The matrix has a row per distinct set of n-grams and a column per n-gram. Two
sizes bound what must be multiplied. A set of n that reaches similarity s with
another shares at least s n of its n-grams, so at most (1 - s) n may be its own
alone: most documents leave after a count. And two such sets share one of their
n - ceil(s n) + 1 rarest n-grams, which says which of the others can meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.components import connected_components
from fieldqc.llm.rolling import Stretches, mix
from fieldqc.llm.screen import bit_table, may_hold
from fieldqc.llm.texts import let_workers_import, map_texts, stored

WORDS = 5
PERCENT = 80

# Part of the n-grams, by hash, that the first count looks at. The bound holds for any part, as a document's
# own n-grams in it are some of all its own; more than 1 - s is needed to exclude a document.
FIRST_PART = 0.4
# Rows of one block of the product, n-grams that they hold together, and columns multiplied at a time.
BLOCK_ROWS, BLOCK_GRAMS, BLOCK_COLUMNS = 256, 2_000_000, 1 << 14
# Words of more bytes are hashed one by one: running sums confuse long regular patterns.
LONG_WORD = 100

# A-Z in lower case; other bytes stay.
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])


def ngram_sets(texts: list[str]) -> list[np.ndarray]:
    """Per text, the sorted hashes of its distinct WORDS-word n-grams; a shorter text is one n-gram, one without words none."""
    data = _LOWER[np.frombuffer(("\n".join(texts) + "\n").encode(), np.uint8)]
    inside = np.diff(np.concatenate([[0], ~_SPACE[data], [0]]).astype(np.int8))
    starts, ends = np.flatnonzero(inside == 1), np.flatnonzero(inside == -1)
    codes = Stretches(data).hash(starts, ends)
    for word in np.flatnonzero(ends - starts > LONG_WORD):
        codes[word] = xxhash.xxh64_intdigest(data[starts[word]:ends[word]])
    grams = np.zeros(max(0, len(codes) - WORDS + 1), np.uint64)
    for k in range(WORDS):
        grams = mix(grams + codes[k:k + len(grams)])
    bounds = np.searchsorted(starts, np.concatenate([[0], np.cumsum([len(t.encode()) + 1 for t in texts])]))

    def one(first: int, last: int) -> np.ndarray:
        if last - first >= WORDS:
            return np.unique(grams[first:last - WORDS + 1])
        whole = np.array([last - first], np.uint64)
        for k in range(first, last):
            whole = mix(whole + codes[k:k + 1])
        return whole[:last - first]

    return [one(a, b) for a, b in zip(bounds, bounds[1:])]


def _set_id(grams: np.ndarray) -> int | None:
    return xxhash.xxh64_intdigest(grams.tobytes()) - (1 << 63) if len(grams) else None


def _overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each left set shares with each right set: a sparse product, a block of columns at a time."""
    shared = np.zeros((len(left), len(right)))
    columns = np.intersect1d(np.concatenate(left), np.concatenate(right))

    def entries(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        rows, values = np.repeat(np.arange(len(sets)), [len(s) for s in sets]), np.concatenate(sets)
        at = np.searchsorted(columns, values)
        found = columns[np.minimum(at, len(columns) - 1)] == values
        order = np.argsort(at[found], kind="stable")
        return rows[found][order], at[found][order]

    if len(columns):
        sides = entries(left), entries(right)
        for first in range(0, len(columns), BLOCK_COLUMNS):
            dense = []
            for (rows, at), sets in zip(sides, (left, right)):
                block = slice(*np.searchsorted(at, (first, first + BLOCK_COLUMNS)))
                dense.append(np.zeros((len(sets), BLOCK_COLUMNS), np.float32))
                dense[-1][rows[block], at[block] - first] = 1
            shared += dense[0] @ dense[1].T
    return shared


def _arrays(column: pa.ChunkedArray) -> list[np.ndarray]:
    """A list column as numpy arrays, without a Python object per value."""
    lists = column.combine_chunks()
    offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
    return [values[a:b] for a, b in zip(offsets, offsets[1:])]


LINKS = "a long, b long, links long"


def _multiply(table: pa.Table) -> pa.Table:
    """Links between two blocks of a group, or within one: each linked set, the smallest set it reaches here, its links.

    A pair may meet in several groups; it counts in the one with the smallest pivot that both sets have.
    """
    pivot, left, right = (table.column(c)[0].as_py() for c in ("pivot", "left", "right"))
    block, ids = table.column("block").to_numpy(), table.column("set").to_numpy()
    grams, pivots = _arrays(table.column("grams")), [p[p < pivot] for p in _arrays(table.column("pivots"))]
    a, b = np.flatnonzero(block == left), np.flatnonzero(block == right)
    if not len(a) or not len(b):
        return pa.table({"a": ids[:0], "b": ids[:0], "links": ids[:0]})

    def product(values: list[np.ndarray]) -> np.ndarray:
        return _overlaps([values[i] for i in a], [values[i] for i in b])

    n = np.array([len(g) for g in grams])
    shared = product(grams)
    linked = 100 * shared >= PERCENT * (n[a][:, None] + n[b] - shared)
    linked &= (ids[a][:, None] != ids[b]) & (product(pivots) == 0)

    reach, none = ids.copy(), np.iinfo(np.int64).max
    while True:
        before = reach.copy()
        reach[a] = np.minimum(reach[a], np.where(linked, reach[b], none).min(axis=1))
        reach[b] = np.minimum(reach[b], np.where(linked, reach[a][:, None], none).min(axis=0))
        if (reach == before).all():
            break
    links = np.zeros(len(ids), np.int64)
    links[a] = linked.sum(axis=1)
    if left != right:
        links[b] = linked.sum(axis=0)
    return pa.table({"a": ids[links > 0], "b": reach[links > 0], "links": links[links > 0]})


def group_near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Group documents that are linked by chains of near copies.

    Two documents link when their sets of distinct WORDS-word n-grams, A to Z in
    lower case, reach PERCENT % of similarity (intersection by union). Returns
    per row the id, ``n_grams``, ``n_links`` (other sets that the document's set
    links with) and ``group_id``, the smallest id reached by links, itself
    included.

    Every link is found; n-grams are compared by 64-bit hashes. Copies are
    collapsed first and cost one row each. Texts without words, null ones too,
    have no n-grams and stay alone. Repeated rows are copies of each other;
    columns other than the id and text are not read.

    A group in which thousands of different sets share rare n-grams is
    multiplied block by block in separate tasks. That work grows with the square
    of the number of different near copies in a group, but makes no row per pair.
    """
    let_workers_import(docs.sparkSession)

    def measure(texts: list[str]) -> dict[str, list]:
        sets = ngram_sets(texts)
        return {"n_grams": [len(s) for s in sets], "set": [_set_id(s) for s in sets]}

    def first_part(texts: list[str]) -> dict[str, list]:
        sets = ngram_sets(texts)
        limit = np.uint64(FIRST_PART * 2**64)
        return {"set": [_set_id(s) for s in sets], "grams": [s[:np.searchsorted(s, limit)].view(np.int64) for s in sets]}

    def whole(texts: list[str]) -> dict[str, list]:
        sets = ngram_sets(texts)
        return {"set": [_set_id(s) for s in sets], "grams": [s.view(np.int64) for s in sets]}

    measured = stored(map_texts(docs, "n_grams long, set long", measure, (doc_id,), text))
    sets = measured.where("set is not null").groupBy("set").agg(F.max("n_grams").alias("n"), F.min(doc_id).alias("first_id"))

    # An n-gram whose smallest and largest set agree is that set's alone. Both merge before the shuffle.
    alone = (map_texts(docs, "set long, grams array<long>", first_part, (), text)
             .select("set", F.explode("grams").alias("gram")).groupBy("gram").agg(F.min("set").alias("set"), F.max("set").alias("last"))
             .where("set = last").groupBy("set").agg(F.count(F.lit(1)).alias("alone")))
    possible = stored(sets.join(alone, "set", "left").where(100 * F.coalesce("alone", F.lit(0)) <= (100 - PERCENT) * F.col("n"))
                      .select("set", "n", "first_id"))

    screen = bit_table(possible.select(F.xxhash64("first_id").alias("code")), "code")
    rows = stored(map_texts(docs.where(may_hold(screen, F.xxhash64(docs[doc_id]))), "set long, grams array<long>", whole, (doc_id,), text)
                  .join(possible.withColumnRenamed("first_id", doc_id), [doc_id, "set"]).dropDuplicates(["set"]).select("set", "n", "grams"))

    entries = rows.select("set", "n", F.explode("grams").alias("gram"))
    counts = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    shared = entries.join(counts, "gram").groupBy("set", "n").agg(F.sort_array(F.collect_list(F.struct("sets", "gram"))).alias("shared"))
    # The set's own n-grams are its rarest, so they use up the first places.
    places = F.expr(f"n - ({PERCENT} * n + 99) div 100 + 1 - (n - size(shared))").cast("int")
    rare = shared.withColumn("places", places).where("places > 0").select("set", "n", F.explode(F.slice("shared", F.lit(1), F.col("places"))).alias("s")).select("set", "n", "s.gram")

    pivots = rare.groupBy("gram").agg(F.min("set").alias("pivot"), F.count(F.lit(1)).alias("sets")).where("sets > 1").drop("sets")
    members = stored(rare.join(pivots, "gram").select("pivot", "set", "n").distinct())
    blocks = members.groupBy("pivot").agg(
        F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_ROWS, F.sum("n") / BLOCK_GRAMS)).cast("int").alias("blocks"))
    tiles = (members.join(blocks, "pivot").withColumn("block", F.expr("cast(pmod(xxhash64(set), blocks) as int)"))
             .withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
             .select("pivot", "set", "block", F.least("block", "other").alias("left"), F.greatest("block", "other").alias("right")))
    full = rows.join(members.groupBy("set").agg(F.collect_list("pivot").alias("pivots")), "set").select("set", "grams", "pivots")
    links = stored(tiles.join(full, "set").groupBy("pivot", "left", "right").applyInArrow(_multiply, LINKS))

    reached = connected_components(links.select("a", "b")).join(possible, F.col("node") == F.col("set"))
    smallest = reached.groupBy("root").agg(F.min("first_id").alias("group_id"))
    degrees = links.groupBy(F.col("a").alias("set")).agg(F.sum("links").alias("n_links"))
    linked = reached.select("set", "root").join(smallest, "root").join(degrees, "set").select("set", "group_id", "n_links")
    groups = sets.join(linked, "set", "left").select("set", F.coalesce("group_id", "first_id").alias("group_id"), "n_links")
    return measured.join(groups, "set", "left").select(
        doc_id, "n_grams", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("group_id", doc_id).alias("group_id"))
