"""Ranked lexical search of a whole corpus for a set of queries."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from fieldqc.llm.best_rows import BestRows
from fieldqc.llm.texts import let_workers_import, map_texts, split_words, stored

# Query text searched for at one time; a larger query set is searched for in several passes.
QUERY_BYTES = 8 << 20
# Documents that share one bound on each long list.
SPAN = 128
# A list is short when it holds at most this share of a block's documents.
SHORT_SHARE = 1 / 16

# Terms are runs of ASCII letters and digits and of all other characters; only A-Z are folded.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def terms_of(text: str) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    return split_words(text.encode().translate(_FOLD))


def _query_blocks(queries: DataFrame, query_id: str, text: str) -> Iterator[tuple[list, list[Counter]]]:
    """Query ids and term counts, in blocks of bounded size."""
    ids, counts, held = [], [], 0
    for key, words in queries.select(queries[query_id], F.coalesce(queries[text], F.lit(""))).toLocalIterator():
        ids.append(key)
        counts.append(Counter(t for part in terms_of(words) for t in part))
        held += len(words)
        if held > QUERY_BYTES:
            yield ids, counts
            ids, counts, held = [], [], 0
    if ids:
        yield ids, counts


class _Block:
    """Postings of one block of documents: for each term the documents that hold it, in order, and what it adds to their scores."""

    def __init__(self, sizes: np.ndarray, terms: np.ndarray, adds: np.ndarray, n_terms: int):
        order = np.argsort(terms, kind="stable")
        self.n_docs = len(sizes)
        self.n_spans = -(-self.n_docs // SPAN)
        self.docs = np.repeat(np.arange(self.n_docs), sizes)[order]
        self.adds = adds[order]
        self.ends = np.cumsum(np.bincount(terms, minlength=n_terms))
        self._spans: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def list_of(self, term: int) -> slice:
        return slice(int(self.ends[term - 1]) if term else 0, int(self.ends[term]))

    def spans_of(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Where each span of documents starts in the term's list, and the most that the term adds within the span."""
        if term not in self._spans:
            at = self.list_of(term)
            starts = np.searchsorted(self.docs[at], np.arange(self.n_spans + 1) * SPAN)
            most = np.zeros(self.n_spans, np.int64)
            filled = starts[:-1] < starts[1:]
            most[filled] = np.maximum.reduceat(self.adds[at], starts[:-1][filled])
            self._spans[term] = starts + at.start, most
        return self._spans[term]


def _search_block(block: _Block, query: int, terms: list[tuple[int, int]], best: BestRows, ids: pa.Array) -> None:
    """Offer the block's documents that can be among the query's best.

    Short lists are summed first, term by term. Their sums then count as one
    more list with a known bound, and the documents are gone through span by
    span: a span is opened only while the bounds of all lists together reach
    the score that a document needs.
    """
    scores = np.zeros(block.n_spans * SPAN, np.int64)
    long_lists = []
    for term, times in terms:
        at = block.list_of(term)
        if at.stop - at.start > SHORT_SHARE * block.n_docs:
            long_lists.append((term, times))
        elif at.stop > at.start:
            scores[block.docs[at]] += times * block.adds[at]
    bound = scores.reshape(-1, SPAN).max(axis=1)
    opened = [(*block.spans_of(term), times) for term, times in long_lists]
    for _, most, times in opened:
        bound = bound + times * most
    for span in np.argsort(-bound, kind="stable"):
        if bound[span] < max(best.floor[query], 1):
            break
        for starts, _, times in opened:
            at = slice(starts[span], starts[span + 1])
            scores[block.docs[at]] += times * block.adds[at]
        first = span * SPAN
        found = first + np.flatnonzero(scores[first:first + SPAN] >= max(best.floor[query], 1))
        if len(found):
            if len(found) > best.k:
                # Only the k best of a span can enter; equal scores stay for the comparison of ids.
                found = found[scores[found] >= np.partition(scores[found], -best.k)[-best.k]]
            if len(found) >= best.k:
                best.floor[query] = max(best.floor[query], scores[found].min())
            best.add(np.full(len(found), query), scores[found], ids, found)


def _search(docs: DataFrame, ids: list, counts: list[Counter], id_field: T.StructField, k: int) -> DataFrame:
    """One pass over all documents for one block of queries."""
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(dict.fromkeys(t for c in counts for t in c))}
    shared = spark.sparkContext.broadcast(vocabulary)

    def count(texts: list[str]) -> dict[str, list]:
        known = shared.value
        sizes, terms, times = [], [], []
        for text in texts:
            n, found = 0, Counter()
            for part in terms_of(text):
                n += len(part)
                found.update(map(known.get, part))
            found.pop(None, None)
            sizes.append(n)
            terms.append(list(found))
            times.append(list(found.values()))
        return {"n": sizes, "terms": terms, "times": times}

    counted = stored(map_texts(docs, "n long, terms array<int>, times array<int>", count).where("n > 0"))
    n_docs, n_terms = counted.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.zeros(len(vocabulary), np.int64)
    # At most one row per term of the query block.
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    plan = spark.sparkContext.broadcast((weights, [[(vocabulary[t], times) for t, times in c.items()] for c in counts]))
    schema = T.StructType([T.StructField("query", T.LongType()), T.StructField("score", T.LongType()), counted.schema["doc_id"]])
    arrow = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, queries = plan.value
        best = BestRows(len(queries), k, arrow.field("doc_id").type, 1)
        for batch in batches:
            if not batch.num_rows:
                continue
            terms, times = batch.column("terms"), batch.column("times")
            sizes = terms.value_lengths().to_numpy()
            flat, tf = terms.flatten().to_numpy(), times.flatten().to_numpy().astype(np.int64)
            length = 75 + 25 * batch.column("n").to_numpy() * n_docs // n_terms
            adds = weights[flat] * (1_000_000_000 * tf // (1000 * tf + 12 * np.repeat(length, sizes)))
            block = _Block(sizes, flat, adds, len(weights))
            for number, query in enumerate(queries):
                _search_block(block, number, query, best, batch.column("doc_id"))
            best.cut()
        rows = best.cut()
        yield from pa.table([rows["group"], rows["score"], rows["id"]], schema=arrow).to_batches()

    found = counted.mapInArrow(search, schema)
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = spark.createDataFrame(list(enumerate(ids)), T.StructType([T.StructField("query", T.LongType()), id_field]))
    # One name per query of the block.
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).join(F.broadcast(names), "query").select(
        id_field.name, "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, k: int = 20, query_id: str = "item_id", text: str = "text") -> DataFrame:
    """The ``k`` documents that match each query's terms best: query id, ``rank`` from 1, ``doc_id`` and ``score``.

    A term counts by how rare it is among documents and how often it stands in
    the document, less so in long documents. All scores are whole numbers, so
    results do not depend on the order of sums. Equal scores are ranked by
    ascending document id, null ids last.

    Each document is read once and kept as the counts of the terms asked for.
    Tasks then search blocks of documents, keep ``k`` rows a query, and only
    those meet in a final ranking.

    Null or term-less documents never match and don't count in any statistic;
    a query without terms, or none of whose terms occur, gives no row. Each row
    of ``queries`` is a query of its own, repeated ids included. Repeated
    documents are ranked one by one. Empty tables give an empty result. Only
    ids and texts are read, so extra columns do no harm.
    """
    let_workers_import(docs.sparkSession)
    id_field = queries.schema[query_id]
    result = None
    for ids, counts in _query_blocks(queries, query_id, text):
        found = _search(docs, ids, counts, id_field, k)
        result = found if result is None else result.union(found)
    if result is None:
        schema = T.StructType([id_field, T.StructField("rank", T.IntegerType()), docs.schema["doc_id"], T.StructField("score", T.LongType())])
        return docs.sparkSession.createDataFrame([], schema)
    return result
