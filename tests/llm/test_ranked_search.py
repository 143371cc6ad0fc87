import math
import re
from collections import Counter

from fieldqc.llm import ranked_search
from fieldqc.llm.ranked_search import search_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain_search(texts, queries, k):
    """Every query's score with every document, one by one."""
    docs = {i: Counter(TERM.findall((t or "").translate(FOLD))) for i, t in enumerate(texts)}
    docs = {i: c for i, c in docs.items() if c}
    total = sum(sum(c.values()) for c in docs.values())
    df = Counter(t for c in docs.values() for t in c)
    out = []
    for number, query in enumerate(queries):
        scores = Counter()
        for term in TERM.findall((query or "").translate(FOLD)):
            weight = math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * df[term] + 1)))
            for i, c in docs.items():
                if c[term]:
                    length = 75 + 25 * sum(c.values()) * len(docs) // total
                    scores[i] += weight * (10 ** 9 * c[term] // (1000 * c[term] + 12 * length))
        best = sorted(((-s, i) for i, s in scores.items() if s > 0))[:k]
        out += [(number, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return out


def found(spark, docs, queries, k):
    table = spark.createDataFrame(list(enumerate(queries)), "item_id long, text string")
    return sorted(map(tuple, search_documents(docs, table, k).select("item_id", "rank", "doc_id", "score").collect()))


def test_equals_scoring_every_document(spark, make_docs, prose, monkeypatch):
    texts = [prose(n % 70) + " the of" * (n % 3) for n in range(600)]
    texts += [texts[8]] * 40 + [None, "", " .,", "THE the É é"]
    queries = [texts[20][:150], "the of the", "nothing alike xyzzyx", None, "É", texts[8]]
    want = plain_search(texts, queries, 5)
    assert found(spark, make_docs(texts).repartition(5), queries, 5) == want
    # Queries taken in several blocks give the same rows.
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", 100)
    assert found(spark, make_docs(texts), queries, 5) == want


def test_empty_tables_and_repeated_queries(spark, make_docs):
    docs = make_docs(["a b", "b c"])
    twice = spark.createDataFrame([("q", "a"), ("q", "a"), (None, "c")], "item_id string, text string")
    assert sorted((r["item_id"] or "", r["doc_id"]) for r in search_documents(docs, twice).collect()) == [("", 1), ("q", 0), ("q", 0)]
    assert search_documents(docs, twice.limit(0)).count() == 0
    assert search_documents(docs.limit(0), twice).count() == 0
