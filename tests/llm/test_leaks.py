import re

from odd_texts import ODD_TEXTS
from pyspark.sql import functions as F

from fieldqc.llm import leaks

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(FOLD))


def expected(text, items):
    words, covered, found = words_of(text), set(), set()
    for item, passage in items:
        own = words_of(passage)
        n = min(len(own), 10)
        windows = {tuple(own[k:k + n]) for k in range(len(own) - n + 1)} if n else set()
        for k in range(len(words) - n + 1 if n else 0):
            if tuple(words[k:k + n]) in windows:
                covered.update(range(k, k + n))
                found.add(str(item))
    return len(words), len(covered), sorted(found)


def test_hits_match_a_search_of_every_window(spark, make_docs, prose):
    passage, other = prose(30), prose(12)
    items = [(1, passage), (2, other), (3, other.upper()), (4, "Été à Paris"), (5, "zyzzyva"), (6, None), (7, "..."), (10, passage)]
    texts = ODD_TEXTS + [
        prose(50) + " " + passage + "! " + prose(20), " ".join(passage.split()[5:14]), " ".join(passage.split()[5:15]).title(),
        passage.replace(" ", "--") + " " + other, "été À paris", "été à paris", "a Zyzzyva, zyzzyva", f"{other} {other}"]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = leaks.find_leaks(make_docs(texts), benchmark).withColumn("n_hit", leaks.covered_words(F.col("hits")))
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert got == {i: expected(t, items) for i, t in enumerate(texts)}


def test_empty_tables(spark, make_docs):
    nothing = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert [r["hits"] for r in leaks.find_leaks(make_docs(["a b c", None]), nothing).collect()] == [[], []]
    assert leaks.find_leaks(make_docs([]), one).count() == 0


def test_rows_that_share_an_id_are_searched_one_by_one(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "c d"), (None, "a b c"), (None, "a b c")], "doc_id long, text string")
    rows = leaks.find_leaks(docs, spark.createDataFrame([(1, "a b"), (2, "d")], "item_id long, text string")).collect()
    assert sorted((str(r["doc_id"]), r["n_words"], r["items"]) for r in rows) == [("1", 2, ["2"]), ("1", 3, ["1"]), ("None", 3, ["1"]), ("None", 3, ["1"])]
