import re
from collections import Counter

from odd_texts import ODD_TEXTS

from fieldqc.llm import quality


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), sum(text.count(s) for s in "#*$%&|<>"), len(lines), len(lines) - len(set(lines)),
            len(covered), sum(a == b for a, b in zip(words, words[1:])))


def test_counts_match_a_plain_count(make_docs, prose):
    texts = ODD_TEXTS + [prose(400), prose(30) + "\n" + prose(3), "a b c d e a b c d e f", "same line\nsame line\n\nsame line", "# | $ *\f%\v<>"]
    got = quality.measure_texts(make_docs(texts)).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words")
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in got} == {i: counts(t) for i, t in enumerate(texts)}


def test_thresholds_follow_each_source(spark, prose):
    plain = [(i, prose(80), "en", "news") for i in range(200)]
    tables = [(1000 + i, prose(80).replace(" ", " | "), "en", "tables") for i in range(200)]
    odd_one = [(5000, prose(80).replace(" ", " | "), "en", "news"), (5001, None, "en", "news"), (5002, prose(60), None, None)]
    docs = spark.createDataFrame(plain + tables + odd_one, "doc_id long, text string, lang string, source string")
    failed = {r["doc_id"]: r["failed_rules"] for r in quality.judge_quality(docs).collect() if r["failed_rules"]}
    # Bars between words are usual in one source and not in the other.
    assert failed == {5000: ["symbols_per_word"], 5001: ["no_words"]}


def test_a_source_cannot_excuse_its_own_junk(spark, prose):
    """Junk fills 30 % of one source and 70 % of another; the third has none."""
    def source(name, start, share):
        junk = [prose(6) + " buy now" * 40 if i % 2 else prose(40).replace(" ", " $$$ ") for i in range(share * 2)]
        return [(start + i, junk[i] if i < len(junk) else prose(80), "en", name) for i in range(200)]

    docs = source("spam", 0, 30) + source("news", 1000, 0) + source("blog", 2000, 0)
    docs += [(3000 + i, prose(6) + " buy now" * 40 if i < 140 else prose(80), "en", "farm") for i in range(200)]
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, source string")
    failed = {r["doc_id"] for r in quality.judge_quality(table).collect() if r["failed_rules"]}
    assert failed == {*range(60), *range(3000, 3140)}


def test_limits_change_little_with_one_document_more(spark, prose):
    """A source of 99 or 101 texts with bars between words, beside a large one without, is judged alike."""
    news = [(i, prose(60), "en", "news") for i in range(300)]
    for n in (99, 101):
        tables = [(1000 + i, prose(60).replace(" ", " | "), "en", "tables") for i in range(n)]
        docs = spark.createDataFrame(news + tables, "doc_id long, text string, lang string, source string")
        assert quality.judge_quality(docs).where("size(failed_rules) > 0").count() == 0


def test_repeated_rows_and_empty_table(make_docs):
    docs = make_docs(["a b c", "a b c"])
    assert quality.judge_quality(docs.union(docs)).count() == 4
    assert quality.judge_quality(make_docs([])).count() == 0
