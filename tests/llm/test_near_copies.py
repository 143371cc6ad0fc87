import random
import re
import tracemalloc
from itertools import combinations

import pytest
from odd_texts import ODD_TEXTS

from fieldqc.llm import near_copies
from fieldqc.llm.components import connected_components
from fieldqc.llm.texts import SLICE_BYTES

FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def roots(nodes, edges):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(FOLD))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


@pytest.mark.parametrize("block_rows", [256, 4])
def test_groups_match_all_pairs(make_docs, prose, monkeypatch, block_rows):
    """Chains of edited copies, exact copies, and a common passage in unlike texts; small blocks force several per group."""
    monkeypatch.setattr(near_copies, "BLOCK_ROWS", block_rows)
    rng = random.Random(3)
    texts = ODD_TEXTS + ["Two WORDS", "word"]
    for size in (6, 40, 120):
        base = prose(size).split()
        for _ in range(14):
            texts.append(" ".join(base))
            base[rng.randrange(size)] = prose(1)
        texts += [" ".join(base).upper()] * 3
    passage = prose(60)
    texts += [f"{prose(40)} {passage} {prose(40)}" for _ in range(12)]
    rng.shuffle(texts)

    sets = [grams(t) for t in texts]
    links = [(i, j) for i, j in combinations(range(len(texts)), 2) if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    component = roots(range(len(texts)), links)
    got = {r["doc_id"]: r for r in near_copies.group_near_copies(make_docs(texts)).collect()}
    assert {i: (r["n_grams"], r["group_id"]) for i, r in got.items()} == {i: (len(s), component[i]) for i, s in enumerate(sets)}
    for i, s in enumerate(sets):
        assert got[i]["n_links"] == len({frozenset(sets[j]) for a, b in links for j in (a, b) if i in (a, b)} - {frozenset(s)})


def test_repeated_rows_and_empty_table(make_docs):
    docs = make_docs(["a b c d e f", None])
    assert sorted(r["group_id"] for r in near_copies.group_near_copies(docs.union(docs)).collect()) == [0, 0, 1, 1]
    assert near_copies.group_near_copies(make_docs([])).count() == 0


def test_components_of_paths_stars_and_random_edges(spark):
    rng = random.Random(5)
    edges = [(i, i + 1) for i in range(100, 160)] + [(200, i) for i in range(201, 240)] + [(7, 7)]
    edges += [(rng.randrange(300, 500), rng.randrange(300, 500)) for _ in range(120)]
    rng.shuffle(edges)
    got = connected_components(spark.createDataFrame(edges + [(None, 9)], "a long, b long"))
    assert {r["node"]: r["root"] for r in got.collect()} == roots({n for e in edges for n in e} | {9}, edges)
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_long_regular_words_are_told_apart():
    """Words of 1024 letters in the pattern whose sums of powers agree, and its mirror image."""
    word = "".join("ab"[bin(i).count("1") % 2] for i in range(1024))
    mirrored = word.translate(str.maketrans("ab", "ba"))
    one, other, again = near_copies.ngram_sets([word, mirrored, word.upper()])
    assert one.tolist() == again.tolist() != other.tolist()


def test_a_slice_of_texts_needs_little_memory(prose):
    """A worker keeps what it once took, so this counts for every later task too."""
    text = prose(400)
    texts = [text] * (SLICE_BYTES // len(text))
    tracemalloc.start()
    near_copies.ngram_sets(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 64 << 20
