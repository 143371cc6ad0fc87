import hashlib
from collections import Counter

import numpy as np
import pytest
from odd_texts import ODD_TEXTS

from fieldqc.llm import repeats


def expected(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + 200] for r in raw for i in range(len(r) - 199))
    for r in raw:
        covered = np.zeros(len(r), bool)
        for i in range(len(r) - 199):
            if seen[r[i:i + 200]] > 1:
                covered[i:i + 200] = True
        edges = np.flatnonzero(np.diff(np.concatenate([[0], covered.astype(np.int8), [0]]))).tolist()
        yield len(r), list(zip(edges[::2], edges[1::2])), hashlib.sha256(np.frombuffer(r, np.uint8)[~covered].tobytes()).hexdigest()


@pytest.mark.parametrize("bucket_runs", [50_000, 0])
def test_removed_bytes_match_every_string(make_docs, prose, monkeypatch, bucket_runs):
    """With no bucket small enough for one task, all are sorted by all tasks together: the result is the same."""
    monkeypatch.setattr(repeats, "BUCKET_RUNS", bucket_runs)
    passage, copy = prose(80), prose(150)
    at_length = ("é" * 60 + prose(40)).encode()[:200].decode(errors="ignore")
    texts = [t for t in ODD_TEXTS if len(t or "") < 10_000] + [
        copy, copy, copy + "!", copy[:600] + "#" + copy[601:], f"{passage} {passage}", "ab" * 300, "abc" * 90, at_length + "x", "y" + at_length]
    texts += [f"{prose(30)} {passage[cut:]} {prose(30)}" for cut in range(0, 300, 23)]
    got = {r["doc_id"]: (r["n_bytes"], [tuple(x) for x in r["removed"]], r["kept_sha256"]) for r in repeats.find_repeats(make_docs(texts)).collect()}
    assert got == dict(enumerate(expected(texts)))


def test_long_texts_are_sampled_like_short_ones(monkeypatch, prose):
    text = prose(3000)
    whole = repeats._sample_texts([text])
    monkeypatch.setattr(repeats, "STRETCH", 1000)
    parts = repeats._sample_texts([text])

    def samples(found):
        return [(int(s) + k, int(x)) for s, n, x in zip(found["start"][0], found["count"][0], found["sample"][0]) for k in range(n)]
    assert samples(parts) == samples(whole)


def test_repeated_rows_and_empty_table(make_docs, prose):
    docs = make_docs([prose(100)])
    assert [r["removed"] for r in repeats.find_repeats(docs).collect()] == [[]]
    rows = repeats.find_repeats(docs.union(docs)).collect()
    assert len(rows) == 2 and all([tuple(x) for x in r["removed"]] == [(0, r["n_bytes"])] for r in rows)
    assert repeats.find_repeats(make_docs([])).count() == 0
