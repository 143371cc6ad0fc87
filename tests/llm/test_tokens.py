import os
import zlib

import numpy as np
import pytest
from odd_texts import ODD_TEXTS
from tokenizers import Tokenizer

from fieldqc.llm import packing, token_counts
from fieldqc.llm.encoder import load_encoder, vocabulary_path

VOCABULARY = vocabulary_path("byte_bpe_50k.json")
TEXTS = ODD_TEXTS + ["It's  a   test<|endoftext|> again\n\n  and\t more", "<|endoftext|>", "1234567 don't WE'LL", "　 x", "b" * 30_000]


@pytest.fixture(scope="module")
def expected():
    library = Tokenizer.from_file(VOCABULARY)
    return [e.ids for e in library.encode_batch([t or "" for t in TEXTS], add_special_tokens=False)]


def test_ids_are_those_of_the_library(expected):
    assert [x.tolist() for x in load_encoder(VOCABULARY)([t or "" for t in TEXTS])] == expected


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "piece_bpe_32k.model"])
def test_other_vocabularies(name):
    got = load_encoder(vocabulary_path(name))(["Some text, twice.", ""])
    if name.endswith(".json"):
        assert got[0].tolist() == Tokenizer.from_file(vocabulary_path(name)).encode("Some text, twice.", add_special_tokens=False).ids
    assert len(got[0]) > 3 and len(got[1]) == 0


def test_counts_are_stored_and_reused(spark, make_docs, tmp_path, expected):
    store = str(tmp_path / "counts")
    docs = make_docs(TEXTS)
    for _ in range(2):
        got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in token_counts.count_tokens(docs.union(docs), VOCABULARY, store).collect()}
        assert got == {i: (len((t or "").encode()), len(ids)) for i, (t, ids) in enumerate(zip(TEXTS, expected))}
    # Null and empty share one entry; the second run added none.
    assert spark.read.parquet(store).count() == len({t or "" for t in TEXTS})
    assert token_counts.count_tokens(make_docs([]), VOCABULARY, store).count() == 0
    os.rename(store, f"{store}-moved")
    assert token_counts.count_tokens(docs, VOCABULARY, store).count() == len(TEXTS)


def test_packing_keeps_every_token_in_place(make_docs, expected):
    pieces = packing.cut_documents(make_docs(TEXTS), VOCABULARY, 64, 2)
    rows = packing.pack_pieces(pieces, 64).collect()
    sequences = {}
    for r in rows:
        ids = (expected[r["doc_id"]] + [2])[r["start"]:r["start"] + r["length"]]
        assert len(ids) == r["length"] and r["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(len(ids) + 1 for ids in expected)
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 64
    assert packing.pack_pieces(packing.cut_documents(make_docs([]), VOCABULARY, 64, 2), 64).count() == 0


# Lengths that fill two sequences of 20 exactly, and three when packed best-fit.
EXACT = {11: 1, 10: 1, 6: 1, 5: 1, 4: 1, 2: 2}


def sequences(plan):
    return sum(times for _, times in plan)


def test_exact_combinations_beat_best_fit_where_it_fails():
    assert sequences(packing.plan_sequences(EXACT, 20)) == 2 < sequences(packing._plan(EXACT, 20, 1))
    assert sequences(packing.plan_sequences({60: 2, 40: 1, 25: 1, 15: 1}, 100)) == 2
    assert sequences(packing.plan_sequences({70: 3, 20: 4}, 100)) == 4
    assert packing.plan_sequences({}, 100) == []


def test_plan_uses_every_piece_and_little_room():
    counts = {n: (n * 7919) % 23 for n in range(1, 1025)}
    plan = packing.plan_sequences(counts, 1024)
    used = dict.fromkeys(counts, 0)
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] += times
    assert used == counts
    least = -(-sum(n * c for n, c in counts.items()) // 1024)
    assert sequences(plan) <= 1.005 * least + 1
