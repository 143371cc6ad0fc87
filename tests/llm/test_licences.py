import re

import pytest
from odd_texts import ODD_TEXTS

from fieldqc.llm import licences


@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", ["mit"], 1.0),
    ("Apache-2.0 OR GPL-3.0-only", ["apache-2", "gpl-3"], 1.0),
    ("Apache-2.0 AND GPL-3.0-or-later", ["apache-2", "gpl-3"], 0.4),
    ("MIT OR GPL-2.0 AND CC-BY-NC-4.0", ["mit", "gpl-2", "cc-by-nc"], 1.0),
    ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", ["mit", "gpl-2", "cc-by-nc"], 0.2),
    ("GPL-2.0 WITH Classpath-exception-2.0", ["gpl-2"], 0.6),
    ("GPL-2.0 WITH Classpath-exception-2.0 AND CC-BY-NC-4.0", ["gpl-2", "cc-by-nc"], 0.2),
    ("(MIT", ["mit"], 1.0),
    ("MIT AND", ["mit"], 1.0),
    ("MIT */ int main", ["mit"], 1.0),
    ("", [], 0.0),
    (") OR (", [], 0.0),
])
def test_expressions_follow_precedence(expression, labels, freedom):
    assert licences.evaluate_expression(expression) == (labels, freedom)


def test_notices_match_a_word_by_word_search(make_docs):
    texts = ODD_TEXTS + [
        "Released under the MIT License. CC BY-NC 4.0, cc-by-nc!", "Under THE mit licenses", "cc by nc by nc cc by nc",
        "SPDX-License-Identifier: (MIT OR GPL-2.0)\nAll rights reserved", "Éunder the mit license", "under the mit license " * 3000]
    got = {r["doc_id"]: r for r in licences.scan_licences(make_docs(texts)).collect()}
    assert len(got) == len(texts)
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        expected = {(p, k) for p in licences.NOTICES for k in range(len(words)) if words[k:k + len(p.split())] == p.split()}
        assert {(n["phrase"], n["word"]) for n in got[i]["notices"]} == expected
        assert got[i]["n_words"] == len(words)
    tagged = got[len(ODD_TEXTS) + 3]
    assert tagged["expressions"] == ["(MIT OR GPL-2.0)"]
    assert tagged["labels"] == ["all-rights-reserved", "gpl-2", "mit"] and tagged["freedom"] == 0.0


def test_empty_table(make_docs):
    assert licences.scan_licences(make_docs([])).count() == 0
