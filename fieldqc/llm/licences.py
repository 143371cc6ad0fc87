"""Licence notices and identifier tags in documents."""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame

from fieldqc.llm.texts import map_texts

# Notice phrase (lower-case words) to the label it stands for.
NOTICES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}
TAG = "spdx license identifier"

# How freely text under a licence may be used, from 0 (not at all) to 1 (with no more than attribution).
FREEDOM = {
    "mit": 1.0, "apache-2": 1.0, "bsd": 1.0, "bsd-2-clause": 1.0, "bsd-3-clause": 1.0, "isc": 1.0, "cc0-1": 1.0,
    "cc-by": 1.0, "public-domain": 1.0, "unlicense": 1.0, "cc-by-sa": 0.6, "mpl": 0.6, "mpl-2": 0.6, "lgpl": 0.6,
    "lgpl-2.1": 0.6, "lgpl-3": 0.6, "gpl-2": 0.4, "gpl-3": 0.4, "agpl": 0.4, "agpl-3": 0.4,
    "cc-by-nd": 0.3, "cc-by-nc": 0.2, "all-rights-reserved": 0.0,
}
UNKNOWN = 0.1
# An exception attached by `with` lifts part of a share-alike duty.
WITH_EXCEPTION = 0.6

# A-Z to lower case and every other ASCII byte but letters and digits to a space; bytes of other scripts stay.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_TAG_LINE = re.compile(r"spdx-license-identifier\s*:([^\r\n]*)", re.IGNORECASE | re.ASCII)
_SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
_BINDS = {"or": 1, "and": 2, "with": 3}


def licence_label(identifier: str) -> str:
    """Common label of a licence identifier: `Apache-2.0` and `apache-2` agree, as do `GPL-3.0-or-later` and `gpl-3`."""
    name = re.sub(r"(-only|-or-later|\+)$", "", identifier.lower())
    name = re.sub(r"\.0$", "", name)
    return re.sub(r"^(cc-by(?:-[a-z]+)*)-[\d.]+$", r"\1", name)


def evaluate_expression(text: str) -> tuple[list[str], float]:
    """Labels in a licence expression and how freely it lets the text be used.

    A shunting-yard pass: `with` binds closest, then `and` (both must be
    obeyed: the lower value), then `or` (either may be chosen: the higher
    value). Reading stops at the first word that cannot continue the
    expression, such as a comment's end; open brackets are closed there. An
    expression without a licence gives no label and 0.
    """
    labels: list[str] = []
    values: list[float] = []
    waiting: list[str] = []

    def apply(operator: str) -> None:
        right, left = values.pop(), values.pop()
        values.append(max(left, right) if operator == "or" else min(left, right) if operator == "and"
                      else max(left, WITH_EXCEPTION) if left > 0 else left)

    operand_next = True
    for symbol in _SYMBOL.findall(text):
        word = symbol.lower()
        if operand_next:
            if word == "(":
                waiting.append(word)
            elif word == ")" or word in _BINDS:
                break
            else:
                if not (waiting and waiting[-1] == "with"):
                    labels.append(licence_label(word))
                values.append(FREEDOM.get(licence_label(word), UNKNOWN))
                operand_next = False
        elif word in _BINDS:
            while waiting and _BINDS.get(waiting[-1], 0) >= _BINDS[word]:
                apply(waiting.pop())
            waiting.append(word)
            operand_next = True
        elif word == ")" and "(" in waiting:
            while (operator := waiting.pop()) != "(":
                apply(operator)
        else:
            break
    if operand_next and waiting and waiting[-1] != "(" and values:
        waiting.pop()  # an operator with nothing behind it
    for operator in reversed(waiting):
        if operator != "(" and len(values) > 1:
            apply(operator)
    return labels, min(values, default=0.0)


def _automaton() -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for phrase in (*NOTICES, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan_licences(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Find licence notices and identifier tags in every whole text.

    Returns the id, ``n_words``, ``notices`` (phrase and first word's index of
    every place a notice phrase stands, overlaps included), ``expressions``
    (the text behind each identifier tag), ``labels`` (distinct, sorted; from
    notices and expressions) and ``freedom`` (0 to 1: the least free of all
    notices and expressions, 0 where there are none).

    Null and empty texts have no words and no labels. Repeated rows and ids
    each give their own row; other columns are not read.
    """
    def scan(texts: list[str]) -> dict[str, list]:
        automaton = _automaton()
        out: dict[str, list] = {k: [] for k in ("n_words", "notices", "expressions", "labels", "freedom")}
        for t in texts:
            words = t.encode().translate(_WORD_BYTES).split()
            line = f" {b' '.join(words).decode()} "
            notices, expressions, labels, values = [], [], set(), []
            at = word = 0
            for end, phrase in automaton.iter(line):
                if phrase == TAG:
                    expressions = expressions or [m.strip() for m in _TAG_LINE.findall(t)]
                    continue
                start = end - len(phrase) - 1
                word += line.count(" ", at, start) - line.count(" ", start, at)  # one of the two ranges is empty
                at = start
                notices.append({"phrase": phrase, "word": word})
                labels.add(NOTICES[phrase])
                values.append(FREEDOM[NOTICES[phrase]])
            for expression in expressions:
                named, value = evaluate_expression(expression)
                if named:
                    labels.update(named)
                    values.append(value)
            for k, v in (("n_words", len(words)), ("notices", notices), ("expressions", expressions),
                         ("labels", sorted(labels)), ("freedom", min(values, default=0.0))):
                out[k].append(v)
        return out

    return map_texts(docs, "n_words long, notices array<struct<phrase: string, word: long>>, expressions array<string>, "
                           "labels array<string>, freedom double", scan, (doc_id,), text)
