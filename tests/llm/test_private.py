import re

from odd_texts import ODD_TEXTS

from fieldqc.llm import private

# All addresses and numbers below are made up for the tests.
PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    spans = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            if (kind == "ip" and any(int(x) > 255 for x in m.group().split(".")) or kind == "phone" and not 8 <= len(digits) <= 15
                    or kind == "card" and not (16 <= len(digits) <= 19 and luhn(digits))):
                continue
            spans.append((kind, m.start(), m.end()))
    return spans


def test_entities_match_plain_patterns(make_docs):
    texts = ODD_TEXTS + [
        "\U0001F600 a.b@x.example.com_c@y.example.org, d@e", "@@a@b.c.d..e@f.g", "a" * 20_000 + "@", "x@y." + "z." * 3000,
        "1.2.3.4.5.6.7.8 256.1.1.1 000255.0.0.1 1.2.3", "4417 7442-8035 1547 and 4417744280351548 44177442803515471234 5",
        "+1 (168) 555-5254 +12 +1 2 3 4 5 6 7 8 ( +1234567890123456 ++99.99.99.99", "1.1.1.1 " * 400]
    got = {r["doc_id"]: [tuple(s) for s in r["entities"]] for r in private.find_private(make_docs(texts)).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_terms_that_give_an_entity_away(make_docs, prose):
    named = [f"{prose(20)} the Zorblax of jo@example.com the {prose(20)}" for _ in range(6)]
    plain = [f"the {prose(40)} of the" for _ in range(60)]
    docs = make_docs(named + named[:1] * 3 + plain + ["a ZORBLAX alone", None])
    assert [r["term"] for r in private.disclosing_terms(docs).collect()] == ["zorblax"]
    texts = {r["doc_id"]: r["text"] for r in private.sanitise(docs).collect()}
    assert len(texts) == len(named) + 3 + len(plain) + 2
    assert all("jo@example.com" not in t and "orblax" not in t and "[email]" in t for t in (texts[i] for i in range(9)))
    assert [texts[9 + i] for i in range(60)] == plain
    assert "ZORBLAX" not in texts[69] and texts[70] is None
    terms = {r["doc_id"]: r["terms"] for r in private.find_private(docs).collect()}
    assert [named[0][t["start"]:t["end"]] for t in terms[0]] == ["Zorblax"] and terms[20] == []


def test_a_rare_name_beside_an_address_that_occurs_once(make_docs, prose):
    common = "the of and with for"
    plain = [f"{common} {prose(40)}" for _ in range(150)]
    docs = make_docs(plain + [f"{common} Quillfeather the al@example.org of and {common}"])
    assert [r["term"] for r in private.disclosing_terms(docs).collect()] == ["quillfeather"]
    texts = {r["doc_id"]: r["text"] for r in private.sanitise(docs).collect()}
    assert texts[150] == f"{common} [term] the [email] of and {common}" and [texts[i] for i in range(150)] == plain


def test_terms_of_rows_without_an_id(spark, prose):
    rows = [(None, "Quillfeather al@example.org")] * 2 + [(i, prose(40)) for i in range(150)]
    found = private.find_private(spark.createDataFrame(rows, "doc_id long, text string")).where("doc_id is null").collect()
    assert [[t["start"] for t in r["terms"]] for r in found] == [[0], [0]]


def test_terms_break_no_entity(make_docs, prose):
    """A contact block in several texts: its parts give each other away, and still every entity is replaced whole."""
    block = "write smith@corp.example.com or ring +1 (504) 555-2652 or 10.20.30.40 Zorblax"
    docs = make_docs([f"{prose(20)} {block} {prose(20)}" for _ in range(6)] + [prose(40) for _ in range(60)])
    assert not {r["term"] for r in private.disclosing_terms(docs).collect()} & {"smith", "corp", "504", "555", "2652", "10", "20", "30", "40"}
    texts = [r["text"] for r in private.sanitise(docs).collect() if r["doc_id"] < 6]
    assert all(t.count(f"[{kind}]") == 1 for t in texts for kind in ("email", "phone", "ip"))
    assert not any(part in t for t in texts for part in ("504", "555", "@", "smith", "10.", "Zorblax"))


def test_sanitise_keeps_rows_and_columns(make_docs):
    docs = make_docs(["ring +1 168 555 5254 now", "999.1.1.1 stays", None, ""])
    clean = private.sanitise(docs.union(docs))
    assert clean.columns == docs.columns
    assert sorted((r["text"] or "-") for r in clean.collect()) == sorted(["ring [phone] now", "999.1.1.1 stays", "-", "-"] * 2)
    assert private.sanitise(make_docs([])).count() == 0
