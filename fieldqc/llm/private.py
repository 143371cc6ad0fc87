"""Personal data in documents, and the words that give it away, with DataFrame functions only.

An address or number is removed in vain when the words around it occur nowhere
else: whoever knows them knows whose text it is. The corpus shows which words
those are. Of N distinct texts, n(e) name entity e, n(t) hold term t, and
n(e, t) hold t close to e. With p(e) = n(e) / N, the chance that a text with t
names e is estimated as

    p(e | t) = (n(e, t) + w p(e)) / (n(t) + w)

where w, a part of a text, stands for what is believed before any text is seen.
The term then discloses the share 1 - log p(e | t) / log p(e) of what there is
to know about e: nearly 1 when the term stands nowhere but beside the entity,
0 when the two are independent. Few texts prove less than many, so a term seen
once is at most generalised, unless the corpus is vast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.leaks import WORD
from fieldqc.llm.screen import bit_table, may_hold
from fieldqc.llm.texts import stored
from fieldqc.sources.tables import broadcast_bounded

# Runs are taken whole (possessive), so no text makes the search back up; an address may also start
# where the last one ended.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A character without which a text holds no such entity: finding none spares the pattern.
NEEDS = {"email": "@", "phone": "+"}
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# ASCII characters that are no letters or digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# Words on each side of an entity that count as close to it.
CONTEXT_WORDS = 5
# Weight of the entity's overall frequency in a term's estimate, in texts.
PRIOR_TEXTS = 0.5
# Terms that disclose at least this share of an entity are generalised; from the higher one on, removed.
GENERALISE, REMOVE = 0.9, 0.98


def _is_valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), F.call_function("luhn_check", digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _with_matches(texts: DataFrame) -> DataFrame:
    """Add ``found_KIND``, all matches of a kind in ``text``, and ``gaps_KIND``, the text around them: one more gap than matches."""
    def found(kind: str) -> Column:
        matches = F.regexp_extract_all("text", F.lit(PATTERNS[kind]), F.lit(0))
        needs = F.contains(F.col("text"), F.lit(NEEDS[kind])) if kind in NEEDS else F.lit(True)
        return F.when(needs, matches).otherwise(F.array().cast("array<string>"))

    def gaps(kind: str) -> Column:
        return F.when(F.size(f"found_{kind}") > 0, F.split("text", PATTERNS[kind], -1)).otherwise(F.array(F.col("text")))

    return (texts.withColumns({f"found_{kind}": found(kind) for kind in PATTERNS})
            .withColumns({f"gaps_{kind}": gaps(kind) for kind in PATTERNS}))


def _spans(kind: str) -> Column:
    """Valid matches of a kind as ``kind, start, end``: characters from the text's start, end exclusive."""
    gaps = F.col(f"gaps_{kind}")
    steps = F.transform(f"found_{kind}", lambda value, i: F.struct(
        F.length(gaps[i]).alias("skip"), F.length(value).alias("length"), _is_valid(kind, value).alias("valid")))
    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<kind:string,start:int,end:int>>").alias("spans"))

    def step(done: Column, match: Column) -> Column:
        start = done["at"] + match["skip"]
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), (start + match["length"]).alias("end"))
        return F.struct((start + match["length"]).alias("at"),
                        F.when(match["valid"], F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"))

    return F.aggregate(steps, begin, step)["spans"]


def _whole(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``id``, ``text`` (null as empty) and ``content``, the text's hash; no other column is read."""
    whole = F.coalesce(docs[text], F.lit(""))
    return docs.select(docs[doc_id].alias("id"), whole.alias("text"), F.xxhash64(whole).alias("content"))


def _terms(text: Column) -> Column:
    """Words in lower case, split at what stands between them: twice as fast as matching each word."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def _terms_beside(kind: str) -> Column:
    """``entity, term`` for every valid match of a kind and each word close to it that is no part of another entity."""
    gaps = F.col(f"gaps_{kind}")

    def valid(other: str) -> Column:
        return F.filter(f"found_{other}", lambda value: _is_valid(other, value))

    others = F.array_distinct(F.concat(*[valid(other) for other in PATTERNS if other != kind]))

    def words(gap: Column) -> Column:
        return _terms(F.aggregate(others, gap, lambda rest, value: F.replace(rest, value, F.lit(" "))))

    def beside(value: Column, i: Column) -> Column:
        entity = F.lower(value) if kind == "email" else F.regexp_replace(value, "[^0-9.]" if kind == "ip" else "[^0-9]", "")
        near = F.concat(F.slice(F.reverse(words(gaps[i])), 1, CONTEXT_WORDS), F.slice(words(gaps[i + 1]), 1, CONTEXT_WORDS))
        pairs = F.transform(near, lambda term: F.struct(F.concat(F.lit(f"{kind}:"), entity).alias("entity"), term.alias("term")))
        return F.when(_is_valid(kind, value), pairs).otherwise(F.array().cast("array<struct<entity:string,term:string>>"))

    return F.flatten(F.transform(f"found_{kind}", beside))


def _held(texts: DataFrame, terms: DataFrame) -> DataFrame:
    """``content`` of the distinct texts that hold a term, with the columns of ``terms`` (``term`` and others), once for each."""
    table = bit_table(terms.select(F.xxhash64("term").alias("code")), "code")
    words = texts.select("content", F.explode(_terms(F.col("text"))).alias("term"))
    return words.where(may_hold(table, F.xxhash64("term"))).distinct().join(terms, "term")


def disclosing_terms(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Terms that disclose a personal entity: ``term, share``, the share being the largest over all entities.

    Entities named in a single text count too. Counts are over distinct texts,
    so a text copied a thousand times proves nothing. Pairs are formed only
    between an entity and the few words beside it. A term stands in at least as
    many texts as it stands beside any entity in; only terms that could still
    disclose enough by that count are counted in the rest of the corpus, which
    leaves out common words. A corpus without entities gives an empty result.
    """
    return _disclosures(docs, doc_id, text).groupBy("term").agg(F.max("share").alias("share"))


def _disclosures(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``content, term, share`` for each distinct text and disclosing term in it, from one pass over the words of the corpus."""
    whole = _whole(docs, doc_id, text)
    texts = whole.select(F.count_distinct("content").alias("n"))
    pairs = stored(_with_matches(whole).select("content", F.explode(F.concat(*map(_terms_beside, PATTERNS))).alias("pair"))
                   .select("content", "pair.*").distinct())
    met = pairs.groupBy("entity", "term").agg(F.count(F.lit(1)).alias("met"))
    named = pairs.select("entity", "content").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("named"))
    beside = pairs.select("term", "content").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("beside"))

    def share(held: str) -> Column:
        usual = F.col("named") / F.col("texts")
        return 1 - F.try_divide(F.log((F.col("met") + PRIOR_TEXTS * usual) / (F.col(held) + PRIOR_TEXTS)), F.log(usual))

    possible = stored(met.join(named, "entity").join(beside, "term").withColumn("texts", texts.scalar())
                      .where(share("beside") >= GENERALISE))
    held = stored(_held(whole, possible.select("term").distinct()))
    shares = (possible.join(held.groupBy("term").agg(F.count(F.lit(1)).alias("held")), "term")
              .groupBy("term").agg(F.max(share("held")).alias("share")).where(F.col("share") >= GENERALISE))
    return held.join(shares, "term")


def _term_patterns(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``content`` of texts that hold disclosing terms, with patterns ``generalise`` and ``remove`` for them."""
    edge = WORD[:-1]

    def pattern(chosen: Column) -> Column:
        terms = F.array_sort(F.collect_set(F.when(chosen, F.col("term"))))
        return F.when(F.size(terms) > 0, F.concat(F.lit(f"(?iu)(?<!{edge})(?:"), F.array_join(terms, "|"), F.lit(f")(?!{edge})")))

    return broadcast_bounded(stored(_disclosures(docs, doc_id, text).groupBy("content").agg(
        pattern(F.col("share") < REMOVE).alias("generalise"), pattern(F.col("share") >= REMOVE).alias("remove"))))


def _pattern_spans(kind: str) -> Column:
    """Where a row's own pattern matches, as in :func:`_spans`."""
    return F.when(F.col(kind).isNotNull(), _spans(kind)).otherwise(F.array().cast("array<struct<kind:string,start:int,end:int>>"))


def find_private(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every personal entity and disclosing term in every whole text.

    Returns the id, ``entities`` and ``terms``, both arrays of ``kind, start,
    end`` in characters. Entities come by kind as listed in PATTERNS, then by
    place; a match that fails its kind's check (address parts, card checksum,
    number of digits) is dropped. Terms have the kind ``generalise`` or
    ``remove``.

    Null and empty texts have neither. Each row gives one row, repeated ones
    too; extra columns are not read.
    """
    marked = _whole(docs, doc_id, text).join(_term_patterns(docs, doc_id, text), "content", "left")
    for kind in ("generalise", "remove"):
        marked = marked.withColumn(f"found_{kind}", F.when(F.col(kind).isNotNull(), F.regexp_extract_all("text", F.col(kind), F.lit(0))))
        marked = marked.withColumn(f"gaps_{kind}", F.when(F.col(kind).isNotNull(), F.split("text", F.col(kind), -1)))
    return _with_matches(marked).select(
        F.col("id").alias(doc_id), F.concat(*map(_spans, PATTERNS)).alias("entities"),
        F.concat(*map(_pattern_spans, ("generalise", "remove"))).alias("terms"))


def sanitise(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with personal data generalised or removed from their texts.

    A valid entity becomes its kind in brackets, such as ``[email]``; a
    disclosing term becomes ``[term]`` or, above the higher threshold, goes.
    Entities are replaced first, so no term can take a part of one away, and
    looked for again where the removal of terms has joined what stood apart.
    All columns and rows stay, and a text without personal data, or null, stays
    as it is.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), docs[text].alias("text"),
                       F.xxhash64(F.coalesce(docs[text], F.lit(""))).alias("content"))
    cleaned = rows.join(_term_patterns(docs, doc_id, text), "content", "left")

    def replaced(kind: str) -> Column:
        gaps = F.col("gaps")
        parts = F.transform("found", lambda value, i: F.concat(gaps[i], F.when(_is_valid(kind, value), F.lit(f"[{kind}]")).otherwise(value)))
        return F.when(F.size("found") > 0, F.concat(F.array_join(parts, ""), F.element_at(gaps, -1))).otherwise(F.col("text"))

    def without_entities(texts: DataFrame, where: Column) -> DataFrame:
        for kind, p in PATTERNS.items():
            texts = texts.withColumn("found", F.when(where, F.regexp_extract_all("text", F.lit(p), F.lit(0))))
            texts = texts.withColumn("gaps", F.when(F.size("found") > 0, F.split("text", p, -1)))
            texts = texts.withColumn("text", replaced(kind))
        return texts

    cleaned = without_entities(cleaned, F.lit(True))
    outside = F.lit(rf"(?!(?<=\[)(?:{'|'.join(PATTERNS)})\])")
    for marked, instead in (("remove", ""), ("generalise", "[term]")):
        cleaned = cleaned.withColumn("text", F.when(F.col(marked).isNull(), F.col("text")).otherwise(
            F.regexp_replace("text", F.concat(outside, F.col(marked)), F.lit(instead))))
    cleaned = without_entities(cleaned, F.col("remove").isNotNull())
    return cleaned.select(*[F.col("text").alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns])
