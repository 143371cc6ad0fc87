"""Quality rules whose thresholds adapt to each language and source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.texts import map_texts, stored

SYMBOLS = "#*$%&|<>"
WINDOW = 5
_SYMBOL_BYTES = np.isin(np.arange(256), list(SYMBOLS.encode()))


def _repetition(words: list[list[bytes]]) -> dict[str, np.ndarray]:
    """Per text, words inside a WINDOW-word window that occurs at least twice in it, and words equal to the one before."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    owner = np.repeat(np.arange(len(words), dtype=np.uint64), lengths)
    total = len(owner)
    codes = np.fromiter((hash(w) for text in words for w in text), np.int64, total).view(np.uint64)
    echo = np.zeros(total, bool)
    echo[1:] = (codes[1:] == codes[:-1]) & (owner[1:] == owner[:-1])
    covered = np.zeros(total, bool)
    if total >= WINDOW:
        key = owner[:total - WINDOW + 1].copy()
        for k in range(WINDOW):
            key = (key ^ codes[k:total - WINDOW + 1 + k]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        starts = np.flatnonzero(owner[:total - WINDOW + 1] == owner[WINDOW - 1:])
        order = starts[np.argsort(key[starts], kind="stable")]
        same = key[order][1:] == key[order][:-1]
        repeated = np.zeros(len(order), bool)
        repeated[1:] |= same
        repeated[:-1] |= same
        for k in range(WINDOW):
            covered[order[repeated] + k] = True
    per_text = lambda flags: np.bincount(owner.astype(np.int64), flags, len(words)).astype(np.int64)
    return {"n_repeat_words": per_text(covered), "n_echo_words": per_text(echo)}


def measure_texts(docs: DataFrame, keys: tuple[str, ...] = ("doc_id",), text: str = "text") -> DataFrame:
    """Counts that quality rules judge, over every whole text.

    Words are runs without ASCII white space. ``n_words``; ``word_chars`` (code
    points in words); ``n_symbols`` (markup and filler symbols); ``n_lines`` and
    ``n_dup_lines`` (lines with a word; those equal to an earlier one);
    ``n_repeat_words`` (words inside five-word windows that occur twice or more
    in the text); ``n_echo_words`` (words equal to the word before). Null and empty texts count 0 everywhere. Windows are compared
    by a 64-bit hash within one text.
    """
    def measure(texts: list[str]) -> dict[str, list]:
        raw = [t.encode() for t in texts]
        words = [r.split() for r in raw]
        lines = [[line for line in t.split("\n") if line.encode().strip()] for t in texts]
        return {
            "n_words": [len(w) for w in words],
            "word_chars": [len(t) - len(r) + sum(map(len, w)) for t, r, w in zip(texts, raw, words)],
            "n_symbols": [int(_SYMBOL_BYTES[np.frombuffer(r, np.uint8)].sum()) for r in raw],
            "n_lines": [len(x) for x in lines],
            "n_dup_lines": [len(x) - len(set(x)) for x in lines],
            **_repetition(words),
        }

    return map_texts(docs, "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_echo_words long",
                     measure, keys, text)


# Rule name to the two counts whose ratio it judges, the side that fails, and the least spread a group is given: groups
# whose documents are nearly alike would otherwise reject documents for a difference of no weight.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", "high", 0.05),
    "word_length": ("word_chars", "n_words", "both", 1.5),
    "repeated_lines": ("n_dup_lines", "n_lines", "high", 0.2),
    "repeated_words": ("n_repeat_words", "n_words", "high", 0.1),
    "doubled_words": ("n_echo_words", "n_words", "high", 0.1),
}
QUARTILES = (0.25, 0.75, 0.5)
# Shares of a text that no source makes usual: what most sources take for too much is too much in all of them.
NEVER_USUAL = {"repeated_lines", "repeated_words", "doubled_words"}


def judge_quality(docs: DataFrame, groups: tuple[str, ...] = ("lang", "source"), doc_id: str = "doc_id", text: str = "text",
                  reach: float = 3.0, full_group: int = 100) -> DataFrame:
    """Judge every document against the usual values of its own language and source.

    Each rule's ratio gets a quantile sketch per group. A document fails a rule
    when its ratio lies more than ``reach`` interquartile spreads outside the
    group's quartiles. The fewer documents a group has below ``full_group``, the
    more its quartiles lean on those of all groups that share its first column
    (the language): n documents count for n / ``full_group`` of the limit. The
    wider quartiles come from merged sketches, so no document is read twice.

    Junk that fills much of a source would stretch its quartiles until they
    excuse it. The upper limit therefore lies no further above the group's
    median than it does in the middle one of all groups, each counting once
    whatever its size; for the shares in NEVER_USUAL, no higher than there.

    Returns the id, the counts of :func:`measure_texts`, and ``failed_rules``
    (names; empty when the document passes). Documents without words have no
    ratios: they enter no sketch and fail ``no_words``. Null group values form
    a group of their own. Each row gives one row, repeated ones too, and an
    empty table none; columns other than the id, text and groups are not read.
    """
    measured = stored(measure_texts(docs, (doc_id, *groups), text))
    ratios = measured.where("n_words > 0").select(
        *[F.col(g).alias(f"group_{g}") for g in groups],
        *[F.try_divide(part, whole).alias(name) for name, (part, whole, _, _) in RULES.items()])
    own = stored(ratios.groupBy(*[f"group_{g}" for g in groups]).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(name).alias(name) for name in RULES]))
    wide = own.groupBy(F.col(f"group_{groups[0]}").alias("wide_group")).agg(
        *[F.kll_merge_agg_double(name).alias(f"wide_{name}") for name in RULES])
    quartiles = F.array(*map(F.lit, QUARTILES))
    own_part = F.least(F.col("n") / full_group, F.lit(1.0))

    def blended(name: str) -> Column:
        pairs = F.arrays_zip(F.kll_sketch_get_quantile_double(name, quartiles).alias("own"),
                             F.kll_sketch_get_quantile_double(f"wide_{name}", quartiles).alias("wide"))
        return F.transform(pairs, lambda q: own_part * q["own"] + (1 - own_part) * q["wide"])

    limits = own.join(wide, F.col(f"group_{groups[0]}").eqNullSafe(F.col("wide_group"))).select(
        *[f"group_{g}" for g in groups], *[blended(name).alias(name) for name in RULES])

    def upper(name: str, quartiles: Column) -> Column:
        return quartiles[1] + reach * F.greatest(quartiles[1] - quartiles[0], F.lit(RULES[name][3]))

    def base(name: str, quartiles: Column) -> Column:
        return F.lit(0.0) if name in NEVER_USUAL else quartiles[2]

    # One value per group, merged as a sketch: there may be a source per web host. Of an even number the stricter middle one counts.
    most = own.select(*[F.kll_sketch_get_quantile_double(name, quartiles).alias(name) for name in RULES]).agg(
        F.count(F.lit(1)).alias("groups"),
        *[F.kll_sketch_agg_double(upper(name, F.col(name)) - base(name, F.col(name))).alias(name) for name in RULES])
    middle = most.where("groups > 0").select(*[F.kll_sketch_get_quantile_double(name, F.lit(0.5)).alias(f"most_{name}") for name in RULES])
    limits = limits.crossJoin(F.broadcast(middle))

    failed = [F.when(F.col("n_words") == 0, F.lit("no_words"))]
    for name, (part, whole, side, least) in RULES.items():
        value, low, high = F.try_divide(part, whole), F.col(name)[0], F.col(name)[1]
        slack = reach * F.greatest(high - low, F.lit(least))
        outside = value > F.least(high + slack, base(name, F.col(name)) + F.col(f"most_{name}"))
        failed.append(F.when(outside | (value < low - slack) if side == "both" else outside, F.lit(name)))
    same_group = [measured[g].eqNullSafe(F.col(f"group_{g}")) for g in groups]
    return measured.join(limits, same_group, "left").select(
        doc_id, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_echo_words",
        F.array_compact(F.array(*failed)).alias("failed_rules"))
