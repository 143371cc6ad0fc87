"""Corpus jobs over the tables of one folder; each takes ``(spark, folder)``.

The operators return texts, places and counts. These jobs apply them to whole
tables and add compact digests of the results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc.llm import (
    language_model, leaks, licences, near_copies, packing, page_text, private, quality, ranked_search, repeats, sharding, token_counts)
from fieldqc.llm.encoder import vocabulary_path
from fieldqc.session import run_path
from fieldqc.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
DOCUMENT_END = 2
SHARDS = 8
TOKEN_STORE_CONF = "spark.fieldqc.tokenStore"


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Text counts per document, a plain verdict on length and repetition, and the adaptive rules' verdict."""
    judged = quality.judge_quality(read_table(spark, folder, "documents"))
    base_failed = F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.size("failed_rules") == 0)).alias("kept"), F.concat_ws(",", "failed_rules").alias("failed_rules"))


def corpus_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight contiguous shards of near-equal bytes, one byte more per text for its separator."""
    docs = read_table(spark, folder, "documents")
    whole = F.coalesce("text", F.lit(""))
    sizes = docs.select("doc_id", (F.octet_length(whole) + 1).cast("long").alias("size"), F.crc32(whole).alias("text_crc32"))
    return sharding.shard_by_bytes(sizes, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024."""
    return pack_documents(spark, read_table(spark, folder, "documents"), folder)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds one sequence.

    Counts are kept in the folder that ``spark.fieldqc.tokenStore`` names, or
    in a new one per run when that is not set.
    """
    store = spark.conf.get(TOKEN_STORE_CONF, None) or run_path(spark, "token_counts")
    counted = token_counts.count_tokens(read_table(spark, folder, "documents"), vocabulary_path(VOCABULARY), store)
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


# The notices that the licence digest counts; all others only add labels.
COUNTED_NOTICES = ("under the mit license", "apache license version 2", "cc by nc")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices per document: how many, first and last place, labels, and how freely the text may be used."""
    found = licences.scan_licences(read_table(spark, folder, "documents"))
    counted = F.filter("notices", lambda n: n["phrase"].isin(*COUNTED_NOTICES))
    words = F.col("counted.word")
    labels = F.array_sort(F.array_distinct(F.transform("counted", lambda n: F.element_at(
        F.create_map(*[F.lit(x) for p in COUNTED_NOTICES for x in (p, licences.NOTICES[p])]), n["phrase"]))))
    return found.withColumn("counted", counted).select(
        "doc_id", "n_words", F.size("counted").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        F.concat_ws(",", labels).alias("base_labels"), F.concat_ws(",", "labels").alias("labels"),
        F.col("freedom").alias("score"))


# What tells one row of the pipeline from another: ids may be null or shared by different texts.
ROW = "__row"


def _told_apart(docs: DataFrame) -> DataFrame:
    """The documents with a key that only rows equal in every column share; it sorts by id, null ids last."""
    doc_id = F.col("doc_id")
    # Hashes pass over nulls, so each column also says whether it is one.
    whole = F.xxhash64(*[part for c in docs.columns for part in (docs[c].isNull(), docs[c])])
    return docs.withColumn(ROW, F.struct(doc_id.isNull().alias("no_id"), doc_id.alias("id"), whole.alias("content")))


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass every adaptive quality rule. Each row is judged by itself, with a null or shared id too."""
    rows = _told_apart(docs)
    passed = quality.judge_quality(rows, doc_id=ROW).where(F.size("failed_rules") == 0)
    return rows.join(passed.select(ROW), ROW, "left_semi").select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near copies, once; null ids come last. Texts without words are nobody's copy and stay."""
    rows = _told_apart(docs)
    first = near_copies.group_near_copies(rows, doc_id=ROW).where((F.col(ROW) == F.col("group_id")) & (F.col("n_grams") > 0)).select(ROW)
    has_words = F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    kept = rows.where(has_words).join(first, ROW, "left_semi").dropDuplicates([ROW])
    return kept.unionByName(rows.where(~has_words)).select(docs.columns)


def drop_leaked_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of the folder's benchmark. Each row is judged by itself, with a null or shared id too."""
    rows = _told_apart(docs)
    found = leaks.find_leaks(rows, read_table(spark, folder, "benchmark"), doc_id=ROW).where(F.size("hits") > 0)
    return rows.join(found.select(ROW), ROW, "left_anti").select(docs.columns)


def sanitise_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with personal data generalised or removed from their texts."""
    return private.sanitise(_told_apart(docs), doc_id=ROW).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens packed into sequences."""
    pieces = packing.cut_documents(docs, vocabulary_path(VOCABULARY), SEQUENCE_TOKENS, DOCUMENT_END)
    return packing.pack_pieces(pieces, SEQUENCE_TOKENS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that stand in a ten-word passage of the benchmark, and the items they come from."""
    found = leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    n_hit = leaks.covered_words(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data per document: counts by kind, where each stands, and the terms that disclose it."""
    found = private.find_private(read_table(spark, folder, "documents"))

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, private.PATTERNS), F.sha2(joined(F.col("entities")), 256).alias("base_sha256"),
                        joined(F.concat("entities", "terms")).alias("spans"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text and its length for every web page."""
    return page_text.extract_main_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by near copies, each named by its smallest document id."""
    return near_copies.group_near_copies(read_table(spark, folder, "documents")).select(
        "doc_id", F.col("n_grams").alias("n_shingles"), F.col("group_id").alias("component_id"), "n_links")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document without the 200-byte passages that stand anywhere else too."""
    return repeats.find_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"]).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return ranked_search.search_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 20)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log probability of every document under a language model learnt from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    return language_model.score_texts(read_table(spark, folder, "documents"), held_out)
