"""Token counts of documents, kept in a store so that no text is encoded twice."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc.llm.encoder import load_encoder
from fieldqc.llm.texts import map_texts

STORE_SCHEMA = "content string, tokenizer string, n_tokens long"


def tokenizer_digest(vocabulary: str) -> str:
    """Digest of a vocabulary file, so a changed file never reuses old counts."""
    with open(vocabulary, "rb") as f:
        return hashlib.file_digest(f, "sha256").hexdigest()


def count_tokens(docs: DataFrame, vocabulary: str, store: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Count every whole text's tokens: ``doc_id, n_bytes, n_tokens``.

    ``store`` is a Parquet folder of earlier counts, keyed by the digest of the
    content and of the vocabulary file; it need not exist yet. Distinct texts
    missing there are encoded once each and appended, then all rows take their
    count from the store. A run that dies midway appends nothing; one repeated
    afterwards starts where the store stands. Two runs that append the same
    text at once leave two equal rows, of which one is read.

    The content is normalised only as far as no count can change: null becomes
    the empty text, which has 0 tokens. Repeated rows each keep their own
    count; columns other than the id and text are not read.
    """
    spark = docs.sparkSession
    version = tokenizer_digest(vocabulary)
    whole = F.coalesce(docs[text], F.lit(""))
    keyed = docs.select(docs[doc_id].alias("id"), F.octet_length(whole).cast("long").alias("n_bytes"),
                        F.sha2(whole, 256).alias("content"))

    spark.createDataFrame([], STORE_SCHEMA).write.mode("append").parquet(store)

    def known() -> DataFrame:
        return (spark.read.schema(STORE_SCHEMA).parquet(store).where(F.col("tokenizer") == version)
                .groupBy("content").agg(F.first("n_tokens").alias("n_tokens")))

    # Copies merge within each map task before any text is shuffled.
    missing = (docs.select(F.sha2(whole, 256).alias("content"), whole.alias("text"))
               .groupBy("content").agg(F.first("text").alias("text"))
               .join(known(), "content", "left_anti"))

    def count(texts: list[str]) -> dict[str, list]:
        return {"n_tokens": [len(ids) for ids in load_encoder(vocabulary)(texts)]}

    (map_texts(missing, "n_tokens long", count, ("content",))
     .select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(store))
    return keyed.join(known(), "content").select(F.col("id").alias(doc_id), "n_bytes", "n_tokens")
