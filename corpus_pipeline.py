"""From raw documents to packed training sequences, in five stages over the whole corpus.

Each stage takes ``(spark, docs, folder)`` and works on every row its
predecessor kept. Stages that filter or clean return the columns of
``documents``; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldqc.llm import jobs
from fieldqc.session import run_path
from fieldqc.sources.tables import read_table

STAGES = [
    ("quality rules", jobs.keep_good_documents),
    ("near copies", jobs.keep_one_of_near_copies),
    ("benchmark decontamination", jobs.drop_leaked_documents),
    ("personal data", jobs.sanitise_documents),
    ("best-fit packing", jobs.pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each written to shared storage and read again for the next."""
    docs = read_table(spark, folder, "documents")
    target = run_path(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{target}/stage={number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
