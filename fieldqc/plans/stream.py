"""The incremental checking job over landed export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc.operators import timing
from fieldqc.plans.common import dataset_table, tables
from fieldqc.session import output_root, shared_dir
from fieldqc.streaming import committed, incremental_checks, with_source_file


def wall_validity(df: DataFrame) -> DataFrame:
    """Validity from rounded wall-clock minutes, for rows that arrive without a trail."""
    m = F.bround(timing.minutes_between(F.col("start"), F.col("end")), 0)
    check = timing.duration_check(m)
    return df.withColumn("validity", F.when(check == "Okay", F.lit("Okay")).otherwise(F.lit("invalid")))


def incremental_checks_stream(spark: SparkSession, folder: str, files_per_batch: int = 1000) -> DataFrame:
    """Check each interview once when its uuid first appears; return the accumulated issue log.

    The files of the interview table are the stream, be it one file or a folder
    of parts that grows. Site counts cover all interviews seen so far.
    Rerunning over the same files adds nothing.
    """
    t = tables(spark, folder)
    schema = t.interviews.schema
    # Written as a pattern, the path may name a single file as well as a folder.
    table = f"{t.folder}/interviews.parque[t]"
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch).parquet(table)
    root = f"{output_root(spark)}/{dataset_table('incremental', folder)}"
    checkpoint = f"{shared_dir(spark)}/streams/{dataset_table('incremental', folder)}"
    query = incremental_checks(with_source_file(stream), root, t.check_rules, wall_validity, checkpoint)
    query.awaitTermination()
    log = committed(spark, root, "issue_log")
    if log is None:
        return spark.createDataFrame([], "uuid string, record_id long, check_id string, question string, "
                                         "old_value string, issue string, batch_id long")
    return log.select("uuid", "record_id", "check_id", "question", "old_value", "issue", "batch_id")
