"""Incremental checks: each interview is checked once, when its uuid first arrives.

New export files are read as a stream. Every micro-batch runs through
``foreachBatch``:

1. rows of files that an earlier batch has committed are left out; of the others
   one per uuid stays, and only when the uuid was not seen before;
2. the batch's valid interviews per site and informant role are counted and
   added to the counts of earlier batches, so checks see all interviews so far;
3. the rule checks run on the new rows only;
4. new uuids, counts, issues and the batch's files are written under
   ``batch_id=<n>`` in a fresh attempt folder, and a commit record is written last.

What a batch needs from the past is a table of uuids and a small table of
counts; earlier interviews are never read again. Readers keep only attempts
that have a commit record, and a replayed batch whose commit exists is skipped. Batches
are numbered by their stream, so commits name the stream too: when its
checkpoint folder is lost or replaced, a new stream counts from 0 again, finds
which files are done, and checks the others.
A batch that fails half-way therefore leaves nothing visible, and a rerun over
the same files adds nothing.
"""

from __future__ import annotations

import uuid as _uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc.operators import checks
from fieldqc.operators.prepare import one_row_per_key
from fieldqc.session import ensure_checkpoint_dir
from fieldqc.sources.tables import collect_bounded


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        text = str(exc)
        if "PATH_NOT_FOUND" in text or "Path does not exist" in text or "UNABLE_TO_INFER_SCHEMA" in text:
            return None
        raise


def committed(spark: SparkSession, root: str, table: str) -> DataFrame | None:
    """Rows of ``table`` from committed attempts only."""
    data = _read(spark, f"{root}/{table}")
    marks = _read(spark, f"{root}/commits")
    if data is None or marks is None:
        return None
    ok = marks.select("batch_id", "attempt").distinct()
    return data.join(ok, ["batch_id", "attempt"], "left_semi")


STREAM_ID = "sql.streaming.queryId"
COMMITS = "done boolean, committed_at timestamp, stream string, batch_id long, attempt string"


def with_source_file(stream: DataFrame, name: str = "source_file") -> DataFrame:
    """Add the file each row comes from, with its size and time of change, so that a replaced file counts as new."""
    m = F.col("_metadata")
    return stream.select("*", F.concat_ws("|", m["file_path"], m["file_size"], m["file_modification_time"].cast("double")).alias(name))


def incremental_checks(stream: DataFrame, root: str, rules: DataFrame,
                       with_validity: Callable[[DataFrame], DataFrame], checkpoint: str,
                       trigger_once: bool = True):
    """Start the incremental checking query and return it.

    ``stream`` is a streaming DataFrame of raw interview rows; ``root`` the
    shared folder for seen uuids, counts, logs and commits; ``with_validity``
    adds ``validity`` to a batch of rows; ``checkpoint`` the stream's checkpoint
    location. A column ``source_file``, see :func:`with_source_file`, lets a new
    stream pass over files that an earlier one has checked.
    """
    spark = stream.sparkSession
    rule_rows = collect_bounded(rules, what="check_rules")
    rules_df = spark.createDataFrame(rule_rows, rules.schema)

    def run_batch(batch: DataFrame, batch_id: int) -> None:
        name = spark.sparkContext.getLocalProperty(STREAM_ID)
        if _read(spark, f"{root}/commits") is not None:
            marks = spark.read.schema(COMMITS).parquet(f"{root}/commits")
            if marks.where((F.col("stream") == name) & (F.col("batch_id") == batch_id)).limit(1).count() > 0:
                return
        files = None
        if "source_file" in batch.columns:
            files = batch.select("source_file").distinct()
            done = committed(spark, root, "files")
            if done is not None:
                batch = batch.join(done.select("source_file"), "source_file", "left_anti")
            batch = batch.drop("source_file")
        rows = one_row_per_key(batch, "uuid", order=["export_index", "record_id"])
        seen = committed(spark, root, "seen")
        if seen is not None:
            rows = rows.join(seen.select("uuid"), "uuid", "left_anti")
        ensure_checkpoint_dir(spark)
        rows = with_validity(rows).checkpoint(eager=True)
        valid = rows.where(F.col("validity") == "Okay")

        tag = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(_uuid.uuid4().hex)}

        def append(df: DataFrame, table: str) -> None:
            df.withColumns(tag).write.mode("append").partitionBy("batch_id", "attempt").parquet(f"{root}/{table}")

        counts = checks.site_role_counts(valid)
        append(rows.select("uuid"), "seen")
        append(counts, "site_roles")
        earlier = committed(spark, root, "site_roles")
        if earlier is not None:
            counts = counts.unionByName(earlier.select(*counts.columns))
        log = checks.check_rules(checks.with_site_flags(valid, counts), rules_df, keep=("uuid", "record_id"))
        append(log, "issue_log")
        if files is not None:
            append(files, "files")
        append(spark.createDataFrame([(True, name)], "done boolean, stream string").withColumn("committed_at", F.current_timestamp()), "commits")

    writer = stream.writeStream.foreachBatch(run_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger_once else writer
    return writer.start()
