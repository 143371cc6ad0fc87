"""Session settings and shared storage locations.

Jobs never choose machine-local scratch space: lineage cuts and job outputs go
to the shared folder the cluster names in ``spark.checkpoint.dir`` (or an
explicit output folder in ``spark.fieldqc.outputDir``).
"""

from __future__ import annotations

import datetime as _dt
import uuid as _uuid

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.fieldqc.outputDir"


def build_session(master: str | None = None, app_name: str = "fieldqc",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    UTC session time, ANSI mode left on (every cast that may fail is a
    ``try_`` cast), adaptive execution with skew-join splitting, and no web UI.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key in ("spark.sql.session.timeZone",):
        spark.conf.set(key, conf[key])
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error when none is set."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No shared folder: set spark.checkpoint.dir to a folder every executor can reach")
    return path.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/lineage")


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their tables."""
    path = spark.conf.get(OUTPUT_DIR_CONF, None)
    return path.rstrip("/") if path else shared_dir(spark) + "/fieldqc-output"


def new_run_id() -> str:
    """A fresh run id: UTC time plus a random suffix, so no run overwrites another."""
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{now}-{_uuid.uuid4().hex[:8]}"


def run_path(spark: SparkSession, table: str, run_id: str | None = None) -> str:
    """A new folder for one run's copy of ``table``."""
    return f"{output_root(spark)}/{table}/run={run_id or new_run_id()}"
