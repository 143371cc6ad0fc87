"""The landed survey tables.

A folder holds one Parquet dataset per table. Growing tables (interviews,
audit events, logs, the sampling frame) are read lazily so that filters and
column pruning reach the scan. Configuration tables (form, rules, officer
areas, district shapes) are small by nature; :func:`broadcast_bounded`
broadcasts them only after checking their row count and size.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROWING = ("interviews", "audit_events", "cleaning_log", "deletion_log",
           "validity_overrides", "site_frame")
CONFIG = ("officer_areas", "district_bounds", "skip_rules", "check_rules",
          "form_questions", "form_choices")

# Largest configuration table the jobs will broadcast or collect.
CONFIG_ROW_LIMIT = 100_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Largest serialized size of a table the jobs will broadcast.
BROADCAST_BYTE_LIMIT = 64 << 20


def broadcast_bounded(df: DataFrame, limit: int = CONFIG_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast ``df`` if it has at most ``limit`` rows and ``max_bytes`` of data.

    One job reads at most ``limit + 1`` rows and sums their JSON size (an
    upper bound on the broadcast size for the nested shapes and lists these
    tables hold). A larger table is left to the planner's shuffle join.
    """
    size = F.octet_length(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])))
    row = df.limit(limit + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(size).alias("b")).first()
    return F.broadcast(df) if row["n"] <= limit and (row["b"] or 0) <= max_bytes else df


def collect_bounded(df: DataFrame, limit: int = CONFIG_ROW_LIMIT, what: str = "table") -> list:
    """Collect a configuration table, refusing one that is not small."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} has more than {limit} rows; it is not configuration")
    return rows


class SurveyTables:
    """Lazy handles on the tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def interviews(self) -> DataFrame:
        return self.table("interviews")

    @cached_property
    def audit_events(self) -> DataFrame:
        return self.table("audit_events")

    @cached_property
    def cleaning_log(self) -> DataFrame:
        return self.table("cleaning_log")

    @cached_property
    def deletion_log(self) -> DataFrame:
        return self.table("deletion_log")

    @cached_property
    def validity_overrides(self) -> DataFrame:
        return self.table("validity_overrides")

    @cached_property
    def site_frame(self) -> DataFrame:
        return self.table("site_frame")

    @cached_property
    def officer_areas(self) -> DataFrame:
        return self.table("officer_areas")

    @cached_property
    def district_bounds(self) -> DataFrame:
        return self.table("district_bounds")

    @cached_property
    def skip_rules(self) -> DataFrame:
        return self.table("skip_rules")

    @cached_property
    def check_rules(self) -> DataFrame:
        return self.table("check_rules")

    @cached_property
    def form_questions(self) -> DataFrame:
        return self.table("form_questions")

    @cached_property
    def form_choices(self) -> DataFrame:
        return self.table("form_choices")
