"""Progress reports: counts per answer, per site and per role.

All counts are of distinct submissions (``record_id``); re-exported copies
count once. Counting is done in two steps, first per (group, record_id) and
then per group, so a site holding a large share of interviews is reduced by
map-side partial aggregation before any shuffle on the site alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldqc.functions import site_code


def frequency(df: DataFrame, column: str) -> DataFrame:
    """Rows per non-null value of ``column``: ``value, n``."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n")))


def with_site(df: DataFrame, code_col: str = "idp_code", out: str = "site") -> DataFrame:
    return df.withColumn(out, site_code(F.col(code_col)))


def valid_counts(df: DataFrame, keys: list[str], valid: str = "Okay") -> DataFrame:
    """Distinct valid submissions per group of ``keys`` (null is a group value)."""
    ok = df.where(F.col("validity") == valid)
    per_record = ok.select(*keys, "record_id").distinct()
    return per_record.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def oversampled_sites(df: DataFrame, limit: int = 4) -> DataFrame:
    """Sites with more than ``limit`` valid submissions: ``site, valid_count``."""
    counts = valid_counts(with_site(df).where(F.col("site").isNotNull()), ["site"])
    return counts.where(F.col("n") > limit).select("site", F.col("n").alias("valid_count"))


ROLE_KEYS = ["localisation_region", "district_name", "site", "ki_role"]


def role_counts(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Valid submissions per region, district, site and informant role."""
    return valid_counts(with_site(df), keys or ROLE_KEYS)


def repeated_roles(df: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Groups of :func:`role_counts` with more than one valid submission."""
    return role_counts(df, keys).where(F.col("n") > 1)


def collection_progress(df: DataFrame, frame: DataFrame) -> DataFrame:
    """Per frame site: collected, accepted, deleted and remaining interviews.

    ``df`` carries ``validity``. Sites match on the canonical site code on
    both sides. Unvisited sites get zeros; ``remaining`` is
    ``sample_size - accepted`` and may be negative; interviews at sites
    outside the frame are left out.
    """
    per_record = (with_site(df).where(F.col("site").isNotNull())
                  .groupBy("site", "record_id")
                  .agg(F.max(F.col("validity") == "Okay").alias("ok"),
                       F.max(F.col("validity") == "invalid").alias("bad")))
    per_site = per_record.groupBy("site").agg(
        F.count(F.lit(1)).alias("collected_data"),
        F.count_if(F.coalesce(F.col("ok"), F.lit(False))).alias("accepted"),
        F.count_if(F.coalesce(F.col("bad"), F.lit(False))).alias("deleted"))
    f = frame.select("idp_code", "sample_size", site_code(F.col("idp_code")).alias("site"))
    out = f.join(per_site, "site", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "idp_code", "sample_size",
        F.coalesce("collected_data", zero).alias("collected_data"),
        F.coalesce("accepted", zero).alias("accepted"),
        F.coalesce("deleted", zero).alias("deleted"),
        (F.col("sample_size").cast("long") - F.coalesce("accepted", zero)).alias("remaining"))
