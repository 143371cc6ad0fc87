"""Jobs that check interview GPS points and route failures to officers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc.operators import spatial as G
from fieldqc.plans.common import dataset_table, tables, validated, with_officer
from fieldqc.session import ensure_checkpoint_dir, output_root
from fieldqc.sources.sinks import write_by_owner

GPS_INPUT = ["uuid", "record_id", "start", "end", "consent", "idp_code", "district_name",
             "geopoint_latitude", "geopoint_longitude", "geopoint_precision", "pt_sample_lat",
             "pt_sample_lon", "distance_to_site"]


def _eligible(spark: SparkSession, folder: str) -> DataFrame:
    t = tables(spark, folder)
    df = with_officer(t, validated(t, t.interviews.select(*GPS_INPUT)))
    return df.where((F.col("consent") == "yes") & (F.col("validity") == "Okay"))


def gps_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Valid, consenting interviews with GPS fix, sample point, distance and officer."""
    return _eligible(spark, folder).select(*G.gps_columns())


def district_point_check(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each interview's point lies outside its sampled district."""
    t = tables(spark, folder)
    return G.check_district(t.interviews, t.district_bounds).select("record_id", "outside")


def find_gps_district(spark: SparkSession, folder: str) -> DataFrame:
    """The district each interview's GPS point really lies in, and whether it is the recorded one."""
    t = tables(spark, folder)
    points = t.interviews.select("record_id", "district_name", "geopoint_longitude", "geopoint_latitude")
    return G.find_district(points, t.district_bounds).select(
        "record_id", "district", "region", G.same_name(F.col("district"), F.col("district_name")).alias("agrees"))


def gps_precision_check(spark: SparkSession, folder: str) -> DataFrame:
    """GPS fixes less precise than 50 metres."""
    return G.check_gps_precision(tables(spark, folder).interviews).select("record_id", "imprecise")


def site_distance_check(spark: SparkSession, folder: str) -> DataFrame:
    """Distance from the GPS fix to the sample point, flagged above 500 metres."""
    return G.check_site_distance(tables(spark, folder).interviews).select("record_id", "metres", "too_far")


def spatial_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Three verdicts per extracted interview; failing rows written per officer."""
    t = tables(spark, folder)
    df = G.check_site_distance(G.check_gps_precision(G.check_district(_eligible(spark, folder), t.district_bounds)))
    out = G.spatial_verdicts(df).select("record_id", "officer", "sv1", "sv2", "sv3", "tot_issues")
    ensure_checkpoint_dir(spark)
    out = out.checkpoint(eager=True)
    path = f"{output_root(spark)}/{dataset_table('spatial_failures', folder)}"
    write_by_owner(out.where(F.col("tot_issues") > 0), path, one_file=True)
    return out
