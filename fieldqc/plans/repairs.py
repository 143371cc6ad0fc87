"""Jobs that repair, normalise and impute answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldqc import presets as P
from fieldqc.functions import col_of
from fieldqc.operators import repair as R
from fieldqc.plans.common import tables


def _interviews(spark: SparkSession, folder: str) -> DataFrame:
    return tables(spark, folder).interviews


def ordered_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """The project's ordered automatic repairs over every interview row."""
    return R.apply_repairs(_interviews(spark, folder), R.ORDERED_REPAIRS)


def repair_item_scale(spark: SparkSession, folder: str) -> DataFrame:
    """The 'no items' answer made to agree with the seven item answers."""
    df = R.repair_item_scale(_interviews(spark, folder))
    return df.select("record_id", F.col("none").alias("none_fixed"))


def repair_water_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Water sources cleared at sites reporting none."""
    df = R.repair_water_sources(_interviews(spark, folder))
    return df.select("record_id", F.col("water_sources_primary").alias("primary"),
                     F.col("water_sources_domestic").alias("domestic"))


def exclusive_treatment_choice(spark: SparkSession, folder: str) -> DataFrame:
    """Water treatment answers consistent with a share of none or unknown."""
    df = R.enforce_exclusive_choice(R.repair_treatment_proportion(_interviews(spark, folder)))
    p = "water_treatment_methods"
    return df.select("record_id", F.col("water_treatment_proportion").alias("proportion"),
                     F.col(p).alias("methods"), F.col(f"{p}_other").alias("methods_other"),
                     col_of(f"{p}__boiling").alias("boiling"), col_of(f"{p}__aquatabs").alias("aquatabs"),
                     col_of(f"{p}__do_not_treat").alias("do_not_treat"))


def null_water_shares_unless_total(spark: SparkSession, folder: str) -> DataFrame:
    """Water-collection shares discarded when their stored total is not 100."""
    df = R.null_unless_total(_interviews(spark, folder))
    return df.select("record_id", *[F.col(f"{g}_collect_water").alias(g) for g in P.WATER_GROUPS],
                     F.col("water_collection_check").alias("collection_check"))


def keep_access_time_if_positive(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's water access time kept only if the group collects water."""
    df = R.keep_if_positive(R.null_unless_total(_interviews(spark, folder)))
    return df.select("record_id", *[F.col(f"water_access_time_{g}").alias(f"time_{g}") for g in P.WATER_GROUPS])


def repair_health_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Health scale answers aligned with ticked health problems."""
    df = R.repair_health_answers(_interviews(spark, folder))
    return df.select("record_id", *[f"{s}_{f}" for s in P.HEALTH_SEXES
                                    for f in ("sickness", "wounds", "mental_health")])


def repair_food_access(spark: SparkSession, folder: str) -> DataFrame:
    """Food access and its distance band made to agree."""
    df = R.repair_food_access(_interviews(spark, folder))
    return df.select("record_id", F.col("foodsecurity_access").alias("access"),
                     F.col("foodsecurity_access_distance_min").alias("distance"))


def repair_handwashing(spark: SparkSession, folder: str) -> DataFrame:
    """Handwashing answer made to agree with the number of bathing facilities."""
    from fieldqc.operators.prepare import row_total

    df = R.repair_handwashing(_interviews(spark, folder))
    return df.select("record_id", row_total(R.BATHING).cast("int").alias("bathing"),
                     F.col("hygiene_handwashingfacilities").alias("handwashing"))


def backfill_dummies(spark: SparkSession, folder: str) -> DataFrame:
    """Choice columns filled with 0 where the multi-select was answered."""
    raw = _interviews(spark, folder)
    df = R.backfill_dummies(raw)
    dummies = [d for p in P.MULTISELECT_PARENTS if p in raw.columns for d in R.dummy_columns(raw, p)]
    pairs = [F.struct(F.lit(d).alias("question"), col_of(d).cast("int").alias("value")) for d in dummies]
    return df.select("record_id", F.inline(F.array(*pairs)))


def null_sentinels(spark: SparkSession, folder: str) -> DataFrame:
    """999 nulled in numeric answers; the number of cells nulled per row."""
    df = R.null_sentinels(_interviews(spark, folder), count_col="nulled")
    return df.select("record_id", "nulled", F.col("cccm_populationestimates_individuals").alias("individuals"))


def normalize_shelter_shares_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Shelter shares as whole percentages summing exactly to 100."""
    df = R.normalize_shares_exact(_interviews(spark, folder), P.SHELTER_SHARES_EXACT)
    return df.select("record_id", *P.SHELTER_SHARES_EXACT, F.col("total").cast("int").alias("total"))


def normalize_shelter_shares(spark: SparkSession, folder: str) -> DataFrame:
    """Shelter shares rescaled by plain rounding where the stored total is off."""
    df = R.normalize_shares(_interviews(spark, folder), P.SHELTER_SHARES)
    return df.select("record_id", *P.SHELTER_SHARES, F.col("total").cast("int").alias("total"))


def apply_skip_logic(spark: SparkSession, folder: str) -> DataFrame:
    """Cells blanked by the skip rules, with the rule that blanked each."""
    t = tables(spark, folder)
    df = R.apply_skip_logic(t.interviews, t.skip_rules, track="_skipped")
    return df.select("record_id", F.inline("_skipped"))


def impute_individuals_by_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Implausible population counts replaced by families times 5.4."""
    df = R.impute_by_ratio(_interviews(spark, folder), out="individuals_calc")
    return df.select("record_id", "individuals_calc")


def rescale_age_sex_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Age and sex group counts scaled to the reported number of individuals."""
    df = R.rescale_parts(_interviews(spark, folder))
    return df.select("record_id", F.col("number_of_men").alias("men"), F.col("number_of_women").alias("women"),
                     F.col("number_of_boys_5").alias("boys_5"), F.col("number_of_girls_5").alias("girls_5"),
                     F.col("total").cast("int").alias("total"))
