"""Estimate the heights and weights that biographies lack from those of other athletes.

Everything is learned from sums per sex and per discipline, from which each athlete's own figures are
taken out again.  So measured athletes get honest estimates too, and these show how good the method is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.relations import participations
from podium.plans.athletes import one_bio_per_athlete
from podium.sources.parquet import RawTables

#: A discipline's mean counts like this many athletes less than its own number.
SHRINKING = 25


def _known(value: Column) -> Column:
    return F.coalesce(value, F.lit(0.0))


def _ratio(above: Column, below: Column) -> Column:
    """``above`` / ``below``, NULL where ``below`` is not clearly above zero."""
    return F.when(below > 1e-9, above / below)


def main_disciplines(results: DataFrame) -> DataFrame:
    """The discipline each athlete took part in most often: (athlete_id, discipline)."""
    counts = participations(results).where("discipline is not null").groupBy(
        "athlete_id", "discipline").agg(F.count("*").alias("n"))
    return counts.groupBy("athlete_id").agg(
        F.min(F.struct(-F.col("n"), "discipline"))["discipline"].alias("discipline"))


def estimate_measurements(results: DataFrame, bios: DataFrame, raw_bios: DataFrame) -> DataFrame:
    """Measured and estimated height and weight of every athlete.

    The height estimate is the mean of the athlete's sex, moved towards that of the main discipline the
    more athletes it has.  The weight estimate follows from the height, measured or else estimated, by
    the straight line that fits the athlete's sex best.  An athlete's own height has no part in its
    height estimate, nor its own weight in its weight estimate.  Athletes whose rows disagree on the sex, or
    give none, form a group of their own; where others have no figures, estimates are NULL.
    """
    sexes = raw_bios.groupBy("athlete_id").agg(
        F.when(F.min("Sex") == F.max("Sex"), F.min("Sex")).alias("sex"))
    athletes = (one_bio_per_athlete(bios).select("athlete_id", "height_cm", "weight_kg")
                .join(sexes, "athlete_id").join(main_disciplines(results), "athlete_id", "left"))
    h, w = F.col("height_cm"), F.col("weight_kg")
    both = h.isNotNull() & w.isNotNull()
    by_sex = athletes.groupBy(F.col("sex").alias("_sex")).agg(
        F.count(h).cast("double").alias("n_h"), _known(F.sum(h)).alias("sum_h"),
        F.count_if(both).cast("double").alias("n"),
        *[_known(F.sum(F.when(both, part))).alias(name) for name, part in
          (("h", h), ("w", w), ("hh", h * h), ("hw", h * w))])
    by_discipline = athletes.where("discipline is not null").groupBy(
        F.col("sex").alias("_own_sex"), F.col("discipline").alias("_discipline")).agg(
        F.count(h).cast("double").alias("n_d"), _known(F.sum(h)).alias("sum_d"))
    rows = (athletes.join(by_sex, F.col("sex").eqNullSafe(F.col("_sex")))
            .join(by_discipline, F.col("sex").eqNullSafe(F.col("_own_sex"))
                  & (F.col("discipline") == F.col("_discipline")), "left"))

    own = F.when(h.isNotNull(), 1.0).otherwise(0.0)
    mean = _ratio(F.col("sum_h") - _known(h), F.col("n_h") - own)
    n_d = F.when(F.col("n_d").isNull(), 0.0).otherwise(F.col("n_d") - own)
    sum_d = F.when(F.col("n_d").isNull(), 0.0).otherwise(F.col("sum_d") - _known(h))
    height = (sum_d + SHRINKING * mean) / (n_d + SHRINKING)

    def others(name: str, part: Column) -> Column:
        return F.col(name) - F.when(both, part).otherwise(0.0)

    n = others("n", F.lit(1.0))
    rows = rows.withColumn("estimated_height_cm", height).select(
        "athlete_id", "height_cm", "weight_kg", "estimated_height_cm", n.alias("n"),
        _ratio(others("h", h), n).alias("mean_h"), _ratio(others("w", w), n).alias("mean_w"),
        _ratio(others("hh", h * h), n).alias("mean_hh"), _ratio(others("hw", h * w), n).alias("mean_hw"))
    slope = F.coalesce(_ratio(F.col("mean_hw") - F.col("mean_h") * F.col("mean_w"),
                              F.col("mean_hh") - F.col("mean_h") * F.col("mean_h")), F.lit(0.0))
    height = F.coalesce("height_cm", "estimated_height_cm", "mean_h")
    return rows.select("athlete_id", "height_cm", "weight_kg", "estimated_height_cm",
                       (F.col("mean_w") + slope * (height - F.col("mean_h")))
                       .alias("estimated_weight_kg"))


def run_estimate_measurements(spark: SparkSession, source_dir: str) -> DataFrame:
    """Heights and weights of all athletes, measured and estimated."""
    raw = RawTables(spark, source_dir)
    return estimate_measurements(raw.results, raw.bios, raw.raw_bios)
