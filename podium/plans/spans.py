"""Distinct athletes over any span of years, from one small saved summary per year.

A summary is a HyperLogLog sketch of the year's athletes, of the same size however many took part.
Sketches of several years merge into the sketch of all their athletes, so the results are read
once and never again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.relations import filter_non_youth
from podium.sources.parquet import RawTables, materialize, shared_work_dir

#: Binary logarithm of a sketch's registers: 16 KB a year, for a standard error below 1 %.
SKETCH_SIZE = 14


def year_summaries(results: DataFrame) -> DataFrame:
    """One sketch of participating athletes per year: (year, athletes)."""
    return filter_non_youth(results).where("year is not null").groupBy("year").agg(
        F.hll_sketch_agg("athlete_id", F.lit(SKETCH_SIZE)).alias("athletes"))


def participation_by_year_span(summaries: DataFrame) -> DataFrame:
    """The estimated distinct athletes of every span: (first_year, last_year, approx_athlete_count).

    A year has four digits, so the list of years is short whatever the results hold.
    """
    years = sorted(row["year"] for row in summaries.select("year").collect())
    starts = F.filter(F.lit(years).cast("array<int>"), lambda first: first <= F.col("year"))
    so_far = (Window.partitionBy("first_year").orderBy("year")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return summaries.withColumn("first_year", F.explode(starts)).select(
        "first_year", F.col("year").alias("last_year"),
        F.hll_sketch_estimate(F.hll_union_agg("athletes").over(so_far)).cast("double")
        .alias("approx_athlete_count"))


def run_participation_by_year_span(spark: SparkSession, source_dir: str) -> DataFrame:
    """Save the yearly summaries in the shared work folder and answer all spans from them."""
    summaries = materialize(year_summaries(RawTables(spark, source_dir).results),
                            shared_work_dir(spark, "year-summaries"))
    return participation_by_year_span(summaries)
