"""Jobs that follow committees from one Games to the next: title streaks and medal forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.operators.relations import medal_awards
from podium.plans.tables import sql_over_clean_tables
from podium.sources.parquet import RawTables

#: How much an edition counts in a forecast, compared with the edition after it.
EDITION_WEIGHT = 0.7


def title_streaks(results: DataFrame) -> DataFrame:
    """Runs of two or more successive editions of an event that one committee won.

    Only years in which somebody won the event are editions of it, so a year without it breaks no
    run.  A shared title counts for each holder.
    """
    event = ["type", "discipline", "event"]
    titles = medal_awards(results).where(
        "medal = 'Gold' and year is not null and noc is not null").select(*event, "noc", "year")
    # Awards are distinct, so an event has at most one row per year and committee.
    edition = F.dense_rank().over(Window.partitionBy(*event).orderBy("year"))
    title = F.row_number().over(Window.partitionBy(*event, "noc").orderBy("year"))
    # Inside a run both numbers grow by one, so their difference names the run.
    return (titles.withColumn("_edition", edition).withColumn("_run", F.col("_edition") - title)
            .groupBy(*event, "noc", "_run")
            .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"),
                 F.count("*").alias("titles"))
            .where("titles > 1").drop("_run"))


def medal_forecast(results: DataFrame, weight: float = EDITION_WEIGHT) -> DataFrame:
    """Each committee's awards at the latest Summer Games, a forecast of them, and the next one.

    A forecast is the mean of a committee's awards over all earlier editions, each weighing
    ``weight`` times as much as the one after it; editions without an award count as 0.
    """
    counts = (medal_awards(results)
              .where("type = 'Summer' and year is not null and noc is not null")
              .groupBy("noc", "year").agg(F.count("*").alias("awards")))
    # Years have four digits, so this list is short at any size.
    years = sorted(row["year"] for row in counts.select("year").distinct().collect())
    editions_ago = len(years) - F.array_position(F.lit(years or [0]), F.col("year"))

    def forecast(known_from: int):
        known = F.when(editions_ago >= known_from,
                       F.col("awards") * F.pow(F.lit(weight), editions_ago - known_from))
        total = sum(weight ** n for n in range(len(years) - known_from))
        return F.coalesce(F.sum(known), F.lit(0.0)) / F.lit(total or 1.0)

    latest = F.sum(F.when(editions_ago == 0, F.col("awards")))
    return counts.groupBy("noc").agg(
        F.coalesce(latest, F.lit(0)).alias("actual_awards"),
        forecast(1).alias("forecast_awards"), forecast(0).alias("next_awards"))


def run_title_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return title_streaks(RawTables(spark, source_dir).results)


def run_medal_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return medal_forecast(RawTables(spark, source_dir).results)


# The expected streaks in SQL: a title starts a streak if its holder lacks the edition before.
TITLE_STREAKS_SQL = sql_over_clean_tables("""
, titles AS (SELECT DISTINCT type, discipline, event, noc, year FROM awards
             WHERE medal = 'Gold' AND year IS NOT NULL AND noc IS NOT NULL),
editions AS (SELECT *, lag(year) OVER (PARTITION BY type, discipline, event ORDER BY year) AS before
             FROM (SELECT DISTINCT type, discipline, event, year FROM titles)),
held AS (SELECT t.*, e.before IS NOT DISTINCT FROM lag(t.year) OVER (
             PARTITION BY t.type, t.discipline, t.event, t.noc ORDER BY t.year) AS goes_on
         FROM titles t JOIN editions e ON t.type = e.type AND t.event = e.event
          AND t.discipline IS NOT DISTINCT FROM e.discipline AND t.year = e.year),
numbered AS (SELECT *, sum(CASE WHEN goes_on THEN 0 ELSE 1 END) OVER (
             PARTITION BY type, discipline, event, noc ORDER BY year) AS streak FROM held)
SELECT type, discipline, event, noc, min(year) AS first_year, max(year) AS last_year,
       count(*) AS titles
FROM numbered GROUP BY type, discipline, event, noc, streak HAVING count(*) > 1
""")
