"""The seven reports and the full tables behind their top-k lists.

Every report takes the clean ``results`` and ``bios`` tables, so it runs the
same on freshly cleaned data, a saved Parquet copy or a database scan.  The
``run_*`` functions take ``(spark, source_dir)`` and clean the raw tables of
that folder first.

Scale notes.  Where a report pairs results with biographies, it first reduces
the results side to one row per athlete (count of medal lines, count of
participations) with a partial aggregation, and only then joins.  The join is
therefore between two tables with about one row per athlete, and no athlete,
however many result lines it has, can skew it.  Weighted means are computed
from per-athlete weights and sums, which is the same arithmetic as averaging
over every (biography, participation) pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.ranking import sort_by_measure, top_k
from podium.operators.relations import (
    filter_measured,
    filter_medalled,
    filter_non_youth,
    medal_awards,
    participating_athletes,
    participations,
)
from podium.plans.tables import sql_over_clean_tables
from podium.sources.parquet import RawTables

# ---------------------------------------------------------------- medals


def medal_counts_all_countries(results: DataFrame) -> DataFrame:
    """Awards per committee code, every code with an award, largest first."""
    counts = medal_awards(results).groupBy("noc").agg(F.count("medal").alias("total_medals"))
    return sort_by_measure(counts, "total_medals", ["noc"])


def medals_by_country(results: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` committees with the most medal awards (a crew's medal counts once)."""
    counts = medal_awards(results).groupBy("noc").agg(F.count("medal").alias("total_medals"))
    return top_k(counts, "total_medals", k, ["noc"])


def medals_by_discipline(results: DataFrame) -> DataFrame:
    """Awards per discipline for every discipline that has any, largest first."""
    counts = (medal_awards(results).groupBy("discipline")
              .agg(F.count("medal").alias("total_medals")))
    return sort_by_measure(counts, "total_medals", ["discipline"])


# ---------------------------------------------------------------- birthplaces


def birth_country_counts(bios: DataFrame) -> DataFrame:
    """Biography rows per parsed birth country; ``''`` (unparsed) and NULL are groups."""
    counts = bios.groupBy("born_country").agg(F.count(F.lit(1)).alias("athlete_count"))
    return sort_by_measure(counts, "athlete_count", ["born_country"])


def athletes_by_birth_country(bios: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` birth countries with the most biography rows."""
    counts = bios.groupBy("born_country").agg(F.count(F.lit(1)).alias("athlete_count"))
    return top_k(counts, "athlete_count", k, ["born_country"])


# ---------------------------------------------------------------- athletes


def medal_rows_by_athlete(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Medal lines per (athlete_id, biography name), youth events and repeats included.

    Counts the pairs of a medal line and a biography row of the same athlete,
    so a repeated biography doubles the count and lines without a biography
    drop out.  Medal lines are first counted per athlete (partial aggregation,
    so an athlete with a huge number of lines costs one row), then joined.
    """
    per_athlete = (filter_medalled(results).groupBy("athlete_id")
                   .agg(F.count(F.lit(1)).alias("_medal_rows")))
    names = bios.select("athlete_id", "name")
    counts = (per_athlete.join(names, "athlete_id", "inner")
              .groupBy("athlete_id", "name")
              .agg(F.sum("_medal_rows").alias("medal_count")))
    return sort_by_measure(counts, "medal_count", ["athlete_id", "name"])


def top_athletes(results: DataFrame, bios: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` athletes with the most medal lines, by name; namesakes stay apart."""
    ranked = top_k(medal_rows_by_athlete(results, bios), "medal_count", k, ["athlete_id", "name"])
    return ranked.select("name", "medal_count")


# ---------------------------------------------------------------- physique


def _weighted_physique(results: DataFrame, bios: DataFrame, group: str) -> DataFrame:
    weights = participations(results).groupBy("athlete_id").agg(F.count(F.lit(1)).alias("_n"))
    measured = filter_measured(bios).select("athlete_id", group, "height_cm", "weight_kg")
    n = F.col("_n")
    return (measured.join(weights, "athlete_id", "inner")
            .groupBy(group)
            .agg((F.sum(F.col("height_cm") * n) / F.sum(n)).alias("avg_height"),
                 (F.sum(F.col("weight_kg") * n) / F.sum(n)).alias("avg_weight")))


def physique_all_birth_countries(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Participation-weighted mean height and weight for every birth country.

    Each measured biography row counts once per participation of its athlete
    (a repeated biography row counts again).
    """
    return sort_by_measure(_weighted_physique(results, bios, "born_country"),
                           "avg_height", ["born_country"])


def physique_by_birth_country(results: DataFrame, bios: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` birth countries with the highest participation-weighted mean height."""
    return top_k(_weighted_physique(results, bios, "born_country"),
                 "avg_height", k, ["born_country"])


# ---------------------------------------------------------------- participation


def participation_by_country(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Distinct participating athletes per biography ``NOC`` value, largest first.

    Multi-country values stay one group.  The biographies are semi-joined with
    the distinct participating ids, then counted distinct per value.
    """
    athletes = participating_athletes(results)
    counts = (bios.select("athlete_id", "NOC")
              .join(athletes, "athlete_id", "left_semi")
              .groupBy("NOC")
              .agg(F.count_distinct("athlete_id").alias("athlete_count")))
    return sort_by_measure(counts, "athlete_count", ["NOC"])


def participation_by_year(results: DataFrame) -> DataFrame:
    """Distinct participating athletes per year (seasons merged), oldest first, NULL last."""
    counts = (filter_non_youth(results).groupBy("year")
              .agg(F.count_distinct("athlete_id").alias("athlete_count")))
    return counts.orderBy(F.col("year").asc_nulls_last())


# ---------------------------------------------------------------- jobs


def run_medals_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return medals_by_country(RawTables(spark, source_dir).results)


def run_medal_table_from_raw(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw result lines straight to the five committees with the most awards."""
    return medals_by_country(RawTables(spark, source_dir).results, 5)


def run_medal_counts_all_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    return medal_counts_all_countries(RawTables(spark, source_dir).results)


def run_medals_by_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    return medals_by_discipline(RawTables(spark, source_dir).results)


def run_athletes_by_birth_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return athletes_by_birth_country(RawTables(spark, source_dir).bios)


def run_birth_country_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return birth_country_counts(RawTables(spark, source_dir).bios)


def run_top_athletes(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return top_athletes(t.results, t.bios)


def run_medal_rows_by_athlete(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return medal_rows_by_athlete(t.results, t.bios)


def run_physique_by_birth_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return physique_by_birth_country(t.results, t.bios)


def run_physique_all_birth_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return physique_all_birth_countries(t.results, t.bios)


def run_participation_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return participation_by_country(t.results, t.bios)


def run_participation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation_by_year(RawTables(spark, source_dir).results)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables that state what each report returns.
# Ties at a top-k cut are broken by the group key ascending, NULLs last, as in
# the Spark reports.

MEDAL_COUNTS_ALL_COUNTRIES_SQL = sql_over_clean_tables(
    "SELECT noc, count(medal) AS total_medals FROM awards GROUP BY noc"
    " ORDER BY total_medals DESC, noc ASC NULLS LAST")

MEDALS_BY_COUNTRY_SQL = MEDAL_COUNTS_ALL_COUNTRIES_SQL + " LIMIT 5"

MEDALS_BY_DISCIPLINE_SQL = sql_over_clean_tables(
    "SELECT discipline, count(medal) AS total_medals FROM awards GROUP BY discipline"
    " ORDER BY total_medals DESC, discipline ASC NULLS LAST")

BIRTH_COUNTRY_COUNTS_SQL = sql_over_clean_tables(
    "SELECT born_country, count(*) AS athlete_count FROM bios GROUP BY born_country"
    " ORDER BY athlete_count DESC, born_country ASC NULLS LAST")

ATHLETES_BY_BIRTH_COUNTRY_SQL = BIRTH_COUNTRY_COUNTS_SQL + " LIMIT 5"

MEDAL_ROWS_BY_ATHLETE_SQL = sql_over_clean_tables(
    "SELECT r.athlete_id, b.name, count(r.medal) AS medal_count"
    " FROM results r JOIN bios b ON r.athlete_id = b.athlete_id"
    " WHERE r.medal IS NOT NULL GROUP BY r.athlete_id, b.name"
    " ORDER BY medal_count DESC, r.athlete_id ASC NULLS LAST, b.name ASC NULLS LAST")

TOP_ATHLETES_SQL = ("SELECT name, medal_count FROM (" + MEDAL_ROWS_BY_ATHLETE_SQL
                    + " LIMIT 10)")

PHYSIQUE_ALL_BIRTH_COUNTRIES_SQL = sql_over_clean_tables(
    "SELECT b.born_country, avg(b.height_cm) AS avg_height, avg(b.weight_kg) AS avg_weight"
    " FROM bios b JOIN parts p ON b.athlete_id = p.athlete_id"
    " WHERE b.height_cm IS NOT NULL AND b.weight_kg IS NOT NULL"
    " GROUP BY b.born_country ORDER BY avg_height DESC, born_country ASC NULLS LAST")

PHYSIQUE_BY_BIRTH_COUNTRY_SQL = PHYSIQUE_ALL_BIRTH_COUNTRIES_SQL + " LIMIT 5"

PARTICIPATION_BY_COUNTRY_SQL = sql_over_clean_tables(
    "SELECT b.NOC, count(DISTINCT b.athlete_id) AS athlete_count"
    " FROM bios b JOIN parts p ON b.athlete_id = p.athlete_id"
    " GROUP BY b.NOC ORDER BY athlete_count DESC, b.NOC ASC NULLS LAST")

PARTICIPATION_BY_YEAR_SQL = sql_over_clean_tables(
    "SELECT year, count(DISTINCT athlete_id) AS athlete_count FROM parts"
    " GROUP BY year ORDER BY year ASC NULLS LAST")
