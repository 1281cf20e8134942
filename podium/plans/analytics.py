"""Further medal, participation and physique breakdowns over the clean tables.

Design rules, as in the reports: aggregate the large results side per key
before joining, never window over raw rows of a group that may be hot (one
committee may hold a large share of all lines), and leave broadcast choices
to the planner and AQE, which measure sizes first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.ranking import rank_within, sort_by_measure
from podium.operators.relations import (
    AWARD_KEY,
    filter_measured,
    filter_medalled,
    filter_non_youth,
    medal_awards,
    participating_athletes,
    participations,
)
from podium.plans.tables import sql_over_clean_tables
from podium.sources.parquet import RawTables

# Relative standard deviation asked of the distinct-count sketches.  At 1% an
# estimate outside 5% of the truth is a five-sigma event.
APPROX_RSD = 0.01


def _count(name: str):
    return F.count(F.lit(1)).alias(name)


# ---------------------------------------------------------------- medals


def medal_table_by_country(results: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total awards per committee, ranked by gold, silver, bronze."""
    medal = F.col("medal")
    table = medal_awards(results).groupBy("noc").agg(
        F.count(F.when(medal == "Gold", 1)).alias("gold"),
        F.count(F.when(medal == "Silver", 1)).alias("silver"),
        F.count(F.when(medal == "Bronze", 1)).alias("bronze"),
        F.count(medal).alias("total"),
    )
    return table.orderBy(F.col("gold").desc(), F.col("silver").desc(),
                         F.col("bronze").desc(), F.col("noc").asc_nulls_last())


def medals_by_country_and_games(results: DataFrame) -> DataFrame:
    """Awards per (year, season, committee); Summer and Winter stay apart."""
    return medal_awards(results).groupBy("year", "type", "noc").agg(_count("awards"))


def medals_by_country_and_discipline(results: DataFrame) -> DataFrame:
    """Awards per (discipline, committee)."""
    return medal_awards(results).groupBy("discipline", "noc").agg(_count("awards"))


def medals_by_region(results: DataFrame, committees: DataFrame) -> DataFrame:
    """Awards per country name, each committee code mapped through the committee list.

    Awards are counted per code first, so the join sees one row per code; an
    unknown or NULL code, or a code without a region, counts under NULL.
    """
    per_code = medal_awards(results).groupBy("noc").agg(_count("_awards"))
    names = committees.select(F.col("NOC").alias("_code"), "region")
    joined = per_code.join(names, per_code["noc"] == names["_code"], "left")
    counts = joined.groupBy("region").agg(F.sum("_awards").alias("awards"))
    return sort_by_measure(counts, "awards", ["region"])


def top_athletes_per_committee(results: DataFrame, max_rank: int = 3) -> DataFrame:
    """Athletes ranked by medal lines within each committee code, ranks up to ``max_rank``.

    Ties share a rank (1 plus the number of athletes with strictly more), so
    a committee may return more than ``max_rank`` athletes.
    """
    counts = (filter_medalled(results).where(F.col("athlete_id").isNotNull())
              .groupBy("noc", "athlete_id").agg(_count("medal_count")))
    return rank_within(counts, ["noc"], "medal_count", max_rank)


# ---------------------------------------------------------------- participation


def participation_by_year_and_season(results: DataFrame) -> DataFrame:
    """Distinct participating athletes per (year, season), oldest first."""
    counts = (filter_non_youth(results).groupBy("year", "type")
              .agg(F.count_distinct("athlete_id").alias("athlete_count")))
    return counts.orderBy(F.col("year").asc_nulls_last(), F.col("type").asc_nulls_last())


def participation_by_country_and_year(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Distinct participating athletes per (biography NOC, year); seasons merged.

    Both sides are reduced to distinct (athlete, year) and (athlete, NOC)
    pairs before the join, so the joined triples are already distinct and a
    plain count per group is the distinct athlete count.
    """
    years = filter_non_youth(results).select("athlete_id", "year").distinct()
    nocs = bios.select("athlete_id", "NOC").distinct()
    return (years.join(nocs, "athlete_id", "inner")
            .groupBy("NOC", "year").agg(_count("athlete_count")))


def discipline_participation_by_year(results: DataFrame) -> DataFrame:
    """Distinct participating athletes per (discipline, year); seasons merged."""
    return (filter_non_youth(results).groupBy("discipline", "year")
            .agg(F.count_distinct("athlete_id").alias("athlete_count")))


def approx_participation_by_year(results: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct participating athletes per year, from HyperLogLog++ sketches.

    Sketches merge on the map side, so the shuffle carries one fixed-size
    sketch per year and task instead of every (year, athlete) pair.
    """
    counts = filter_non_youth(results).groupBy("year").agg(
        F.approx_count_distinct("athlete_id", rsd).cast("double").alias("approx_athlete_count"))
    return counts.orderBy(F.col("year").asc_nulls_last())


def approx_participation_by_country(results: DataFrame, bios: DataFrame,
                                    rsd: float = APPROX_RSD) -> DataFrame:
    """Estimated distinct participating athletes per biography NOC value."""
    counts = (bios.select("athlete_id", "NOC")
              .join(participating_athletes(results), "athlete_id", "left_semi")
              .groupBy("NOC")
              .agg(F.approx_count_distinct("athlete_id", rsd).cast("double")
                   .alias("approx_athlete_count")))
    return sort_by_measure(counts, "approx_athlete_count", ["NOC"])


# ---------------------------------------------------------------- athletes


def athlete_career_summary(results: DataFrame) -> DataFrame:
    """Per athlete: first and last year, Games attended, result lines and medal lines."""
    year = F.col("year")
    return (results.where(F.col("athlete_id").isNotNull())
            .groupBy("athlete_id")
            .agg(F.min(year).alias("first_year"),
                 F.max(year).alias("last_year"),
                 F.count_distinct(year, F.col("type")).alias("games"),
                 _count("entries"),
                 F.count("medal").alias("medal_rows")))


def physique_by_discipline(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Participation-weighted mean height and weight per discipline, with the pair count.

    Participations are counted per (athlete, discipline) and measured
    biographies summed per athlete before the join; the means over all
    (biography, participation) pairs follow from those sums exactly.
    """
    weights = (participations(results).groupBy("athlete_id", "discipline")
               .agg(_count("_n")))
    measured = (filter_measured(bios).groupBy("athlete_id")
                .agg(F.sum("height_cm").alias("_sh"), F.sum("weight_kg").alias("_sw"),
                     _count("_c")))
    n, c = F.col("_n"), F.col("_c")
    return (weights.join(measured, "athlete_id", "inner")
            .groupBy("discipline")
            .agg((F.sum(n * F.col("_sh")) / F.sum(n * c)).alias("avg_height"),
                 (F.sum(n * F.col("_sw")) / F.sum(n * c)).alias("avg_weight"),
                 F.sum(n * c).alias("pairs")))


def age_by_games(results: DataFrame, bios: DataFrame) -> DataFrame:
    """Mean age (Games year minus birth year) of participants per (year, season).

    Pairs every participation with every dated biography row of its athlete;
    computed from per-athlete counts and birth-year sums in exact integer
    arithmetic.
    """
    parts = (participations(results).where(F.col("year").isNotNull())
             .groupBy("athlete_id", "year", "type").agg(_count("_n")))
    births = (bios.where(F.col("born_date").isNotNull())
              .groupBy("athlete_id")
              .agg(_count("_b"), F.sum(F.year("born_date")).cast("bigint").alias("_sy")))
    n, b = F.col("_n"), F.col("_b")
    pairs = F.sum(n * b)
    age_sum = F.sum(n * (b * F.col("year") - F.col("_sy")))
    return (parts.join(births, "athlete_id", "inner")
            .groupBy("year", "type")
            .agg((age_sum / pairs).alias("avg_age"), pairs.alias("pairs")))


# ---------------------------------------------------------------- added breakdowns

# Separator between the clubs of a biography's affiliations text.
AFFILIATION_SEPARATOR = " / "


def medal_table_by_region(results: DataFrame, committees: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total awards per country name, through the committee list.

    Awards are counted per (code, medal text) first, so the join with the
    committee list sees a few rows per code; codes without a region count
    under NULL.
    """
    medal = F.col("medal")
    per_code = (medal_awards(results).groupBy("noc")
                .agg(F.count(F.when(medal == "Gold", 1)).alias("_g"),
                     F.count(F.when(medal == "Silver", 1)).alias("_s"),
                     F.count(F.when(medal == "Bronze", 1)).alias("_b"),
                     F.count(medal).alias("_t")))
    names = committees.select(F.col("NOC").alias("_code"), "region")
    table = (per_code.join(names, per_code["noc"] == names["_code"], "left")
             .groupBy("region")
             .agg(F.sum("_g").alias("gold"), F.sum("_s").alias("silver"),
                  F.sum("_b").alias("bronze"), F.sum("_t").alias("total")))
    return table.orderBy(F.col("gold").desc(), F.col("silver").desc(),
                         F.col("bronze").desc(), F.col("region").asc_nulls_last())


def medal_table_by_region_and_games(results: DataFrame, committees: DataFrame) -> DataFrame:
    """Gold, silver, bronze and total awards per edition and country name.

    Awards are counted per edition, code and medal text before the committee list is joined;
    codes that the list lacks count under NULL.
    """
    medal = F.col("medal")
    per_code = medal_awards(results).groupBy("year", "type", "noc").agg(
        *[F.count(F.when(medal == text, 1)).alias(f"_{text}")
          for text in ("Gold", "Silver", "Bronze")], F.count(medal).alias("_all"))
    names = committees.select(F.col("NOC").alias("_code"), "region")
    return (per_code.join(names, per_code["noc"] == names["_code"], "left")
            .groupBy("year", "type", "region")
            .agg(F.sum("_Gold").alias("gold"), F.sum("_Silver").alias("silver"),
                 F.sum("_Bronze").alias("bronze"), F.sum("_all").alias("total")))


def born_abroad_by_committee(bios: DataFrame, committees: DataFrame) -> DataFrame:
    """Athletes whose birth country is not their biography's committee name, per such name.

    The birthplace's code is turned into a country name through the committee list; codes it
    lacks count nowhere.  A committee name of two countries differs from each of them.
    """
    places = committees.where("region is not null").select(F.col("NOC").alias("_code"), "region")
    return (bios.select("athlete_id", "NOC", "born_country")
            .join(places, F.col("born_country") == F.col("_code"))
            .where(F.col("region") != F.col("NOC"))
            .groupBy("NOC").agg(F.countDistinct("athlete_id").alias("athlete_count")))


def participation_by_sex_and_year(results: DataFrame, raw_bios: DataFrame) -> DataFrame:
    """Distinct participating athletes per (Sex of the biography, year); seasons merged.

    Like the country breakdown, both sides are reduced to distinct pairs
    first, so the joined (athlete, year, Sex) triples are distinct already.
    """
    years = filter_non_youth(results).select("athlete_id", "year").distinct()
    sexes = raw_bios.select("athlete_id", F.col("Sex").alias("sex")).distinct()
    return (years.join(sexes, "athlete_id", "inner")
            .groupBy("sex", "year").agg(_count("athlete_count")))


def affiliation_counts(raw_bios: DataFrame) -> DataFrame:
    """Distinct athletes per club named in the affiliations text, largest first.

    The text is split at `` / ``; a club repeated in one biography counts
    once for that athlete.  Pairs are deduplicated on (club, athlete), so a
    club with very many members is spread over all tasks.
    """
    clubs = raw_bios.select(
        "athlete_id",
        F.explode(F.split(F.col("Affiliations"), AFFILIATION_SEPARATOR, -1)).alias("club"))
    counts = (clubs.where(F.col("club") != "")
              .groupBy("club").agg(F.count_distinct("athlete_id").alias("athletes")))
    return sort_by_measure(counts, "athletes", ["club"])


def games_overview(results: DataFrame) -> DataFrame:
    """Per edition (year, season) of non-youth events: lines, athletes, committees,
    events and medal awards, oldest first.

    Events are distinct (discipline, event) pairs and awards distinct
    (discipline, committee, event, medal) keys, NULLs counting as values.
    Lines are first reduced to those keys, of which there are few, so no line
    is repeated for the several distinct counts.
    """
    lines = filter_non_youth(results)
    athletes = lines.groupBy("year", "type").agg(
        _count("lines"), F.count_distinct("athlete_id").alias("athletes"))
    keys = lines.select(*AWARD_KEY).distinct().groupBy(
        F.col("year").alias("_year"), F.col("type").alias("_type")).agg(
        F.count_distinct("noc").alias("committees"),
        F.count_distinct(F.struct("discipline", "event")).alias("events"),
        F.count("medal").alias("awards"))
    same = F.col("year").eqNullSafe(F.col("_year")) & F.col("type").eqNullSafe(F.col("_type"))
    overview = athletes.join(keys, same).drop("_year", "_type")
    return overview.orderBy(F.col("year").asc_nulls_last(), F.col("type").asc_nulls_last())


# ---------------------------------------------------------------- jobs


def run_medal_table_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    return medal_table_by_country(RawTables(spark, source_dir).results)


def run_medals_by_country_and_games(spark: SparkSession, source_dir: str) -> DataFrame:
    return medals_by_country_and_games(RawTables(spark, source_dir).results)


def run_medals_by_country_and_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    return medals_by_country_and_discipline(RawTables(spark, source_dir).results)


def run_medals_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return medals_by_region(t.results, t.committees)


def run_top_athletes_per_committee(spark: SparkSession, source_dir: str) -> DataFrame:
    return top_athletes_per_committee(RawTables(spark, source_dir).results)


def run_participation_by_year_and_season(spark: SparkSession, source_dir: str) -> DataFrame:
    return participation_by_year_and_season(RawTables(spark, source_dir).results)


def run_participation_by_country_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return participation_by_country_and_year(t.results, t.bios)


def run_discipline_participation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return discipline_participation_by_year(RawTables(spark, source_dir).results)


def run_approx_participation_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx_participation_by_year(RawTables(spark, source_dir).results)


def run_approx_participation_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return approx_participation_by_country(t.results, t.bios)


def run_athlete_career_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return athlete_career_summary(RawTables(spark, source_dir).results)


def run_physique_by_discipline(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return physique_by_discipline(t.results, t.bios)


def run_age_by_games(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return age_by_games(t.results, t.bios)


def run_medal_table_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return medal_table_by_region(t.results, t.committees)


def run_medal_table_by_region_and_games(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return medal_table_by_region_and_games(t.results, t.committees)


def run_born_abroad_by_committee(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return born_abroad_by_committee(t.bios, t.committees)


def run_participation_by_sex_and_year(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return participation_by_sex_and_year(t.results, t.raw_bios)


def run_games_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    return games_overview(RawTables(spark, source_dir).results)


def run_affiliation_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return affiliation_counts(RawTables(spark, source_dir).raw_bios)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables stating what each breakdown returns.

MEDAL_TABLE_BY_COUNTRY_SQL = sql_over_clean_tables(
    "SELECT noc, count(*) FILTER (WHERE medal = 'Gold') AS gold,"
    " count(*) FILTER (WHERE medal = 'Silver') AS silver,"
    " count(*) FILTER (WHERE medal = 'Bronze') AS bronze, count(medal) AS total"
    " FROM awards GROUP BY noc"
    " ORDER BY gold DESC, silver DESC, bronze DESC, noc ASC NULLS LAST")

MEDALS_BY_COUNTRY_AND_GAMES_SQL = sql_over_clean_tables(
    "SELECT year, type, noc, count(*) AS awards FROM awards GROUP BY year, type, noc")

MEDALS_BY_COUNTRY_AND_DISCIPLINE_SQL = sql_over_clean_tables(
    "SELECT discipline, noc, count(*) AS awards FROM awards GROUP BY discipline, noc")

MEDALS_BY_REGION_SQL = sql_over_clean_tables(
    "SELECT c.region, count(*) AS awards FROM awards a"
    " LEFT JOIN noc_regions c ON a.noc = c.NOC"
    " GROUP BY c.region ORDER BY awards DESC, c.region ASC NULLS LAST")

TOP_ATHLETES_PER_COMMITTEE_SQL = sql_over_clean_tables(
    "SELECT noc, athlete_id, medal_count, rank FROM ("
    " SELECT noc, athlete_id, medal_count,"
    "  CAST(rank() OVER (PARTITION BY noc ORDER BY medal_count DESC) AS INTEGER) AS rank"
    " FROM (SELECT noc, athlete_id, count(*) AS medal_count FROM results"
    "  WHERE medal IS NOT NULL AND athlete_id IS NOT NULL GROUP BY noc, athlete_id))"
    " WHERE rank <= 3")

PARTICIPATION_BY_YEAR_AND_SEASON_SQL = sql_over_clean_tables(
    "SELECT year, type, count(DISTINCT athlete_id) AS athlete_count FROM non_youth"
    " GROUP BY year, type ORDER BY year ASC NULLS LAST, type ASC NULLS LAST")

PARTICIPATION_BY_COUNTRY_AND_YEAR_SQL = sql_over_clean_tables(
    "SELECT b.NOC, r.year, count(DISTINCT r.athlete_id) AS athlete_count"
    " FROM non_youth r JOIN bios b ON r.athlete_id = b.athlete_id GROUP BY b.NOC, r.year")

DISCIPLINE_PARTICIPATION_BY_YEAR_SQL = sql_over_clean_tables(
    "SELECT discipline, year, count(DISTINCT athlete_id) AS athlete_count FROM non_youth"
    " GROUP BY discipline, year")

ATHLETE_CAREER_SUMMARY_SQL = sql_over_clean_tables(
    "SELECT athlete_id, min(year) AS first_year, max(year) AS last_year,"
    " count(DISTINCT CASE WHEN year IS NOT NULL THEN (year, type) END) AS games,"
    " count(*) AS entries, count(medal) AS medal_rows"
    " FROM results WHERE athlete_id IS NOT NULL GROUP BY athlete_id")

PHYSIQUE_BY_DISCIPLINE_SQL = sql_over_clean_tables(
    "SELECT p.discipline, avg(b.height_cm) AS avg_height, avg(b.weight_kg) AS avg_weight,"
    " count(*) AS pairs FROM parts p JOIN bios b ON p.athlete_id = b.athlete_id"
    " WHERE b.height_cm IS NOT NULL AND b.weight_kg IS NOT NULL GROUP BY p.discipline")

AGE_BY_GAMES_SQL = sql_over_clean_tables(
    "SELECT p.year, p.type, avg(p.year - year(b.born_date)) AS avg_age, count(*) AS pairs"
    " FROM parts p JOIN bios b ON p.athlete_id = b.athlete_id"
    " WHERE p.year IS NOT NULL AND b.born_date IS NOT NULL GROUP BY p.year, p.type")

MEDAL_TABLE_BY_REGION_SQL = sql_over_clean_tables(
    "SELECT c.region, count(*) FILTER (WHERE a.medal = 'Gold') AS gold,"
    " count(*) FILTER (WHERE a.medal = 'Silver') AS silver,"
    " count(*) FILTER (WHERE a.medal = 'Bronze') AS bronze, count(a.medal) AS total"
    " FROM awards a LEFT JOIN noc_regions c ON a.noc = c.NOC GROUP BY c.region"
    " ORDER BY gold DESC, silver DESC, bronze DESC, c.region ASC NULLS LAST")

MEDAL_TABLE_BY_REGION_AND_GAMES_SQL = sql_over_clean_tables(
    "SELECT a.year, a.type, c.region, count(*) FILTER (WHERE a.medal = 'Gold') AS gold,"
    " count(*) FILTER (WHERE a.medal = 'Silver') AS silver,"
    " count(*) FILTER (WHERE a.medal = 'Bronze') AS bronze, count(a.medal) AS total"
    " FROM awards a LEFT JOIN noc_regions c ON a.noc = c.NOC GROUP BY a.year, a.type, c.region")

BORN_ABROAD_BY_COMMITTEE_SQL = sql_over_clean_tables(
    "SELECT b.NOC, count(DISTINCT b.athlete_id) AS athlete_count FROM bios b"
    " JOIN noc_regions c ON b.born_country = c.NOC WHERE c.region <> b.NOC GROUP BY b.NOC")

PARTICIPATION_BY_SEX_AND_YEAR_SQL = sql_over_clean_tables(
    "SELECT b.Sex AS sex, r.year, count(DISTINCT r.athlete_id) AS athlete_count"
    " FROM non_youth r JOIN athlete_bios b ON r.athlete_id = b.athlete_id"
    " GROUP BY b.Sex, r.year")

AFFILIATION_COUNTS_SQL = (
    "SELECT club, count(DISTINCT athlete_id) AS athletes FROM ("
    " SELECT athlete_id, unnest(string_split(Affiliations, ' / ')) AS club FROM athlete_bios)"
    " WHERE club <> '' GROUP BY club ORDER BY athletes DESC, club ASC NULLS LAST")

GAMES_OVERVIEW_SQL = sql_over_clean_tables(
    "SELECT year, type, count(*) AS lines, count(DISTINCT athlete_id) AS athletes,"
    " count(DISTINCT noc) AS committees, count(DISTINCT (discipline, event)) AS events,"
    " count(DISTINCT CASE WHEN medal IS NOT NULL THEN (discipline, noc, event, medal) END)"
    " AS awards FROM non_youth GROUP BY year, type"
    " ORDER BY year ASC NULLS LAST, type ASC NULLS LAST")
