"""Jobs that return whole tables: raw scans, the clean tables, filters,
awards, participations, joins and the publishing order.

These are the building blocks of the reports, exposed as jobs of their own so
that each can be inspected and checked over a source folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from podium.operators.cleaning import normalize_column_name, sort_results_by_year
from podium.operators.relations import (
    filter_measured,
    filter_medalled,
    filter_non_youth,
    join_bios_participations,
    join_results_bios,
    medal_awards,
    participations,
)
from podium.sources.parquet import (
    BIOS_TABLE,
    RESULTS_TABLE,
    RawTables,
    scan_bios,
    scan_results,
    table_path,
)


def run_scan_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_results(spark, table_path(source_dir, RESULTS_TABLE))


def run_scan_bios(spark: SparkSession, source_dir: str) -> DataFrame:
    return scan_bios(spark, table_path(source_dir, BIOS_TABLE))


def run_clean_results(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawTables(spark, source_dir).results


def run_clean_bios(spark: SparkSession, source_dir: str) -> DataFrame:
    return RawTables(spark, source_dir).bios


def run_sort_results_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return sort_results_by_year(RawTables(spark, source_dir).results)


def run_filter_medalled(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_medalled(RawTables(spark, source_dir).results)


def run_filter_non_youth(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_non_youth(RawTables(spark, source_dir).results)


def run_filter_measured(spark: SparkSession, source_dir: str) -> DataFrame:
    return filter_measured(RawTables(spark, source_dir).bios)


def run_medal_awards(spark: SparkSession, source_dir: str) -> DataFrame:
    return medal_awards(RawTables(spark, source_dir).results)


def run_participations(spark: SparkSession, source_dir: str) -> DataFrame:
    return participations(RawTables(spark, source_dir).results)


def run_join_results_bios(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return join_results_bios(t.results, t.bios)


def run_join_bios_participations(spark: SparkSession, source_dir: str) -> DataFrame:
    t = RawTables(spark, source_dir)
    return join_bios_participations(t.bios, t.results)


def column_name_map(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, raw_name, clean_name) for every column of the given tables.

    Reads schemas only; the rows are the tables' column lists.
    """
    rows = [(name, col, normalize_column_name(col))
            for name, df in tables.items() for col in df.columns]
    return spark.createDataFrame(rows, "table_name string, raw_name string, clean_name string")


def run_normalize_column_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each raw column of both tables with its clean name (lower case, spaces to _)."""
    t = RawTables(spark, source_dir)
    return column_name_map(spark, {RESULTS_TABLE: t.raw_results, BIOS_TABLE: t.raw_bios})


# DuckDB statements that state the same cleaning over the raw tables; tests
# compare the Spark cleaners with them.
CLEAN_RESULTS_SQL = r"""
SELECT TRY_CAST(regexp_extract(Games, '(\d{4}) (Summer|Winter)', 1) AS INTEGER) AS year,
       regexp_extract(Games, '(\d{4}) (Summer|Winter)', 2) AS type,
       Discipline AS discipline,
       Event AS event,
       "As" AS "as",
       athlete_id,
       NOC AS noc,
       Team AS team,
       TRY_CAST(regexp_extract(Pos, '(\d+)', 1) AS INTEGER) AS place,
       contains(Pos, '=') AS tied,
       Medal AS medal
FROM event_results
"""

CLEAN_BIOS_SQL = r"""
SELECT athlete_id,
       replace(Used_name, '•', ' ') AS name,
       CAST(coalesce(
           try_strptime(regexp_extract(Born, '\d{1,2} [A-Za-z]+ \d{4}', 0), '%d %B %Y'),
           try_strptime(regexp_extract(Born, '\d{1,2} [A-Za-z]+ \d{4}', 0), '%d %b %Y'))
           AS TIMESTAMP) AS born_date,
       regexp_extract(Born, 'in ([\w\p{L}\s()-]+), ([\w\p{L}\s-]+) \((\w+)\)', 1) AS born_city,
       regexp_extract(Born, 'in ([\w\p{L}\s()-]+), ([\w\p{L}\s-]+) \((\w+)\)', 2) AS born_region,
       regexp_extract(Born, 'in ([\w\p{L}\s()-]+), ([\w\p{L}\s-]+) \((\w+)\)', 3) AS born_country,
       NOC,
       TRY_CAST(replace(string_split(Measurements, '/')[1], ' cm', '') AS DOUBLE) AS height_cm,
       TRY_CAST(replace(string_split(Measurements, '/')[2], ' kg', '') AS DOUBLE) AS weight_kg,
       CAST(coalesce(
           try_strptime(regexp_extract(Died, '\d{1,2} [A-Za-z]+ \d{4}', 0), '%d %B %Y'),
           try_strptime(regexp_extract(Died, '\d{1,2} [A-Za-z]+ \d{4}', 0), '%d %b %Y'))
           AS TIMESTAMP) AS died_date
FROM athlete_bios
"""

SORT_RESULTS_BY_YEAR_SQL = (
    "SELECT * FROM (" + CLEAN_RESULTS_SQL + ") ORDER BY year DESC NULLS LAST"
)




# Statements for the relations, composed from the cleaning statements.
# sql_over_clean_tables prefixes a statement with the clean tables and the
# non-youth rows, awards and participations as named subqueries.
def sql_over_clean_tables(body: str) -> str:
    return (f"WITH results AS ({CLEAN_RESULTS_SQL}), bios AS ({CLEAN_BIOS_SQL}),\n"
            "non_youth AS (SELECT * FROM results WHERE event IS NOT NULL"
            " AND NOT suffix(event, '(YOG)')),\n"
            "awards AS (SELECT DISTINCT year, type, discipline, noc, event, medal"
            " FROM non_youth WHERE medal IS NOT NULL),\n"
            "parts AS (SELECT DISTINCT year, type, discipline, noc, event, athlete_id"
            " FROM non_youth)\n" + body)


FILTER_MEDALLED_SQL = sql_over_clean_tables("SELECT * FROM results WHERE medal IS NOT NULL")
FILTER_NON_YOUTH_SQL = sql_over_clean_tables("SELECT * FROM non_youth")
FILTER_MEASURED_SQL = sql_over_clean_tables(
    "SELECT * FROM bios WHERE height_cm IS NOT NULL AND weight_kg IS NOT NULL")
MEDAL_AWARDS_SQL = sql_over_clean_tables("SELECT * FROM awards")
PARTICIPATIONS_SQL = sql_over_clean_tables("SELECT * FROM parts")
JOIN_RESULTS_BIOS_SQL = sql_over_clean_tables(
    "SELECT r.*, b.name, b.born_date, b.born_city, b.born_region, b.born_country,"
    " b.height_cm, b.weight_kg, b.died_date, b.NOC AS bio_noc"
    " FROM results r JOIN bios b ON r.athlete_id = b.athlete_id")
JOIN_BIOS_PARTICIPATIONS_SQL = sql_over_clean_tables(
    "SELECT b.*, p.year, p.type, p.discipline, p.noc AS part_noc, p.event"
    " FROM bios b JOIN parts p ON b.athlete_id = p.athlete_id")

SCAN_RESULTS_SQL = "SELECT * FROM event_results"
SCAN_BIOS_SQL = "SELECT * FROM athlete_bios"

NORMALIZE_COLUMN_NAMES_SQL = (
    "SELECT 'event_results' AS table_name, column_name AS raw_name,"
    " replace(lower(column_name), ' ', '_') AS clean_name FROM (DESCRIBE event_results)"
    " UNION ALL SELECT 'athlete_bios', column_name, replace(lower(column_name), ' ', '_')"
    " FROM (DESCRIBE athlete_bios)")
