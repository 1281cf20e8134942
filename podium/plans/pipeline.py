"""The end-to-end publishing job and the report suite over published tables.

``etl_publish`` loads both raw tables, cleans them and writes ``results``
(newest year first) and then ``bios`` to a database.  A table that already exists
does not keep the other one from being written; in ``overwrite`` mode each table is replaced
whole.  Any other failure stops the job, and ``publish_missing`` completes what it left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cleaning import clean_bios, clean_results, sort_results_by_year
from podium.plans import reports
from podium.schemas import (
    CLEAN_BIOS_SCHEMA,
    CLEAN_RESULTS_SCHEMA,
    RAW_BIOS_COLUMNS,
    RAW_RESULTS_COLUMNS,
    require_columns,
)
from podium.sources.jdbc import (
    JdbcTarget,
    TableExistsError,
    publish_table,
    row_counts,
    scan_published,
)
from podium.sources.parquet import (
    BIOS_TABLE,
    RESULTS_TABLE,
    RawTables,
    materialize,
    materialize_clean_tables,
    shared_work_dir,
)


def publish_results(spark: SparkSession, source_dir: str, target: JdbcTarget,
                    table: str = "results", mode: str | None = None,
                    num_partitions: int | None = None) -> None:
    """Clean the raw results and publish them newest year first."""
    results = sort_results_by_year(RawTables(spark, source_dir).results)
    publish_table(results, table, target, mode, num_partitions=num_partitions,
                  newest_first="year")


def publish_bios(spark: SparkSession, source_dir: str, target: JdbcTarget,
                 table: str = "bios", mode: str | None = None,
                 num_partitions: int | None = None) -> None:
    """Clean the raw biographies and publish them."""
    publish_table(RawTables(spark, source_dir).bios, table, target, mode,
                  num_partitions=num_partitions)


def etl_publish(spark: SparkSession, source_dir: str, target: JdbcTarget,
                results_table: str = "results", bios_table: str = "bios",
                mode: str | None = None, num_partitions: int | None = None) -> DataFrame:
    """Load, clean and publish both tables; returns (table_name, row_count) from the database.

    With no ``mode`` an existing table is left untouched and reported as a
    failure once both writes have been attempted; ``overwrite`` replaces each
    table whole, which is how a stopped run is restarted.  Missing raw columns fail the job
    before anything is written.
    """
    tables = RawTables(spark, source_dir)
    require_columns(tables.raw_results, RAW_RESULTS_COLUMNS, RESULTS_TABLE)
    require_columns(tables.raw_bios, RAW_BIOS_COLUMNS, BIOS_TABLE)
    failures = []
    for publish, table in ((publish_results, results_table), (publish_bios, bios_table)):
        try:
            publish(spark, source_dir, target, table, mode, num_partitions)
        except TableExistsError as exc:
            failures.append(str(exc))
    if failures:
        raise TableExistsError("; ".join(failures))
    return row_counts(spark, [("results", results_table), ("bios", bios_table)], target)


def publish_missing(raw_results: DataFrame, raw_bios: DataFrame, target: JdbcTarget,
                    results_table: str = "results", bios_table: str = "bios",
                    num_partitions: int | None = None) -> DataFrame:
    """Clean and publish those of the two tables that the database lacks.

    This starts the publishing job, and starts it again after a stop at any point.  Both inputs are
    checked before the first write, and a table appears in the database only with all its rows,
    so one that exists is complete and stays untouched.  Returns (table_name, row_count).
    """
    require_columns(raw_results, RAW_RESULTS_COLUMNS, RESULTS_TABLE)
    require_columns(raw_bios, RAW_BIOS_COLUMNS, BIOS_TABLE)
    publish_table(clean_results(raw_results), results_table, target, "ignore",
                  num_partitions=num_partitions, newest_first="year")
    publish_table(clean_bios(raw_bios), bios_table, target, "ignore", num_partitions=num_partitions)
    return row_counts(raw_results.sparkSession,
                      [("results", results_table), ("bios", bios_table)], target)


def read_published(spark: SparkSession, target: JdbcTarget, results_table: str = "results",
                   bios_table: str = "bios", num_partitions: int | None = None
                   ) -> tuple[DataFrame, DataFrame]:
    """The published results and bios tables, read in parallel slices of athlete_id."""
    results = scan_published(spark, results_table, target, num_partitions=num_partitions,
                             schema=CLEAN_RESULTS_SCHEMA)
    bios = scan_published(spark, bios_table, target, num_partitions=num_partitions,
                          schema=CLEAN_BIOS_SCHEMA)
    return results, bios


REPORT_SUITE_COLUMNS = ("report", "label", "year", "count_value", "avg_height", "avg_weight")

# The clean columns the seven reports read.
REPORT_RESULTS_INPUTS = ("year", "type", "discipline", "event", "athlete_id", "noc", "medal")
REPORT_BIOS_INPUTS = ("athlete_id", "name", "born_country", "NOC", "height_cm", "weight_kg")


def _tagged(name: str, df: DataFrame, label: str | None = None, year: str | None = None,
            count: str | None = None, physique: bool = False) -> DataFrame:
    def pick(col, dtype):
        return (F.col(col) if col else F.lit(None)).cast(dtype)

    return df.select(
        F.lit(name).alias("report"),
        pick(label, "string").alias("label"),
        pick(year, "int").alias("year"),
        pick(count, "bigint").alias("count_value"),
        pick("avg_height" if physique else None, "double").alias("avg_height"),
        pick("avg_weight" if physique else None, "double").alias("avg_weight"),
    )


def report_suite(results: DataFrame, bios: DataFrame) -> DataFrame:
    """All seven reports as one frame of tagged rows.

    Plans that the reports share (the award set feeds two of them, the
    participations one) are identical sub-plans, so Spark reuses their
    exchanges instead of recomputing them.
    """
    parts = [
        _tagged("medals_by_country", reports.medals_by_country(results), "noc",
                count="total_medals"),
        _tagged("athletes_by_birth_country", reports.athletes_by_birth_country(bios),
                "born_country", count="athlete_count"),
        _tagged("top_athletes", reports.top_athletes(results, bios), "name",
                count="medal_count"),
        _tagged("physique_by_birth_country", reports.physique_by_birth_country(results, bios),
                "born_country", physique=True),
        _tagged("medals_by_discipline", reports.medals_by_discipline(results), "discipline",
                count="total_medals"),
        _tagged("participation_by_country", reports.participation_by_country(results, bios),
                "NOC", count="athlete_count"),
        _tagged("participation_by_year", reports.participation_by_year(results),
                year="year", count="athlete_count"),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def report_suite_from_database(spark: SparkSession, target: JdbcTarget,
                               results_table: str = "results", bios_table: str = "bios",
                               num_partitions: int | None = None, work_dir: str | None = None
                               ) -> DataFrame:
    """The seven reports over the published tables, reading the database once.

    Each report would otherwise scan the database tables again.  The columns
    the reports use are read once, in parallel slices, into ``work_dir`` (by
    default a new folder under the session's shared checkpoint folder), and
    the reports read them from there.
    """
    folder = work_dir or shared_work_dir(spark, "published-reports")
    results, bios = read_published(spark, target, results_table, bios_table, num_partitions)
    results = materialize(results.select(*REPORT_RESULTS_INPUTS), f"{folder}/results")
    bios = materialize(bios.select(*REPORT_BIOS_INPUTS), f"{folder}/bios")
    return report_suite(results, bios)


def run_report_suite_from_raw(spark: SparkSession, source_dir: str,
                              work_dir: str | None = None) -> DataFrame:
    """The report suite over the raw folder, without a database.

    The raw text is parsed once: the clean columns the reports read are
    written to ``work_dir`` (by default a new folder under the session's
    shared checkpoint folder) and the seven reports read them from there.
    """
    folder = work_dir or shared_work_dir(spark, "report-suite")
    results, bios = materialize_clean_tables(spark, source_dir, folder,
                                             REPORT_RESULTS_INPUTS, REPORT_BIOS_INPUTS)
    return report_suite(results, bios)


# ---------------------------------------------------------------- expected results in SQL
# DuckDB statements over the raw tables: the row counts a complete publish
# leaves behind, and the tagged rows of the report suite.

PUBLISHED_ROW_COUNTS_SQL = (
    "SELECT 'results' AS table_name, count(*) AS row_count FROM event_results"
    " UNION ALL SELECT 'bios', count(*) FROM athlete_bios")


def _tag_sql(name: str, sql: str, label: str | None, year: str | None, count: str | None,
             physique: bool = False) -> str:
    label_sql = f"CAST({label} AS VARCHAR)" if label else "CAST(NULL AS VARCHAR)"
    year_sql = f"CAST({year} AS INTEGER)" if year else "CAST(NULL AS INTEGER)"
    count_sql = f"CAST({count} AS BIGINT)" if count else "CAST(NULL AS BIGINT)"
    h = "avg_height" if physique else "CAST(NULL AS DOUBLE)"
    w = "avg_weight" if physique else "CAST(NULL AS DOUBLE)"
    return (f"SELECT '{name}' AS report, {label_sql} AS label, {year_sql} AS year,"
            f" {count_sql} AS count_value, {h} AS avg_height, {w} AS avg_weight"
            f" FROM ({sql})")


REPORT_SUITE_SQL = " UNION ALL ".join([
    _tag_sql("medals_by_country", reports.MEDALS_BY_COUNTRY_SQL, "noc", None, "total_medals"),
    _tag_sql("athletes_by_birth_country", reports.ATHLETES_BY_BIRTH_COUNTRY_SQL,
             "born_country", None, "athlete_count"),
    _tag_sql("top_athletes", reports.TOP_ATHLETES_SQL, "name", None, "medal_count"),
    _tag_sql("physique_by_birth_country", reports.PHYSIQUE_BY_BIRTH_COUNTRY_SQL,
             "born_country", None, None, physique=True),
    _tag_sql("medals_by_discipline", reports.MEDALS_BY_DISCIPLINE_SQL, "discipline", None,
             "total_medals"),
    _tag_sql("participation_by_country", reports.PARTICIPATION_BY_COUNTRY_SQL, "NOC", None,
             "athlete_count"),
    _tag_sql("participation_by_year", reports.PARTICIPATION_BY_YEAR_SQL, None, "year",
             "athlete_count"),
])
