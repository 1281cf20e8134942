"""Split raw result lines into checked ones, saved clean, and faulty ones with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.operators.cleaning import clean_results
from podium.schemas import RAW_RESULTS_COLUMNS
from podium.sources.parquet import RawTables, materialize, shared_work_dir


#: Copies of a line that are numbered in one go, so that no array grows with its repeats.
COPIES_AT_ONCE = 1000


def mark_faulty_results(raw_results: DataFrame, raw_bios: DataFrame,
                        committees: DataFrame) -> DataFrame:
    """Every result line with its ``reasons`` for quarantine, an empty array if there are none.

    The reasons, in this order: ``repeat`` (all lines but one of equal ones), ``no_edition``,
    ``unknown_committee``, ``no_biography`` and ``unknown_medal``.  Equal lines are counted first,
    so each is looked up once.
    """
    # Equal lines have one athlete, so this shuffle serves both the count and the search for biographies.
    lines = raw_results.repartition("athlete_id").groupBy(*RAW_RESULTS_COLUMNS).agg(F.count("*").alias("_lines"))
    codes = committees.select(F.col("NOC").alias("_code")).distinct()
    athletes = raw_bios.select(F.col("athlete_id").alias("_athlete")).distinct()
    looked_up = (lines.join(codes, F.col("NOC") == F.col("_code"), "left")
                 .join(athletes, F.col("athlete_id") == F.col("_athlete"), "left")
                 .withColumn("_first", F.explode(F.sequence(F.lit(1), F.col("_lines"),
                                                            F.lit(COPIES_AT_ONCE))))
                 .withColumn("_copy", F.explode(F.sequence("_first", F.least(
                     F.col("_first") + COPIES_AT_ONCE - 1, F.col("_lines"))))))
    edition = F.coalesce(F.col("Games").rlike(r"[0-9]{4} (Summer|Winter)"), F.lit(False))
    faults = {
        "repeat": F.col("_copy") > 1,
        "no_edition": ~edition,
        "unknown_committee": F.col("_code").isNull(),
        "no_biography": F.col("_athlete").isNull(),
        "unknown_medal": ~F.col("Medal").isin("Gold", "Silver", "Bronze"),
    }
    reasons = F.array_compact(F.array(*[F.when(fault, name) for name, fault in faults.items()]))
    return looked_up.select(*RAW_RESULTS_COLUMNS, reasons.alias("reasons"))


def quarantine_results(spark: SparkSession, source_dir: str, accepted_path: str,
                       quarantine_path: str) -> DataFrame:
    """Save the lines without faults, cleaned, and the others unchanged with their reasons.

    Every line goes to exactly one of the two new Parquet folders.  Returns the quarantined lines
    as read back.
    """
    tables = RawTables(spark, source_dir)
    marked = materialize(mark_faulty_results(tables.raw_results, tables.raw_bios,
                                             tables.committees),
                         shared_work_dir(spark, "marked-results"))
    clean_results(marked.where(F.size("reasons") == 0).drop("reasons")).write.parquet(
        accepted_path)
    return materialize(marked.where(F.size("reasons") > 0), quarantine_path)


QUARANTINE_RESULTS_SQL = r"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY Games, Discipline, Event, "As", athlete_id, NOC,
                                              Team, Pos, Medal) AS copy
    FROM event_results),
marked AS (
    SELECT * EXCLUDE (copy), list_filter([
        CASE WHEN copy > 1 THEN 'repeat' END,
        CASE WHEN Games IS NULL OR NOT regexp_matches(Games, '\d{4} (Summer|Winter)')
             THEN 'no_edition' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM noc_regions c WHERE c.NOC = n.NOC)
             THEN 'unknown_committee' END,
        CASE WHEN NOT EXISTS (SELECT 1 FROM athlete_bios b WHERE b.athlete_id = n.athlete_id)
             THEN 'no_biography' END,
        CASE WHEN Medal NOT IN ('Gold', 'Silver', 'Bronze') THEN 'unknown_medal' END
    ], lambda reason: reason IS NOT NULL) AS reasons
    FROM numbered n)
SELECT * FROM marked WHERE len(reasons) > 0
"""
