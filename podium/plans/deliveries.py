"""Bring saved tables up to date with later deliveries, all at once or not at all."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.operators.cleaning import clean_bios
from podium.schemas import CLEAN_BIOS_COLUMNS, RAW_RESULTS_COLUMNS, require_columns
from podium.sources.snapshots import SavedTables

BIOS, RESULTS, CHANGES = "bios", "results", "changes"


def merge_bios(saved: DataFrame, delivered: DataFrame) -> DataFrame:
    """Clean biographies after a partial delivery, with what happened to each row in ``change``.

    All rows of a delivered athlete take the place of its saved ones: they are ``replaced``, or
    ``added`` if the athlete is new.  Rows of all other athletes are ``kept``.
    """
    known = saved.select("athlete_id", F.lit(True).alias("known")).distinct()
    new = delivered.select(*CLEAN_BIOS_COLUMNS).join(known, "athlete_id", "left").withColumn(
        "change", F.when(F.col("known"), "replaced").otherwise("added")).drop("known")
    kept = saved.select(*CLEAN_BIOS_COLUMNS).join(
        delivered.select("athlete_id").distinct(), "athlete_id", "left_anti")
    return new.unionByName(kept.withColumn("change", F.lit("kept")))


def update_saved_bios(store: SavedTables, raw_delivery: DataFrame) -> DataFrame:
    """Clean a partial delivery of biographies and merge it into the saved ones.

    Returns the saved table afterwards: the clean columns and ``change``, which tells what this delivery
    did to each row.  Running the same delivery again changes no biography.
    """
    merged = merge_bios(store.read(BIOS), clean_bios(raw_delivery))
    return store.replace({BIOS: merged})[BIOS]


def changed_lines(saved: DataFrame, delivered: DataFrame) -> DataFrame:
    """The lines whose number of copies differs, with the difference as ``change``.

    Positive numbers are copies that the delivery adds, negative ones copies that it lacks.  Lines are
    equal if all raw columns are, NULL included.
    """
    both = saved.select(*RAW_RESULTS_COLUMNS, F.lit(-1).alias("copies")).unionByName(
        delivered.select(*RAW_RESULTS_COLUMNS, F.lit(1).alias("copies")))
    # Equal lines have one athlete.  Dealt first, as most lines occur once in each table: no task holds
    # all lines of a large file.
    return both.repartition("athlete_id").groupBy(*RAW_RESULTS_COLUMNS).agg(
        F.sum("copies").alias("change")).where("change != 0")


def apply_results_delivery(store: SavedTables, raw_delivery: DataFrame) -> DataFrame:
    """Replace the saved raw results by a full delivery and return which lines changed.

    The changes are saved beside the results they led to, so both appear together.  Running the same
    delivery again finds no change.
    """
    require_columns(raw_delivery, RAW_RESULTS_COLUMNS, "event_results")
    changes = changed_lines(store.read(RESULTS), raw_delivery)
    return store.replace({CHANGES: changes,
                          RESULTS: raw_delivery.select(*RAW_RESULTS_COLUMNS)})[CHANGES]


UPDATED_BIOS_CHANGE_SQL = """
CASE WHEN athlete_id IN (SELECT athlete_id FROM delivered)
     THEN CASE WHEN athlete_id IN (SELECT athlete_id FROM saved) THEN 'replaced' ELSE 'added' END
     ELSE 'kept' END
"""
