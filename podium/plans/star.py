"""Linked reporting tables: result entries that refer to Games, committees, events and athletes.

A key is a hash of the values it stands for, so every task can compute the references of its
entries alone: no join, and the same Games keep the same key in every delivery.  Athletes keep their id.
Before the tables count as saved, keys are checked for repeats and references for gaps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.plans.athletes import FULLEST_BIOS_SQL, one_bio_per_athlete
from podium.plans.tables import sql_over_clean_tables
from podium.schemas import CLEAN_RESULTS_COLUMNS
from podium.sources.parquet import RawTables
from podium.sources.snapshots import SavedTables

#: The linked tables: their key and the result columns it stands for.
DIMENSIONS = {
    "games": ("games_key", ("year", "type")),
    "committees": ("committee_key", ("noc",)),
    "events": ("event_key", ("discipline", "event")),
}
ENTRY_COLUMNS = ("as", "team", "place", "tied", "medal")


def value_key(*columns: str) -> Column:
    """A key for a combination of values; NULL is a value of its own."""
    return F.xxhash64(*[part for c in columns for part in (F.col(c).isNull(), F.col(c))])


def reporting_tables(results: DataFrame, bios: DataFrame, committees: DataFrame
                     ) -> dict[str, DataFrame]:
    """The five tables by name, from the clean results and biographies and the committee list."""
    tables = {name: results.select(*columns).distinct().select(value_key(*columns).alias(key), *columns)
              for name, (key, columns) in DIMENSIONS.items()}
    regions = committees.groupBy(F.col("NOC").alias("_code")).agg(F.min("region").alias("region"))
    tables["committees"] = tables["committees"].join(
        regions, F.col("noc") == F.col("_code"), "left").drop("_code")
    ids = results.select("athlete_id").union(bios.select("athlete_id")).distinct()
    tables["athletes"] = ids.join(one_bio_per_athlete(bios), "athlete_id", "left")
    tables["entries"] = results.select(
        *[value_key(*columns).alias(key) for key, columns in DIMENSIONS.values()],
        "athlete_id", *ENTRY_COLUMNS)
    return tables


def check_links(tables: dict[str, DataFrame]) -> None:
    """Raise ValueError if a key is NULL or repeated, or an entry refers to a missing row."""
    keys = {name: key for name, (key, _) in DIMENSIONS.items()} | {"athletes": "athlete_id"}
    for name, key in keys.items():
        rows, distinct = tables[name].agg(F.count("*"), F.count_distinct(key)).first()
        if rows != distinct:
            raise ValueError(f"{name}: {rows} rows but {distinct} different keys")
        # References are reduced to distinct ones before they are looked up.
        lost = tables["entries"].select(key).distinct().join(tables[name], key, "left_anti")
        if not lost.isEmpty():
            raise ValueError(f"entries refer to {name} that do not exist")


def joined_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """All entries with what they refer to: the clean result columns, ``region`` and ``name``."""
    entries = tables["entries"]
    for name, (key, _) in DIMENSIONS.items():
        entries = entries.join(tables[name], key)
    return entries.join(tables["athletes"].select("athlete_id", "name"), "athlete_id").select(
        *CLEAN_RESULTS_COLUMNS, "region", "name")


def save_reporting_tables(spark: SparkSession, source_dir: str, path: str) -> DataFrame:
    """Build, check and save the linked tables under ``path``; returns their joined entries."""
    raw = RawTables(spark, source_dir)
    return joined_entries(SavedTables(spark, path).replace(
        reporting_tables(raw.results, raw.bios, raw.committees), check=check_links))


REPORTING_TABLES_SQL = sql_over_clean_tables(
    "SELECT r.*, c.region, b.name FROM results r LEFT JOIN noc_regions c ON r.noc = c.NOC"
    f" LEFT JOIN ({FULLEST_BIOS_SQL}) b ON r.athlete_id = b.athlete_id")
