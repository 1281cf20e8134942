"""Column lists and schemas of the raw and clean tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Raw result lines: one athlete entry in one event at one Games.
RAW_RESULTS_COLUMNS = (
    "Games", "Discipline", "Event", "As", "athlete_id", "NOC", "Team", "Pos", "Medal",
)

# Raw biographies: the columns the cleaner reads.  Other scraped columns
# (Sex, Full_name, Affiliations, Nick_petnames) may be present and are kept by
# the scan but not used.
RAW_BIOS_COLUMNS = ("athlete_id", "Used_name", "Measurements", "Born", "Died", "NOC")

RAW_RESULTS_SCHEMA = StructType(
    [StructField(c, LongType() if c == "athlete_id" else StringType(), True)
     for c in RAW_RESULTS_COLUMNS]
)

RAW_BIOS_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType(), True),
        StructField("Sex", StringType(), True),
        StructField("Used_name", StringType(), True),
        StructField("Full_name", StringType(), True),
        StructField("Born", StringType(), True),
        StructField("Died", StringType(), True),
        StructField("NOC", StringType(), True),
        StructField("Measurements", StringType(), True),
        StructField("Affiliations", StringType(), True),
        StructField("Nick_petnames", StringType(), True),
    ]
)

RAW_COMMITTEES_COLUMNS = ("NOC", "region", "notes")

CLEAN_RESULTS_SCHEMA = StructType(
    [
        StructField("year", IntegerType(), True),
        StructField("type", StringType(), True),
        StructField("discipline", StringType(), True),
        StructField("event", StringType(), True),
        StructField("as", StringType(), True),
        StructField("athlete_id", LongType(), True),
        StructField("noc", StringType(), True),
        StructField("team", StringType(), True),
        StructField("place", IntegerType(), True),
        StructField("tied", BooleanType(), True),
        StructField("medal", StringType(), True),
    ]
)

CLEAN_BIOS_SCHEMA = StructType(
    [
        StructField("athlete_id", LongType(), True),
        StructField("name", StringType(), True),
        StructField("born_date", TimestampNTZType(), True),
        StructField("born_city", StringType(), True),
        StructField("born_region", StringType(), True),
        StructField("born_country", StringType(), True),
        StructField("NOC", StringType(), True),
        StructField("height_cm", DoubleType(), True),
        StructField("weight_kg", DoubleType(), True),
        StructField("died_date", TimestampNTZType(), True),
    ]
)

CLEAN_RESULTS_COLUMNS = tuple(f.name for f in CLEAN_RESULTS_SCHEMA.fields)
CLEAN_BIOS_COLUMNS = tuple(f.name for f in CLEAN_BIOS_SCHEMA.fields)


class MissingColumnsError(ValueError):
    """A raw table lacks columns the cleaning needs."""

    def __init__(self, table: str, missing: list[str]):
        self.table = table
        self.missing = missing
        super().__init__(f"{table} is missing required columns: {', '.join(missing)}")


def require_columns(df: DataFrame, required, table: str) -> DataFrame:
    """Return ``df`` unchanged, or raise naming every required column it lacks.

    Names are matched exactly, case included; extra columns are allowed.  Only
    the schema is read, so no Spark job runs.
    """
    present = set(df.columns)
    missing = [c for c in required if c not in present]
    if missing:
        raise MissingColumnsError(table, missing)
    return df
