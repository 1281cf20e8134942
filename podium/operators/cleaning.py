"""Turn the raw text tables into the typed ``results`` and ``bios`` tables.

Both cleaners are a single projection of built-in expressions: one output row
per input row, no shuffle, and Catalyst prunes the scan to the raw columns the
projection reads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions import bios as bio_fn
from podium.functions import results as result_fn
from podium.schemas import RAW_BIOS_COLUMNS, RAW_RESULTS_COLUMNS, require_columns


def normalize_column_name(name: str) -> str:
    """Lower-case a raw column name and turn its spaces into underscores."""
    return name.lower().replace(" ", "_")


def clean_result_columns(raw: DataFrame) -> list[Column]:
    """The eleven clean results columns as expressions over the raw columns."""
    games, pos = raw["Games"], raw["Pos"]
    return [
        result_fn.games_year(games).alias("year"),
        result_fn.games_type(games).alias("type"),
        raw["Discipline"].alias(normalize_column_name("Discipline")),
        raw["Event"].alias(normalize_column_name("Event")),
        raw["As"].alias(normalize_column_name("As")),
        raw["athlete_id"].cast("bigint").alias("athlete_id"),
        raw["NOC"].alias(normalize_column_name("NOC")),
        raw["Team"].alias(normalize_column_name("Team")),
        result_fn.place(pos).alias("place"),
        result_fn.tied(pos).alias("tied"),
        raw["Medal"].alias(normalize_column_name("Medal")),
    ]


def clean_results(raw: DataFrame) -> DataFrame:
    """Typed results: year and season from Games, place and tie flag from Pos.

    Text columns pass through unchanged (no trimming or re-casing) under lower
    case names.  Extra raw columns are ignored; missing ones raise
    :class:`podium.schemas.MissingColumnsError`.
    """
    require_columns(raw, RAW_RESULTS_COLUMNS, "event_results")
    return raw.select(*clean_result_columns(raw))


def clean_bio_columns(raw: DataFrame) -> list[Column]:
    """The ten clean bios columns as expressions over the raw columns."""
    born, measurements = raw["Born"], raw["Measurements"]
    return [
        raw["athlete_id"].cast("bigint").alias("athlete_id"),
        bio_fn.display_name(raw["Used_name"]).alias("name"),
        bio_fn.text_to_date(born).alias("born_date"),
        bio_fn.birth_city(born).alias("born_city"),
        bio_fn.birth_region(born).alias("born_region"),
        bio_fn.birth_country(born).alias("born_country"),
        raw["NOC"].alias("NOC"),
        bio_fn.height_cm(measurements).alias("height_cm"),
        bio_fn.weight_kg(measurements).alias("weight_kg"),
        bio_fn.text_to_date(raw["Died"]).alias("died_date"),
    ]


def clean_bios(raw: DataFrame) -> DataFrame:
    """Typed biographies: display name, measurements, dates and birthplace.

    ``NOC`` keeps its upper-case name and its meaning, the committee's country
    name.  Dates become midnight ``timestamp_ntz`` values, which no session time
    zone can shift.
    """
    require_columns(raw, RAW_BIOS_COLUMNS, "athlete_bios")
    return raw.select(*clean_bio_columns(raw))


# Keys that order the lines within one year.  Any order is acceptable there;
# these give the range partitioner values to cut at, so that one busy year is
# spread over many sort tasks instead of landing whole in one.
WITHIN_YEAR_ORDER = ("athlete_id", "discipline", "event", "place")


def sort_results_by_year(results: DataFrame) -> DataFrame:
    """Results newest year first, unknown years last (a range-partitioned global sort).

    Only the publishing step needs this order; reports never sort the whole
    table.
    """
    return results.orderBy(F.col("year").desc_nulls_last(),
                           *[F.col(c).asc_nulls_last() for c in WITHIN_YEAR_ORDER])

