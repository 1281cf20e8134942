"""Filters, the award and participation sets, and the joins the reports use.

Awards and participations are ``distinct`` projections: Spark plans them as a
map-side partial aggregation on all key columns followed by one hash exchange,
so crews and repeated lines collapse before any data moves, and a hot
committee cannot overload one task because the exchange hashes every key
column, not the committee alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.schemas import CLEAN_BIOS_COLUMNS, CLEAN_RESULTS_COLUMNS

# Suffix that marks a Youth Olympic Games event.
YOUTH_SUFFIX = "(YOG)"

AWARD_KEY = ("year", "type", "discipline", "noc", "event", "medal")
PARTICIPATION_KEY = ("year", "type", "discipline", "noc", "event", "athlete_id")


def is_non_youth(event: Column) -> Column:
    """True for a non-NULL event not ending in ``(YOG)`` (exact, untrimmed)."""
    return ~event.endswith(YOUTH_SUFFIX)


def filter_medalled(results: DataFrame) -> DataFrame:
    """Result rows with any medal text, ``''`` and lower case included."""
    return results.where(F.col("medal").isNotNull())


def filter_non_youth(results: DataFrame) -> DataFrame:
    """Result rows of non-youth events; NULL events are dropped."""
    return results.where(is_non_youth(F.col("event")))


def filter_measured(bios: DataFrame) -> DataFrame:
    """Biographies that have both a height and a weight."""
    return bios.where(F.col("height_cm").isNotNull() & F.col("weight_kg").isNotNull())


def medal_awards(results: DataFrame) -> DataFrame:
    """One row per (year, type, discipline, noc, event, medal) of non-youth medals.

    A crew's medal, repeated lines and two compatriots' bronzes in one event
    each give one award; NULLs compare equal.
    """
    return (
        filter_non_youth(filter_medalled(results))
        .select(*AWARD_KEY)
        .distinct()
    )


def participations(results: DataFrame) -> DataFrame:
    """One row per (year, type, discipline, noc, event, athlete_id) of non-youth events."""
    return filter_non_youth(results).select(*PARTICIPATION_KEY).distinct()


def participating_athletes(results: DataFrame) -> DataFrame:
    """Distinct athlete ids with at least one non-youth result line."""
    return filter_non_youth(results).select("athlete_id").distinct()


def salted_equi_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str,
                     buckets: int | None, how: str = "inner") -> DataFrame:
    """Equi-join that can spread one hot key over ``buckets`` tasks.

    Without ``buckets`` this is a plain join, and AQE splits skewed partitions
    at run time.  With it, each row of ``big`` gets a salt from a hash of the
    row itself (so a re-run task computes the same salt), each row of
    ``small`` is repeated once per salt value, and the join matches on key and
    salt: a key holding a third of ``big`` is then spread over ``buckets``
    tasks, at the price of shuffling ``small`` ``buckets`` times.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would repeat unmatched rows of the salted side")
    if not buckets or buckets <= 1:
        return big.join(small, big[big_key] == small[small_key], how)
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*big.columns), F.lit(buckets)))
    salted_small = small.withColumn("_salt_r", F.explode(F.sequence(F.lit(0),
                                                                       F.lit(buckets - 1))))
    cond = (salted_big[big_key] == salted_small[small_key]) & \
        (salted_big["_salt"] == salted_small["_salt_r"])
    return salted_big.join(salted_small, cond, how).drop("_salt", "_salt_r")


def join_results_bios(results: DataFrame, bios: DataFrame,
                      salt_buckets: int | None = None) -> DataFrame:
    """Each result row with each biography of its athlete (inner join on athlete_id).

    The bios ``NOC`` (a country name) is renamed ``bio_noc`` so that it cannot
    be confused with the results ``noc`` code.  Join strategy is left to the
    planner and AQE: both sides grow with the data, so nothing is forced into
    a broadcast, and AQE splits a skewed athlete partition at run time;
    ``salt_buckets`` spreads hot athletes explicitly (see
    :func:`salted_equi_join`).
    """
    bio_cols = [c for c in CLEAN_BIOS_COLUMNS if c not in ("athlete_id", "NOC")]
    right = bios.select(
        F.col("athlete_id").alias("_bio_athlete_id"),
        *bio_cols,
        F.col("NOC").alias("bio_noc"),
    )
    joined = salted_equi_join(results, right, "athlete_id", "_bio_athlete_id", salt_buckets)
    return joined.select(*CLEAN_RESULTS_COLUMNS, *bio_cols, "bio_noc")


def join_bios_participations(bios: DataFrame, results: DataFrame,
                             salt_buckets: int | None = None) -> DataFrame:
    """Each biography repeated once per participation of its athlete.

    Output: the ten bios columns, then year, type, discipline, part_noc (the
    results' committee code) and event of the participation.  ``salt_buckets`` spreads
    athletes with very many participations (see :func:`salted_equi_join`).
    """
    parts = participations(results).select(
        F.col("athlete_id").alias("_part_athlete_id"),
        "year", "type", "discipline",
        F.col("noc").alias("_part_noc"),
        "event",
    )
    joined = salted_equi_join(parts, bios, "_part_athlete_id", "athlete_id", salt_buckets)
    return joined.select(
        *[bios[c] for c in CLEAN_BIOS_COLUMNS],
        parts["year"], parts["type"], parts["discipline"],
        parts["_part_noc"].alias("part_noc"),
        parts["event"],
    )

