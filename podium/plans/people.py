"""Find people filed under several athlete ids with misspelt names.

Names at most one character apart are found without comparing all of them.  A replaced character leaves
equal names once it is taken out of both at the same place; an extra character leaves the shorter name
once it is taken out of the longer one.  So each name is filed under what is left without each of its
characters, and only names filed together are linked.

Most names resemble no other one, so names are first filed under their two halves: a single changed character
leaves one of them as it was.  Only names that share a half are filed under texts without a character, and
that takes place where the half was filed, so these many texts aren't shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.bios import display_name
from podium.plans.components import connected_components
from podium.sources.parquet import RawTables

BIRTH_YEAR_PATTERN = r"[0-9]{4}"


HALF = ["year", "country", "half"]


def _sharing_a_half(names: DataFrame) -> DataFrame:
    """Names filed under each of their halves, without those that are alone there.

    A file holds names of one length and, with ``longer``, names with one character more that keep the half
    when that character is taken out.  ``half`` is a hash; files that it mixes up are told apart later on.
    """
    length = F.length("name")
    halves = F.array(*[
        F.struct(F.xxhash64(size, F.lit(side), text(size)).alias("half"), F.lit(longer).alias("longer"))
        for longer, size in ((False, length), (True, length - 1))
        for side, text in (("start", lambda size: F.substring("name", F.lit(1), F.floor(size / 2).cast("int"))),
                           ("end", lambda size: F.substring("name", 1 + length - F.ceil(size / 2).cast("int"),
                                                            length)))])
    together = Window.partitionBy(*HALF)
    return (names.select("node", "year", "country", "name", F.inline(halves))
            .withColumns({"rows": F.count("*").over(together),
                          "shorter": F.count(F.when(~F.col("longer"), 1)).over(together)})
            .where("rows > 1 and shorter > 0").drop("rows", "shorter"))


def _shared_files(names: DataFrame) -> DataFrame:
    """Names at most one character apart: all ``nodes`` of a file belong to its ``centre``."""
    def without(place):
        return F.concat(F.substring("name", F.lit(1), place - 1),
                        F.substring("name", place + 1, F.length("name")))

    # Place 0 holds whole names and longer names without any one character, the others tell the place.
    places = F.sequence(F.lit(1), F.length("name"))
    filed = F.when(F.col("longer"), F.transform(places, lambda p: F.struct(
        F.lit(0).alias("place"), without(p).alias("text")))).otherwise(F.concat(
            F.array(F.struct(F.lit(0).alias("place"), F.col("name").alias("text"))),
            F.transform(places, lambda p: F.struct(p.alias("place"), without(p).alias("text")))))
    # Equal names are one node by now, so a file holds no more names than there are characters to
    # put into one place (or into any place of the whole name).
    return (names.select("node", "longer", *HALF, F.inline(filed))
            .groupBy(*HALF, "place", "text")
            .agg(F.collect_set("node").alias("nodes"),
                 F.min(F.when(~F.col("longer"), F.col("node"))).alias("centre"))
            .where("size(nodes) > 1 and centre is not null"))


def same_person_bios(raw_bios: DataFrame) -> DataFrame:
    """The athletes that are one person under several ids: (athlete_id, person_id).

    Biographies belong to one person if birth year and country are equal and the names are equal or differ
    by one character inserted, removed or replaced; what is linked through others counts too.
    ``person_id`` is the person's smallest id.  Athletes linked to nobody are left out.  Missing years,
    countries and names, and empty names, match nothing.
    """
    person = ["name", "year", "country"]
    rows = raw_bios.select(
        F.col("athlete_id").cast("bigint").alias("athlete_id"),
        display_name(F.col("Used_name")).alias("name"),
        F.regexp_extract("Born", BIRTH_YEAR_PATTERN, 0).alias("year"),
        F.col("NOC").alias("country")).where(
        "athlete_id is not null and name != '' and year != '' and country is not null").distinct()
    names = rows.groupBy(*person).agg(F.min("athlete_id").alias("node"))
    namesakes = rows.join(names, person).where("athlete_id != node").select("athlete_id", "node")
    misspelt = _shared_files(_sharing_a_half(names)).select(
        F.explode("nodes").alias("athlete_id"), F.col("centre").alias("node"))
    return connected_components(namesakes.union(misspelt)).select(
        F.col("id").alias("athlete_id"), F.col("component").alias("person_id"))


def run_same_person_bios(spark: SparkSession, source_dir: str) -> DataFrame:
    """People with several athlete ids, by names at most one character apart."""
    return same_person_bios(RawTables(spark, source_dir).raw_bios)
