"""Rate athletes by their finishing places, allowing for the strength of the others in each contest.

The logarithm of a place is expected to be the contest's level minus the logarithm of the athlete's
strength.  Strengths follow from levels, which leaves one equation per contest.  These are solved by
conjugate gradients: each step sends the contests' current directions to their athletes, adds them up
there, and sends the sums back.  Athletes far outnumber contests, so entries stay where they are, dealt
by athlete, and only numbers of contests travel; steps of a few numbers pass through the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.plans.star import value_key
from podium.sources.parquet import RawTables, materialize, shared_work_dir

#: No logarithm of a strength may be further than this from the exact solution.
TOLERANCE = 0.009
MOST_STEPS = 1000
#: Up to so many contests, their numbers (16 bytes each) are sent to every task instead of joined by a shuffle.
FEW_CONTESTS = 2_000_000


def dealt_entries(results: DataFrame) -> DataFrame:
    """The places of each athlete in each contest, added up, with all entries of an athlete in one partition.

    ``n`` counts the places, ``places`` adds up their logarithms and ``results`` counts those of the athlete.
    """
    return (results.where("place >= 1 and athlete_id is not null")
            .select("athlete_id", value_key("year", "type", "discipline", "event").alias("contest"), "place")
            .distinct().repartition("athlete_id").groupBy("athlete_id", "contest")
            .agg(F.count("*").alias("n"), F.sum(F.log("place")).alias("places"))
            .withColumn("results", F.sum("n").over(Window.partitionBy("athlete_id"))))


def answers(entries: DataFrame, contests: DataFrame, heard: Column) -> DataFrame:
    """What each contest gets back: (contest, answer).

    Every athlete adds up ``heard`` over its entries, with the numbers of ``contests`` beside them, and
    answers with a share of the sum for each place.
    """
    share = F.sum(heard).over(Window.partitionBy("athlete_id")) / (1 + F.col("results"))
    return (entries.join(contests, "contest").select("contest", (F.col("n") * share).alias("answer"))
            .groupBy("contest").agg(F.sum("answer").alias("answer")))


def athlete_strength(results: DataFrame) -> DataFrame:
    """The strength of every athlete with a place: (athlete_id, strength, results).

    Strengths and levels minimise the squared errors over all distinct results plus the squared
    logarithms of the strengths.  Strength 2 is expected at half the place number of strength 1.
    """
    entries = dealt_entries(results).persist()
    try:
        return _solved(entries)
    finally:
        entries.unpersist()


def _solved(entries: DataFrame) -> DataFrame:
    spark = entries.sparkSession

    def kept(df: DataFrame, label: str) -> DataFrame:
        return materialize(df, shared_work_dir(spark, label))

    n, results = F.col("n"), F.col("results")
    # ``weight`` is the share of an equation that depends on the contest's own level, ``margin`` what
    # is left of it when all levels are 1.
    contests = kept(entries.groupBy("contest").agg(
        F.sum("n").alias("size"), (F.sum("places") / F.sum("n")).alias("level"),
        F.sum(n - n * n / (1 + results)).alias("weight"), F.sum(n / (1 + results)).alias("margin")), "levels")
    few = contests.count() <= FEW_CONTESTS

    def sent(state: DataFrame, column: str) -> DataFrame:
        numbers = state.select("contest", column)
        return F.broadcast(numbers) if few else numbers

    state = contests.join(answers(entries, sent(contests, "level"), n * F.col("level") - F.col("places")),
                          "contest").withColumnRenamed("answer", "rest")
    state = kept(state.withColumn("direction", F.col("rest") / F.col("weight")), "levels")
    for _ in range(MOST_STEPS):
        state = kept(state.join(answers(entries, sent(state, "direction"), n * F.col("direction")), "contest")
                     .withColumn("change", F.col("size") * F.col("direction") - F.col("answer")).drop("answer"),
                     "levels")
        rest, change, weight = F.col("rest"), F.col("change"), F.col("weight")
        # No level is further from the solution than the largest rest by its margin, and no
        # logarithm of a strength further than the levels it follows from.
        worst, along, before, mixed, after = state.agg(
            F.max(F.abs("rest") / F.col("margin")), F.sum(F.col("direction") * change),
            F.sum(rest * rest / weight), F.sum(rest * change / weight), F.sum(change * change / weight)).first()
        if worst is None or worst <= TOLERANCE:
            return kept(entries.join(sent(state, "level"), "contest").groupBy("athlete_id").agg(
                F.exp(F.sum(n * F.col("level") - F.col("places")) / (1 + F.sum("n"))).alias("strength"),
                F.sum("n").alias("results")), "strengths")
        step = before / along
        turn = (before - 2 * step * mixed + step * step * after) / before
        left = rest - step * change
        state = state.select(
            "contest", "size", "weight", "margin",
            (F.col("level") + step * F.col("direction")).alias("level"),
            left.alias("rest"), (left / weight + turn * F.col("direction")).alias("direction"))
    raise RuntimeError(f"no solution after {MOST_STEPS} steps")


def run_athlete_strength(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strength ratings of all athletes from their finishing places."""
    return athlete_strength(RawTables(spark, source_dir).results)
