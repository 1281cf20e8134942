"""Medal counts that follow corrections: a disqualification withdraws medals already counted.

Result lines and corrections are two streams of files.  For every athlete and Games a state keeps the
awards seen and whether they were withdrawn, so the order of arrival makes no difference.  When lines
or a correction arrive, the awards of their athlete and Games are appended to a log as they are now; an
award stands as long as any athlete's line still holds it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.cleaning import clean_result_columns
from podium.operators.relations import AWARD_KEY, filter_medalled, filter_non_youth
from podium.schemas import RAW_RESULTS_SCHEMA
from podium.streaming.ingest import _trigger, read_raw_stream

CORRECTIONS_SCHEMA = "athlete_id long, Games string"
_AWARD_SCHEMA = ("year int, type string, discipline string, noc string, event string, medal string")
_CHANGE_SCHEMA = "athlete_id long, games string, award string, stands boolean"


def medal_changes(raw_results: DataFrame, corrections: DataFrame) -> DataFrame:
    """The awards of every athlete and Games that something arrived for, over two streams.

    A row of ``corrections`` (athlete_id, Games) withdraws the medals of all lines with exactly this
    athlete and Games, whether they arrive before or after it.
    """
    lines = filter_non_youth(filter_medalled(raw_results.select(
        *clean_result_columns(raw_results), raw_results["Games"].alias("games")))).select(
        "athlete_id", "games", F.to_json(F.struct(*AWARD_KEY)).alias("award"))
    withdrawn = corrections.where("Games is not null").select(
        "athlete_id", F.col("Games").alias("games"), F.lit(None).cast("string").alias("award"))
    # Built-in aggregates keep the state: calling Python for each athlete and Games takes far longer.
    held = lines.union(withdrawn).groupBy("athlete_id", "games").agg(
        F.collect_set("award").alias("awards"), F.bool_and(F.col("award").isNotNull()).alias("stands"))
    return held.select("athlete_id", "games", F.explode("awards").alias("award"), "stands")


def running_corrected_medals(spark: SparkSession, results_dir: str, corrections_dir: str,
                             table_path: str, checkpoint_dir: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True,
                             processing_time: str | None = None) -> StreamingQuery:
    """Keep the log of award changes at ``table_path`` up to date with both folders."""
    changes = medal_changes(
        read_raw_stream(spark, results_dir, RAW_RESULTS_SCHEMA, max_files_per_trigger),
        read_raw_stream(spark, corrections_dir, CORRECTIONS_SCHEMA, max_files_per_trigger))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(table_path)

    writer = (changes.writeStream.outputMode("update").foreachBatch(append)
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, processing_time).start()


def read_corrected_medals(spark: SparkSession, table_path: str) -> DataFrame:
    """Awards per committee at this moment: (noc, reported_medals, total_medals).

    ``reported_medals`` counts all awards ever seen and ``total_medals`` those still standing.
    An athlete's award that fell once never stands again, so rows that a restart appended twice
    change nothing.
    """
    held = spark.read.schema(_CHANGE_SCHEMA).parquet(table_path).groupBy(
        "athlete_id", "games", "award").agg(F.bool_and("stands").alias("stands"))
    awards = held.groupBy("award").agg(F.bool_or("stands").alias("stands"))
    return (awards.select(F.from_json("award", _AWARD_SCHEMA)["noc"].alias("noc"), "stands")
            .groupBy("noc").agg(F.count("*").alias("reported_medals"),
                                F.count_if("stands").alias("total_medals")))
