"""Running counts kept up to date as raw result files arrive.

Both counts need "each thing once" across files: an award whose crew lines
arrive in different files, an athlete seen in many files.  A streaming
``dropDuplicates`` on the key keeps the keys already seen in the state store
(partitioned by key across the shuffle partitions, checkpointed with the
query), and the aggregation on top keeps the counts.

The output folder is an append-only log: after each batch the counts that
changed are appended with the batch id (update mode), and
:func:`read_running_counts` takes the largest count of each key.  Nothing is
ever overwritten, so a reader never sees a half-written table, and a batch
replayed after a restart appends the same rows again, which the reader
collapses.

Every :data:`COMPACT_BATCHES` batches the stream saves the counts so far as one small table.  From
then on readers take that table and the changes after it, so reading costs the same however
long the stream runs.  The older changes stay on storage for readers that have begun; they may be
deleted by hand or by the storage's expiry rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from podium.operators.cleaning import clean_results
from podium.operators.relations import AWARD_KEY, filter_medalled, filter_non_youth
from podium.schemas import RAW_RESULTS_SCHEMA
from podium.sources.parquet import path_exists
from podium.sources.snapshots import SavedTables
from podium.streaming.ingest import _trigger, read_raw_stream

#: Batches after which the counts so far are saved as one table.
COMPACT_BATCHES = 100


def medal_count_stream(raw_stream: DataFrame) -> DataFrame:
    """Award counts per committee over a stream of raw result lines."""
    awards = (filter_non_youth(filter_medalled(clean_results(raw_stream)))
              .select(*AWARD_KEY).dropDuplicates(list(AWARD_KEY)))
    return awards.groupBy("noc").agg(F.count(F.lit(1)).alias("total_medals"))


def participation_by_year_stream(raw_stream: DataFrame) -> DataFrame:
    """Distinct participating athletes per year over a stream of raw result lines."""
    seen = (filter_non_youth(clean_results(raw_stream)).select("year", "athlete_id")
            .dropDuplicates(["year", "athlete_id"]))
    return seen.groupBy("year").agg(F.count("athlete_id").alias("athlete_count"))


BATCH_COLUMN = "batch_id"


def _saved_counts(spark: SparkSession, table_path: str) -> tuple[SavedTables, int | None, str]:
    """The compacted counts, the newest of their snapshots, and the folder of the changes after it.

    Spark skips folders with a leading underscore when it reads the log around them.
    """
    saved = SavedTables(spark, f"{table_path}/_compacted")
    newest = saved.current()
    return saved, newest, table_path if newest is None else f"{saved.path}/changes-{newest:08d}"


def compact_running_counts(spark: SparkSession, table_path: str, key: str, count: str) -> None:
    """Save the current counts as one table, which readers use instead of the changes before it.

    Only the stream that appends to the log may call this, between two of its batches.
    """
    saved, _, _ = _saved_counts(spark, table_path)
    saved.replace({"counts": read_running_counts(spark, table_path, key, count)})


def _update_appender(table_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _, _, changes = _saved_counts(spark, table_path)
        (batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("bigint"))
         .write.mode("append").parquet(changes))
        if (batch_id + 1) % COMPACT_BATCHES == 0:
            compact_running_counts(spark, table_path, *batch.columns)

    return write


def _keep_counts(counts: DataFrame, table_path: str, checkpoint_dir: str,
                 available_now: bool, processing_time: str | None) -> StreamingQuery:
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(_update_appender(table_path))
              .option("checkpointLocation", checkpoint_dir))
    return _trigger(writer, available_now, processing_time).start()


def read_running_counts(spark: SparkSession, table_path: str, key: str,
                        count: str) -> DataFrame:
    """The current count of every key: the largest in the log.

    Counts of distinct things only grow, so the largest is the latest, also when the
    stream started again with a new checkpoint and counts from the beginning.
    """
    saved, newest, changes = _saved_counts(spark, table_path)
    if newest is None:
        log = spark.read.parquet(changes)
    else:
        log = saved.read("counts")
        if path_exists(spark, changes):
            log = log.union(spark.read.parquet(changes).select(key, count))
    return log.groupBy(key).agg(F.max(count).alias(count))


def read_medal_counts(spark: SparkSession, table_path: str) -> DataFrame:
    """Current award counts per committee, as kept by :func:`running_medal_counts`."""
    return read_running_counts(spark, table_path, "noc", "total_medals")


def read_participation_by_year(spark: SparkSession, table_path: str) -> DataFrame:
    """Current distinct athletes per year, as kept by :func:`running_participation_by_year`."""
    return read_running_counts(spark, table_path, "year", "athlete_count")


def running_medal_counts(spark: SparkSession, landing_dir: str, table_path: str,
                         checkpoint_dir: str, max_files_per_trigger: int | None = None,
                         available_now: bool = True,
                         processing_time: str | None = None) -> StreamingQuery:
    """Keep award counts per committee in the Parquet log ``table_path``."""
    stream = read_raw_stream(spark, landing_dir, RAW_RESULTS_SCHEMA, max_files_per_trigger)
    return _keep_counts(medal_count_stream(stream), table_path, checkpoint_dir,
                        available_now, processing_time)


def running_participation_by_year(spark: SparkSession, landing_dir: str, table_path: str,
                                  checkpoint_dir: str,
                                  max_files_per_trigger: int | None = None,
                                  available_now: bool = True,
                                  processing_time: str | None = None) -> StreamingQuery:
    """Keep distinct participating athletes per year in the Parquet log ``table_path``."""
    stream = read_raw_stream(spark, landing_dir, RAW_RESULTS_SCHEMA, max_files_per_trigger)
    return _keep_counts(participation_by_year_stream(stream), table_path, checkpoint_dir,
                        available_now, processing_time)
