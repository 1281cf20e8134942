"""Streaming jobs: files arrive in two waves with a restart between them."""

from __future__ import annotations

import os
import uuid
from collections import Counter

from podium import streaming
from podium.plans import reports
from podium.sources.parquet import RawTables, table_path


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def run_waves(spark, scratch, source_dir, table, start):
    work = os.path.join(scratch, f"stream-{uuid.uuid4().hex}")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    raw = spark.read.parquet(table_path(source_dir, table))
    for wave in raw.randomSplit([1.0, 1.0], seed=3):
        wave.repartition(3).write.mode("append").parquet(landing)
        start(landing, out, ckpt).awaitTermination()
    return out


def test_running_counts_equal_batch_reports(spark, scratch, tiny_dir):
    results = RawTables(spark, tiny_dir).results
    medals = run_waves(spark, scratch, tiny_dir, "event_results",
                       lambda l, o, c: streaming.running_medal_counts(
                           spark, l, o, c, max_files_per_trigger=2))
    assert multiset(streaming.read_medal_counts(spark, medals)) == \
        multiset(reports.medal_counts_all_countries(results))
    years = run_waves(spark, scratch, tiny_dir, "event_results",
                      lambda l, o, c: streaming.running_participation_by_year(
                          spark, l, o, c, max_files_per_trigger=2))
    assert multiset(streaming.read_participation_by_year(spark, years)) == \
        multiset(reports.participation_by_year(results))


def test_a_replayed_update_batch_changes_no_count(spark, scratch):
    from podium.streaming.running import _update_appender

    path = os.path.join(scratch, f"log-{uuid.uuid4().hex}")
    write = _update_appender(path)
    first = spark.createDataFrame([("NOR", 2), (None, 1)], "noc string, total_medals bigint")
    second = spark.createDataFrame([("NOR", 3)], "noc string, total_medals bigint")
    write(first, 0)
    write(second, 1)
    write(second, 1)
    got = multiset(streaming.read_medal_counts(spark, path))
    assert got == Counter({("NOR", 3): 1, (None, 1): 1})


def test_compacted_counts_replace_the_log_before_them(spark, scratch, monkeypatch):
    from podium.streaming import running

    monkeypatch.setattr(running, "COMPACT_BATCHES", 3)
    path = os.path.join(scratch, f"log-{uuid.uuid4().hex}")
    write = running._update_appender(path)
    files = []
    for batch in [0, 1, 2, 2, 3, 4, 5, 6]:
        write(spark.createDataFrame([("NOR", batch + 1), (f"C{batch}", 1), (None, 1)],
                                    "noc string, total_medals bigint").coalesce(1), batch)
        counts = streaming.read_medal_counts(spark, path)
        files.append(len(counts.inputFiles()))
        assert multiset(counts) == Counter(
            [("NOR", batch + 1), (None, 1), *((f"C{n}", 1) for n in range(batch + 1))])
    assert files == [1, 2, 1, 1, 2, 3, 1, 2]
    # A stream that starts again with a new checkpoint counts its batches from 0.
    write(spark.createDataFrame([("NOR", 9)], "noc string, total_medals bigint"), 0)
    assert ("NOR", 9) in multiset(streaming.read_medal_counts(spark, path))
