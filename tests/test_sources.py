"""Parquet folders and JDBC publishing, against an in-process Derby database.

Derby runs inside the Spark JVM with an in-memory database per test, so no
server or port is involved.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter

import pytest
from podium.schemas import CLEAN_BIOS_SCHEMA, MissingColumnsError
from podium.sources.parquet import RawTables, save_clean_parquet, scan_results


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_scan_names_missing_columns(spark, scratch):
    path = os.path.join(scratch, f"partial-{uuid.uuid4().hex}")
    spark.createDataFrame([("1996 Summer Olympics", 1)], "Games string, athlete_id bigint") \
        .write.parquet(path)
    with pytest.raises(MissingColumnsError) as err:
        scan_results(spark, path)
    assert "Medal" in str(err.value) and "Pos" in str(err.value)


def test_save_clean_parquet_round_trip_and_modes(spark, scratch, tiny_dir):
    base = os.path.join(scratch, f"clean-{uuid.uuid4().hex}")
    counts = dict(save_clean_parquet(spark, tiny_dir, f"{base}/r", f"{base}/b").collect())
    tables = RawTables(spark, tiny_dir)
    assert counts == {"results": tables.raw_results.count(), "bios": tables.raw_bios.count()}
    back = spark.read.parquet(f"{base}/b")
    assert back.schema == CLEAN_BIOS_SCHEMA
    assert multiset(back) == multiset(tables.bios)
    with pytest.raises(Exception):
        save_clean_parquet(spark, tiny_dir, f"{base}/r", f"{base}/b")
    again = dict(save_clean_parquet(spark, tiny_dir, f"{base}/r", f"{base}/b",
                                    mode="overwrite").collect())
    assert again == counts


def test_work_folders_come_from_the_session(spark):
    from podium.sources.parquet import shared_work_dir

    base = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    first, second = shared_work_dir(spark, "x"), shared_work_dir(spark, "x")
    assert first.startswith(base.rstrip("/") + "/") and first != second


def test_materialize_reads_back_the_same_rows(spark, scratch):
    from podium.sources.parquet import materialize

    # Made-up rows, NULLs included.
    df = spark.createDataFrame([(1, "a"), (None, None), (1, "a")], "k bigint, v string")
    back = materialize(df, os.path.join(scratch, f"m-{uuid.uuid4().hex}"))
    assert back.schema == df.schema
    assert multiset(back) == multiset(df)
