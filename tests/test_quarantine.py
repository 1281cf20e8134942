"""The split of result lines into accepted and quarantined ones."""

from __future__ import annotations

import uuid

import pytest

from podium.plans.quarantine import (
    QUARANTINE_RESULTS_SQL,
    mark_faulty_results,
    quarantine_results,
)
from podium.schemas import RAW_RESULTS_SCHEMA
from tests.compare import assert_same_rows
from tests.conftest import duck


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_quarantine_matches_sql_and_loses_no_line(spark, scratch, small_dir, odd_dir, scale):
    source = small_dir if scale == "small" else odd_dir
    base = f"{scratch}/quarantine-{uuid.uuid4().hex}"
    got = quarantine_results(spark, source, f"{base}/accepted", f"{base}/faulty").collect()
    con = duck(source)
    assert_same_rows(got, con.execute(QUARANTINE_RESULTS_SQL).fetchall())
    lines = con.execute("SELECT count(*) FROM event_results").fetchone()[0]
    assert spark.read.parquet(f"{base}/accepted").count() + len(got) == lines


def test_reasons_of_single_lines(spark):
    # Made-up lines, each with the reasons it should get.
    good = ("1996 Summer Olympics", "Judo", "Open", "A B", 1, "FRA", None, "1", "Gold")
    lines = [
        (good, []), (good, ["repeat"]),
        (("Olympic Games 1996", *good[1:]), ["no_edition"]),
        ((None, "Judo", "Open", "A B", None, None, None, None, "gold"),
         ["no_edition", "unknown_committee", "no_biography", "unknown_medal"]),
        ((*good[:5], "fra", None, "2", None), ["unknown_committee"]),
        ((*good[:4], 2, *good[5:]), ["no_biography"]),
        ((*good[:8], ""), ["unknown_medal"]),
    ]
    raw = spark.createDataFrame([line for line, _ in lines], RAW_RESULTS_SCHEMA)
    bios = spark.createDataFrame([(1,), (1,), (None,)], "athlete_id long")
    committees = spark.createDataFrame([("FRA",), (None,)], "NOC string")
    marked = mark_faulty_results(raw, bios, committees).collect()
    assert_same_rows(marked, [(*line, reasons) for line, reasons in lines])
