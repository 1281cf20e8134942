"""Jobs that fail part-way leave nothing half-done, and odd measurements are no numbers."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from podium.functions.bios import height_cm, weight_kg
from podium.operators.relations import salted_equi_join
from podium.plans import analytics, audits
from podium.schemas import CLEAN_BIOS_SCHEMA, CLEAN_RESULTS_SCHEMA
from podium.sources.parquet import save_clean_parquet
from podium.streaming.running import read_running_counts


def test_only_decimal_numbers_are_measurements(spark):
    texts = ["180 cm / 75.5 kg", "180d cm / 75f kg", "NaN cm / NaN kg", "Infinity cm / Infinity kg",
             "0x1p3 cm / 0x1p3 kg"]
    rows = spark.createDataFrame([(t,) for t in texts], "m string").select(
        height_cm(F.col("m")), weight_kg(F.col("m"))).collect()
    assert [tuple(r) for r in rows] == [(180.0, 75.5)] + [(None, None)] * 4


def test_an_existing_folder_stops_both_writes(spark, tiny_dir, tmp_path):
    (tmp_path / "bios").mkdir()
    with pytest.raises(FileExistsError):
        save_clean_parquet(spark, tiny_dir, f"{tmp_path}/results", f"{tmp_path}/bios")
    assert not (tmp_path / "results").exists()


def test_running_counts_survive_a_new_checkpoint(spark, tmp_path):
    log = [("FRA", 3, 7), ("FRA", 1, 0), ("FRA", 4, 1), ("GER", 2, 7)]
    spark.createDataFrame(log, "noc string, n long, batch_id long").write.parquet(f"{tmp_path}/log")
    counts = read_running_counts(spark, f"{tmp_path}/log", "noc", "n").collect()
    assert {tuple(r) for r in counts} == {("FRA", 4), ("GER", 2)}


def test_salted_joins_refuse_sides_they_would_repeat(spark):
    rows = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError, match="full"):
        salted_equi_join(rows, rows.withColumnRenamed("a", "b"), "a", "b", 4, "full")


def test_validation_summary_by_hand(spark):
    columns = "Games string, Event string, athlete_id long, NOC string, Pos string"
    line = ("2000 Summer Olympics", "Run", 1, "FRA", "1")
    results = spark.createDataFrame(
        [line, line, line, ("Olympics 1996", "Run", 2, "XXX", "DNF"), (None, "Run", 3, None, None)],
        columns)
    bios = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c"), (9, "d")], "athlete_id long, n string")
    committees = spark.createDataFrame([("FRA", "France")], "NOC string, region string")
    summary = audits.validation_summary(results, bios, committees)
    assert {tuple(r) for r in summary.collect()} == {
        ("duplicate_result_rows", 2, 5), ("repeated_bio_ids", 1, 4), ("results_without_bio", 1, 5),
        ("unknown_committee_codes", 2, 5), ("unparsed_games", 1, 5), ("unparsed_positions", 1, 5)}


def test_awards_and_births_by_country_by_hand(spark):
    """Two German codes are one country; a birthplace code that the list lacks counts nowhere."""
    committees = spark.createDataFrame(
        [("GER", "Germany"), ("GDR", "Germany"), ("FRA", "France")], "NOC string, region string")
    awards = [(1988, "GER", "Gold"), (1988, "GDR", "Gold"), (1988, "GDR", "Gold"), (1988, "FRA", "gold"),
              (1992, "ZZZ", "Silver"), (1992, "FRA", None)]
    results = spark.createDataFrame([], CLEAN_RESULTS_SCHEMA).unionByName(spark.createDataFrame(
        [(y, "Summer", "Rowing", "Eights", n, n, m) for y, n, m in awards],
        "year int, type string, discipline string, event string, noc string, team string, "
        "medal string"), allowMissingColumns=True)
    table = analytics.medal_table_by_region_and_games(results, committees).collect()
    assert {tuple(r) for r in table} == {
        (1988, "Summer", "Germany", 2, 0, 0, 2), (1988, "Summer", "France", 0, 0, 0, 1),
        (1992, "Summer", None, 0, 1, 0, 1)}
    births = [(1, "France", "GER"), (1, "France", "GER"), (2, "France", "FRA"), (3, "France", "QQQ"),
              (4, "France Germany", "FRA"), (5, None, "FRA")]
    bios = spark.createDataFrame([], CLEAN_BIOS_SCHEMA).unionByName(spark.createDataFrame(
        births, "athlete_id long, NOC string, born_country string"), allowMissingColumns=True)
    abroad = analytics.born_abroad_by_committee(bios, committees).collect()
    assert {tuple(r) for r in abroad} == {("France", 1), ("France Germany", 1)}
