"""Shapes of the physical plans: what runs where, what reaches the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from podium.plans import analytics, audits, pipeline, reports, tables
from podium.sources.parquet import RawTables


def plan_text(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


ALL_JOBS = [
    tables.run_clean_results, tables.run_clean_bios, tables.run_join_results_bios,
    tables.run_join_bios_participations, reports.run_top_athletes,
    reports.run_physique_by_birth_country, reports.run_participation_by_country,
    audits.run_validation_summary, audits.run_parse_quality_profile, audits.run_date_parse,
    analytics.run_top_athletes_per_committee, analytics.run_age_by_games,
    analytics.run_physique_by_discipline, pipeline.run_report_suite_from_raw,
]


@pytest.mark.parametrize("job", ALL_JOBS, ids=lambda j: j.__name__)
def test_no_python_evaluation(spark, tiny_dir, capsys, job):
    text = plan_text(job(spark, tiny_dir), capsys)
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                 "MapInPandas", "PythonUDF"):
        assert node not in text


@pytest.mark.parametrize("job", [tables.run_clean_results, tables.run_clean_bios])
def test_cleaning_is_one_stage(spark, tiny_dir, capsys, job):
    text = plan_text(job(spark, tiny_dir), capsys)
    assert "Exchange" not in text and "Sort" not in text


def test_medal_filters_reach_the_scan_and_unused_columns_are_not_read(spark, tiny_dir, capsys):
    text = plan_text(reports.run_medals_by_country(spark, tiny_dir), capsys)
    assert "IsNotNull(Medal)" in text
    assert "Not(StringEndsWith(Event,(YOG)))" in text
    read_schema = next(line for line in text.splitlines() if line.startswith("ReadSchema"))
    for unused in ("As", "Team", "Pos", "athlete_id"):
        assert f"{unused}:" not in read_schema


def test_top_k_keeps_only_k_rows_per_task(spark, tiny_dir, capsys):
    text = plan_text(reports.run_medals_by_country(spark, tiny_dir), capsys)
    assert "TakeOrderedAndProject" in text


def test_count_distinct_is_combined_before_the_shuffle(spark, tiny_dir, capsys):
    text = plan_text(reports.run_participation_by_year(spark, tiny_dir), capsys)
    # The first exchange hashes (year, athlete_id) pairs, already deduplicated per task.
    first_exchange = text.split("Arguments: hashpartitioning(")[1].split(")")[0]
    assert "year" in first_exchange and "athlete_id" in first_exchange


def test_results_side_is_aggregated_before_the_join(spark, tiny_dir, capsys):
    text = plan_text(reports.run_top_athletes(spark, tiny_dir), capsys)
    join_at = min(i for i in (text.find("BroadcastHashJoin"), text.find("SortMergeJoin"))
                  if i >= 0)
    assert "HashAggregate" in text[join_at:]


def test_a_busy_year_is_spread_over_several_sort_tasks(spark):
    # Made-up lines: one year holds almost every row.
    rows = [(2024, f"e{i % 50}", i) for i in range(4000)] + [(1996, "e", 1)] * 10
    df = spark.createDataFrame(rows, "year int, event string, athlete_id bigint") \
        .withColumn("discipline", F.lit("d")).withColumn("place", F.lit(1))
    from podium.operators.cleaning import sort_results_by_year

    # Small data would be coalesced into one partition; look at the range split itself.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = sort_results_by_year(df.repartition(8)).rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(sizes) == len(rows)
    assert max(sizes) < len(rows) / 2


def test_publishing_order_is_newest_year_first_with_unknown_years_last(spark, odd_dir):
    from podium.plans.tables import run_sort_results_by_year

    years = [r.year for r in run_sort_results_by_year(spark, odd_dir).select("year").collect()]
    known = [y for y in years if y is not None]
    assert known == sorted(known, reverse=True)
    assert years == known + [None] * (len(years) - len(known))


def test_salted_joins_give_the_same_rows(spark, tiny_dir):
    from collections import Counter

    from podium.operators.relations import join_bios_participations, join_results_bios
    from podium.sources.parquet import RawTables

    t = RawTables(spark, tiny_dir)
    for join, args in ((join_results_bios, (t.results, t.bios)),
                       (join_bios_participations, (t.bios, t.results))):
        plain = Counter(tuple(r) for r in join(*args).collect())
        salted = join(*args, salt_buckets=7)
        assert "_salt" not in " ".join(salted.columns)
        assert Counter(tuple(r) for r in salted.collect()) == plain


def test_salting_spreads_one_hot_athlete(spark):
    from podium.operators.relations import salted_equi_join

    # Made-up rows: one athlete holds every line.
    big = spark.range(4000).select(F.lit(7).alias("athlete_id"), F.col("id").alias("line"))
    small = spark.createDataFrame([(7, "x")], "athlete_id bigint, name string") \
        .withColumnRenamed("athlete_id", "aid")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = salted_equi_join(big, small, "athlete_id", "aid", 8)
        sizes = joined.rdd.glom().map(len).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert sum(sizes) == 4000
    assert max(sizes) < 4000 / 2
