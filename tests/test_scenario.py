"""The seven reports on a small hand-built scenario with worked answers.

The athletes, events and results below are made up for the test.  Each row
exercises one rule: a crew medal counted once, a repeated line, two seasons
in one year, an unknown year, a youth event, a line without a biography, a
NULL event, namesakes, an athlete with no weight.
"""

from __future__ import annotations

import pytest

from podium.plans import pipeline, reports
from podium.schemas import CLEAN_BIOS_SCHEMA, CLEAN_RESULTS_SCHEMA

BIOS = [
    # athlete_id, name, born_country, NOC, height_cm, weight_kg
    (1, "Ari Vale", "NOR", "Norway", 190.0, 90.0),
    (2, "Bo Lund", "NOR", "Norway", 170.0, 70.0),
    (3, "Ari Vale", "", "France Spain", 180.0, None),
    (4, "Cy Moor", None, "France", 160.0, 50.0),
    (5, "Di Roux", "FRA", "France", 175.0, 65.0),
]

RESULTS = [
    # year, type, discipline, event, athlete_id, noc, medal
    (1992, "Summer", "Rowing", "Pair", 1, "NOR", "Gold"),
    (1992, "Summer", "Rowing", "Pair", 2, "NOR", "Gold"),
    (1992, "Summer", "Rowing", "Pair", 2, "NOR", "Gold"),
    (1992, "Winter", "Luge", "Single", 1, "NOR", "Silver"),
    (1996, "Summer", "Rowing", "Single", 1, "NOR", None),
    (None, "", "Rowing", "Single", 3, "FRA", "Bronze"),
    (2010, "Summer", "Rowing", "Single (YOG)", 4, "FRA", "Gold"),
    (1996, "Summer", "Rowing", "Single", 9, "ITA", "Gold"),
    (2000, "Summer", "Rowing", None, 1, "NOR", "Bronze"),
]


@pytest.fixture(scope="module")
def tables(spark):
    bios = spark.createDataFrame(
        [(i, n, None, None, None, c, noc, h, w, None) for i, n, c, noc, h, w in BIOS],
        CLEAN_BIOS_SCHEMA)
    results = spark.createDataFrame(
        [(y, t, d, e, None, i, noc, None, None, None, m) for y, t, d, e, i, noc, m in RESULTS],
        CLEAN_RESULTS_SCHEMA)
    return results, bios


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_medals_by_country(tables):
    results, _ = tables
    assert rows(reports.medals_by_country(results)) == [("NOR", 2), ("FRA", 1), ("ITA", 1)]


def test_athletes_by_birth_country(tables):
    _, bios = tables
    assert rows(reports.athletes_by_birth_country(bios)) == [
        ("NOR", 2), ("", 1), ("FRA", 1), (None, 1)]


def test_top_athletes(tables):
    results, bios = tables
    assert rows(reports.top_athletes(results, bios)) == [
        ("Ari Vale", 3), ("Bo Lund", 2), ("Ari Vale", 1), ("Cy Moor", 1)]


def test_physique_is_weighted_by_participation(tables):
    results, bios = tables
    # Athlete 1 has three participations, athlete 2 one: (3*190+170)/4 and (3*90+70)/4.
    # An unweighted mean would give 180.0 and 80.0.
    assert rows(reports.physique_by_birth_country(results, bios)) == [("NOR", 185.0, 85.0)]


def test_medals_by_discipline(tables):
    results, _ = tables
    assert rows(reports.medals_by_discipline(results)) == [("Rowing", 3), ("Luge", 1)]


def test_participation_by_country(tables):
    results, bios = tables
    assert rows(reports.participation_by_country(results, bios)) == [
        ("Norway", 2), ("France Spain", 1)]


def test_participation_by_year_puts_unknown_year_last(tables):
    results, _ = tables
    assert rows(reports.participation_by_year(results)) == [(1992, 2), (1996, 2), (None, 1)]


def test_report_suite_tags_every_report(tables):
    results, bios = tables
    suite = pipeline.report_suite(results, bios).collect()
    assert {r.report for r in suite} == {
        "medals_by_country", "athletes_by_birth_country", "top_athletes",
        "physique_by_birth_country", "medals_by_discipline", "participation_by_country",
        "participation_by_year"}
    assert len(suite) == 3 + 4 + 4 + 1 + 2 + 2 + 3


def test_repeated_line_changes_no_report_but_top_athletes(spark, tables):
    results, bios = tables
    doubled = results.unionByName(results.limit(1))
    for report in (reports.medals_by_country, reports.medals_by_discipline,
                   reports.participation_by_year):
        assert rows(report(doubled)) == rows(report(results))
    assert rows(reports.participation_by_country(doubled, bios)) == \
        rows(reports.participation_by_country(results, bios))
    assert rows(reports.top_athletes(doubled, bios))[0] == ("Ari Vale", 4)


def test_full_medal_table_sums_to_award_count(tables):
    results, _ = tables
    full = reports.medal_counts_all_countries(results)
    assert sum(r.total_medals for r in full.collect()) == 4
