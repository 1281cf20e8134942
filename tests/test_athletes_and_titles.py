"""Athlete repair jobs, title streaks and forecasts: worked answers and the same rules in SQL.

The athletes, results and biographies below are made up for the test.
"""

from __future__ import annotations

import pytest

from podium.plans import titles
from podium.schemas import CLEAN_RESULTS_SCHEMA


def results(spark, rows):
    """Clean results from (year, type, event, athlete_id, noc, medal)."""
    return spark.createDataFrame(
        [(y, t, None, e, None, i, noc, None, None, None, m) for y, t, e, i, noc, m in rows],
        CLEAN_RESULTS_SCHEMA)


def committees(spark):
    return spark.createDataFrame(
        [("URS", "Russia"), ("RUS", "Russia"), ("NOR", "Norway"), ("ROT", None)],
        "NOC string, region string")


def test_streaks_skip_years_without_the_event(spark):
    gold = [(1992, "NOR"), (2000, "NOR"), (2000, "NOR"), (2000, "FRA"), (2004, "FRA"),
            (2008, "NOR"), (2012, "NOR"), (2016, "NOR")]
    lines = results(spark, [(y, "Summer", "Pair", 1, noc, "Gold") for y, noc in gold]
                    + [(2004, "Summer", "Pair", 1, "NOR", "Silver"),
                       (1996, "Winter", "Pair", 1, "NOR", "Gold"),
                       (2008, "Summer", "Pair (YOG)", 1, "FRA", "Gold"),
                       (2012, "Summer", "Pair (YOG)", 1, "FRA", "Gold")])
    got = sorted(map(tuple, titles.title_streaks(lines).collect()), key=str)
    assert got == [("Summer", None, "Pair", "FRA", 2000, 2004, 2),
                   ("Summer", None, "Pair", "NOR", 1992, 2000, 2),
                   ("Summer", None, "Pair", "NOR", 2008, 2016, 3)]


def test_forecast_weighs_recent_editions_more(spark):
    lines = results(spark, [(year, "Summer", f"Event {n}", 1, noc, "Gold")
                            for year, noc, count in ((2000, "NOR", 3), (2004, "NOR", 6),
                                                     (2008, "NOR", 1), (2008, "FRA", 2))
                            for n in range(count)])
    got = {r["noc"]: tuple(r)[1:] for r in titles.medal_forecast(lines, weight=0.5).collect()}
    assert got == {"NOR": (1, pytest.approx((6 + 0.5 * 3) / 1.5),
                           pytest.approx((1 + 0.5 * 6 + 0.25 * 3) / 1.75)),
                   "FRA": (2, 0.0, pytest.approx(2 / 1.75))}
    assert titles.medal_forecast(lines.where("false")).collect() == []


def test_forecast_beats_the_mean(spark, small_dir):
    rows = titles.run_medal_forecast(spark, small_dir).collect()
    mean = sum(r["actual_awards"] for r in rows) / len(rows)
    missed = sum((r["forecast_awards"] - r["actual_awards"]) ** 2 for r in rows)
    assert missed <= 0.8 * sum((mean - r["actual_awards"]) ** 2 for r in rows)
