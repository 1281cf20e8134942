"""Persons with several ids, year spans, strengths, estimates and corrected medals by plain versions.

The athletes and results below are made up for the test.
"""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from podium import streaming
from podium.plans import components, people, physique, spans, strength
from podium.schemas import CLEAN_BIOS_SCHEMA, CLEAN_RESULTS_SCHEMA, RAW_BIOS_SCHEMA, RAW_RESULTS_SCHEMA


def frame(spark, schema, lines):
    return spark.createDataFrame([tuple(line.get(f.name) for f in schema) for line in lines], schema)


def distance(one: str, two: str) -> int:
    """Edit distance by its definition."""
    row = list(range(len(two) + 1))
    for i, a in enumerate(one, 1):
        row, last = [i], row
        for j, b in enumerate(two, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (a != b)))
    return row[-1]


@pytest.mark.parametrize("share", [2_000_000, 4])
def test_same_person_bios(spark, monkeypatch, share):
    monkeypatch.setattr(components, "TASK_EDGES", share)
    rng = np.random.default_rng(1)
    names = ["".join(rng.choice(list("abé"), rng.integers(0, 6))) for _ in range(120)] + [None, "a•b"]
    lines = [{"athlete_id": k % 110 - 20, "Used_name": name, "NOC": ("X", "Y", None)[k % 7 % 3],
              "Born": ("3 May 1900", "1900 or 1901", "in Oslo", None)[k % 9 % 4]}
             for k, name in enumerate(names)] * 2
    known = [(r["athlete_id"], r["Used_name"].replace("•", " "), r["NOC"]) for r in lines
             if r["Used_name"] and r["NOC"] and "1900" in (r["Born"] or "")]
    links = [(a[0], b[0]) for a, b in itertools.combinations(known, 2)
             if a[0] != b[0] and a[2] == b[2] and distance(a[1], b[1]) <= 1]
    root = {i: i for link in links for i in link}
    for _ in root:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = people.same_person_bios(frame(spark, RAW_BIOS_SCHEMA, lines)).collect()
    assert root and {r["athlete_id"]: r["person_id"] for r in found} == root and len(found) == len(root)


def test_only_names_that_share_a_half_are_filed_further(spark, capsys):
    names = ["Anna Berg", "Anna Borg", "Ana Berg", "Carl Lund", "Dora Holm"]
    nodes = spark.createDataFrame([(k, "1900", "X", name) for k, name in enumerate(names)],
                                  "node long, year string, country string, name string")
    sharing = people._sharing_a_half(nodes)
    assert {r["name"] for r in sharing.collect()} == set(names[:3])
    people._shared_files(sharing).explain()
    # Names are dealt by their halves once; their texts without a character stay there.
    assert capsys.readouterr().out.count("Exchange") == 1


def test_year_spans(spark):
    years = {1900: range(0, 4000), 1904: range(3000, 9000), 1908: range(5), 1912: range(8000, 8100)}
    lines = [{"year": y, "event": "Run", "athlete_id": i} for y, ids in years.items() for i in ids]
    lines += [{"year": 1916, "event": "Run (YOG)", "athlete_id": 1}, {"event": "Run", "athlete_id": 1}]
    summaries = spans.year_summaries(frame(spark, CLEAN_RESULTS_SCHEMA, lines))
    found = {(r[0], r[1]): r[2] for r in spans.participation_by_year_span(summaries).collect()}
    want = {(a, b): len({i for y in years if a <= y <= b for i in years[y]})
            for a in years for b in years if a <= b}
    assert found.keys() == want.keys()
    assert all(abs(found[k] - want[k]) <= 0.05 * want[k] for k in want)


def test_strength_solves_the_equations(spark):
    rng = np.random.default_rng(2)
    lines = [{"year": 1900 + int(c % 5), "event": ("Run", None)[c % 2], "discipline": f"d{c % 7}",
              "athlete_id": int(i), "place": int(p)}
             for c in range(70) for p, i in enumerate(rng.choice(40, 8, replace=False), 1)]
    lines += [{"athlete_id": 99, "place": 1}, {"athlete_id": 98, "place": 0}, {"athlete_id": 97}]
    results = {(r.get("year"), r.get("discipline"), r.get("event"), r["athlete_id"], r["place"])
               for r in lines if r.get("place")}
    ids, contests = (sorted({r[3] for r in results}), sorted({r[:3] for r in results}, key=str))
    rows = np.zeros((len(results) + len(ids), len(ids) + len(contests)))
    logs = np.zeros(len(rows))
    for k, (*contest, athlete, place) in enumerate(results):
        rows[k, ids.index(athlete)], rows[k, len(ids) + contests.index(tuple(contest))] = -1, 1
        logs[k] = np.log(place)
    rows[len(results):, :len(ids)] = np.eye(len(ids))
    want = np.exp(np.linalg.lstsq(rows, logs, rcond=None)[0][:len(ids)])
    found = {r["athlete_id"]: r for r in
             strength.athlete_strength(frame(spark, CLEAN_RESULTS_SCHEMA, lines * 2)).collect()}
    assert sorted(found) == ids
    assert all(abs(found[i]["strength"] / w - 1) < 0.01 for i, w in zip(ids, want, strict=True))
    assert found[0]["results"] == sum(r[3] == 0 for r in results)


@pytest.mark.parametrize("few", [strength.FEW_CONTESTS, 0])
def test_strength_is_the_same_however_levels_travel(spark, monkeypatch, few):
    monkeypatch.setattr(strength, "FEW_CONTESTS", few)
    lines = [{"event": event, "athlete_id": i, "place": i} for event in ("Run", "Jump") for i in (1, 2)]
    found = {r["athlete_id"]: r["strength"] for r in
             strength.athlete_strength(frame(spark, CLEAN_RESULTS_SCHEMA, lines)).collect()}
    # Both levels are half the logarithm of 2; the athletes stand two thirds of that above and below.
    assert found == pytest.approx({1: 2 ** (1 / 3), 2: 2 ** (-1 / 3)}, rel=0.01)


def test_entries_stay_with_their_athletes(spark, capsys):
    lines = [{"event": event, "athlete_id": i, "place": i} for event in ("Run", "Jump") for i in (1, 2)]
    entries = strength.dealt_entries(frame(spark, CLEAN_RESULTS_SCHEMA, lines)).persist()
    levels = entries.groupBy("contest").agg(F.lit(1.0).alias("level"))
    assert entries.count() == 4
    strength.answers(entries, F.broadcast(levels), F.col("n") * F.col("level")).explain()
    entries.unpersist()
    plan = capsys.readouterr().out
    # One shuffle, of sums by contest, stands above the first reading of the entries.
    above = plan[:plan.index("Window")]
    assert above.count("Exchange") == 1 and "Exchange hashpartitioning(contest" in above
    assert "Exchange" not in plan[plan.index("Window"):plan.index("BroadcastHashJoin")]


def test_own_measurements_do_not_enter_their_estimates(spark):
    rng = np.random.default_rng(3)
    sexes = {i: ("Male", "Female")[i % 2] for i in range(60)}
    raw = frame(spark, RAW_BIOS_SCHEMA, [{"athlete_id": i, "Sex": s} for i, s in sexes.items()])
    results = frame(spark, CLEAN_RESULTS_SCHEMA, [
        {"athlete_id": i, "event": "Run", "discipline": f"d{i % 3}"} for i in range(50)])
    heights = 170 + 10 * (np.arange(60) % 2) + rng.normal(0, 5, 60)

    def estimates(changed: dict) -> dict:
        bios = [{"athlete_id": i, "height_cm": float(heights[i]) if i % 5 else None,
                 "weight_kg": float(heights[i] - 100) if i % 4 else None} | changed.get(i, {})
                for i in range(60)]
        found = physique.estimate_measurements(results, frame(spark, CLEAN_BIOS_SCHEMA, bios), raw)
        return {r["athlete_id"]: r for r in found.collect()}

    before, after = estimates({}), estimates({7: {"height_cm": 250.0}, 11: {"weight_kg": 300.0}})
    assert len(before) == 60 and all(r["estimated_height_cm"] and r["estimated_weight_kg"]
                                     for r in before.values())
    assert before[7]["estimated_height_cm"] == pytest.approx(after[7]["estimated_height_cm"])
    assert before[9]["estimated_height_cm"] != pytest.approx(after[9]["estimated_height_cm"])
    # Weight is height less 100 here, so the line finds it exactly.
    assert before[11]["estimated_weight_kg"] == pytest.approx(heights[11] - 100)
    alone = estimates({i: {"height_cm": None, "weight_kg": None} for i in range(60)})
    assert {r["estimated_height_cm"] for r in alone.values()} == {None}


def test_corrections_lower_counts_in_any_order(spark, tmp_path):
    games = "2000 Summer Olympics"

    def line(athlete, event, noc, medal="Gold"):
        return {"Games": games, "Event": event, "athlete_id": athlete, "NOC": noc, "Medal": medal}

    def arrive(lines, corrections):
        frame(spark, RAW_RESULTS_SCHEMA, lines).write.mode("append").parquet(f"{tmp_path}/results")
        spark.createDataFrame(corrections, "athlete_id long, Games string").write.mode(
            "append").parquet(f"{tmp_path}/corrections")
        streaming.running_corrected_medals(spark, f"{tmp_path}/results", f"{tmp_path}/corrections",
                                           f"{tmp_path}/log", f"{tmp_path}/state").awaitTermination()
        return {tuple(r) for r in streaming.read_corrected_medals(spark, f"{tmp_path}/log").collect()}

    crew = [line(1, "Pair", "NOR"), line(2, "Pair", "NOR"), line(3, "Single", "NOR"),
            line(3, "Single", "NOR"), line(4, "Single (YOG)", "FRA"), line(5, "Single", None, "")]
    assert arrive(crew, [(9, games), (1, "2004 Summer Olympics")]) == {("NOR", 2, 2), (None, 1, 1)}
    # One of the pair and the single are withdrawn; athlete 9 was before any line came.
    assert arrive([line(9, "Run", "FRA"), line(9, "Jump", "FRA"), line(8, "Run", "FRA")],
                  [(1, games), (3, games), (3, games)]) == {
        ("NOR", 2, 1), (None, 1, 1), ("FRA", 2, 1)}
    assert arrive([line(3, "Double", "NOR")], [(2, games)]) == {
        ("NOR", 3, 0), (None, 1, 1), ("FRA", 2, 1)}
