"""Saved tables, deliveries, linked tables and resumed publishing: old or new, never a mixture.

The athletes and results below are made up for the test.
"""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from podium.plans import deliveries, quarantine, star
from podium.schemas import RAW_BIOS_SCHEMA, RAW_RESULTS_SCHEMA
from podium.sources.parquet import RawTables
from podium.sources.snapshots import SavedTables
from tests.compare import assert_same_rows
from tests.conftest import duck


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def raw_rows(spark, schema, *lines):
    """Raw rows from dictionaries, all other columns NULL."""
    return spark.createDataFrame([tuple(line.get(f.name) for f in schema) for line in lines], schema)


def test_a_stopped_save_leaves_the_old_tables(spark, tmp_path):
    store = SavedTables(spark, f"{tmp_path}/saved")
    with pytest.raises(FileNotFoundError):
        store.read("a")
    store.replace({"a": spark.range(3), "b": spark.range(1)})
    broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped")))
                                   .otherwise(F.col("id")).alias("id"))
    with pytest.raises(Exception, match="stopped"):
        store.replace({"a": spark.range(9), "b": broken})

    def refuse(tables):
        raise ValueError("refused")

    with pytest.raises(ValueError, match="refused"):
        store.replace({"a": spark.range(9)}, check=refuse)
    assert (store.read("a").count(), store.read("b").count(), store.current()) == (3, 1, 1)
    # The new table may be built from the one it replaces.
    store.replace({"a": store.read("a").union(store.read("a"))})
    assert store.read("a").count() == 6 and store.current() == 4


def test_partial_delivery_of_biographies(spark, tmp_path):
    def bios(*lines):
        return raw_rows(spark, RAW_BIOS_SCHEMA,
                        *[{"athlete_id": i, "Used_name": name} for i, name in lines])

    store = SavedTables(spark, f"{tmp_path}/bios")
    store.replace({"bios": deliveries.clean_bios(bios((1, "Ari"), (1, "Ari"), (2, "Bo"), (2, "B•o")))})
    delivery = bios((2, "Bo Lund"), (3, "Cy"), (3, "Cy"))
    for changes in (["added", "replaced"], ["replaced", "replaced"]):
        found = deliveries.update_saved_bios(store, delivery).select("athlete_id", "name", "change")
        assert rows(found) == Counter({(1, "Ari", "kept"): 2, (2, "Bo Lund", changes[1]): 1,
                                       (3, "Cy", changes[0]): 2})


def test_changed_lines_lead_from_the_old_delivery_to_the_new_one(spark, tmp_path):
    def results(*lines):
        return raw_rows(spark, RAW_RESULTS_SCHEMA,
                        *[{"athlete_id": i, "Pos": pos} for i, pos in lines])

    store = SavedTables(spark, f"{tmp_path}/results")
    old = results((1, "1"), (1, "1"), (1, "1"), (2, None), (3, ""), (4, "5"))
    new = results((1, "1"), (2, None), (2, None), (3, None), (4, "5"))
    store.replace({"results": old})
    changes = {(r["athlete_id"], r["Pos"]): r["change"]
               for r in deliveries.apply_results_delivery(store, new).collect()}
    assert changes == {(1, "1"): -2, (2, None): 1, (3, ""): -1, (3, None): 1}
    assert rows(store.read("results")) == rows(new)
    assert deliveries.apply_results_delivery(store, new).isEmpty()


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_linked_tables_give_back_every_result(spark, small_dir, odd_dir, tmp_path, scale):
    source = small_dir if scale == "small" else odd_dir
    found = star.save_reporting_tables(spark, source, f"{tmp_path}/tables")
    assert_same_rows(found.collect(), duck(source).execute(star.REPORTING_TABLES_SQL).fetchall())


def test_links_are_checked(spark, tiny_dir):
    raw = RawTables(spark, tiny_dir)
    tables = star.reporting_tables(raw.results, raw.bios, raw.committees)
    star.check_links(tables)
    with pytest.raises(ValueError, match="games"):
        star.check_links(tables | {"games": tables["games"].where("year > 1950")})
    with pytest.raises(ValueError, match="athletes"):
        star.check_links(tables | {"athletes": tables["athletes"].union(tables["athletes"])})
    values = spark.createDataFrame([(None, "a"), ("a", None), ("", "a"), (None, None), ("", "")],
                                   "x string, y string")
    assert values.select(star.value_key("x", "y")).distinct().count() == 5


def test_lines_repeated_very_often_are_numbered_in_parts(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "COPIES_AT_ONCE", 7)
    line = {"athlete_id": 1, "Games": "2000 Summer Olympics", "NOC": "FRA"}
    marked = quarantine.mark_faulty_results(
        raw_rows(spark, RAW_RESULTS_SCHEMA, *[line] * 30), spark.range(1, 2).toDF("athlete_id"),
        spark.createDataFrame([("FRA",)], "NOC string"))
    assert Counter(tuple(r["reasons"]) for r in marked.collect()) == {(): 1, ("repeat",): 29}
