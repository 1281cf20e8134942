"""Properties that hold for any input: cleaning never fails and keeps every row,
and the reports agree with the full tables behind them."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from podium.operators.cleaning import clean_bios, clean_results
from podium.operators.relations import medal_awards
from podium.plans import reports
from podium.schemas import RAW_BIOS_SCHEMA, RAW_RESULTS_SCHEMA
from podium.sources.parquet import RawTables

# Arbitrary text, NULLs included; none of it is real data.
TEXT = st.one_of(st.none(), st.text(max_size=25),
                 st.sampled_from(["1996 Summer Olympics", "=3", "180 cm / 75 kg",
                                  "3 March 1971 in Oslo, Oslo (NOR)", "Gold", "•", "/", "in , ()"]))
IDS = st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1))


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[IDS if f.name == "athlete_id" else TEXT
                            for f in RAW_RESULTS_SCHEMA.fields]), max_size=30))
def test_cleaning_results_keeps_every_row_and_never_raises(spark, rows):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    raw = spark.createDataFrame(rows, RAW_RESULTS_SCHEMA)
    assert len(clean_results(raw).collect()) == len(rows)


@settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.tuples(*[IDS if f.name == "athlete_id" else TEXT
                            for f in RAW_BIOS_SCHEMA.fields]), max_size=30))
def test_cleaning_bios_keeps_every_row_and_never_raises(spark, rows):
    raw = spark.createDataFrame(rows, RAW_BIOS_SCHEMA)
    assert len(clean_bios(raw).collect()) == len(rows)


def test_report_totals_agree(spark, small_dir):
    results = RawTables(spark, small_dir).results
    full = reports.medal_counts_all_countries(results).collect()
    by_discipline = reports.medals_by_discipline(results).collect()
    awards = medal_awards(results).count()
    assert sum(r.total_medals for r in full) == awards
    assert sum(r.total_medals for r in by_discipline) == awards
    top = reports.medals_by_country(results).collect()
    assert [tuple(r) for r in top] == [tuple(r) for r in full[:5]]


def test_top_lists_are_prefixes_of_their_full_tables(spark, small_dir):
    t = RawTables(spark, small_dir)
    pairs = [
        (reports.athletes_by_birth_country(t.bios), reports.birth_country_counts(t.bios), 5),
        (reports.physique_by_birth_country(t.results, t.bios),
         reports.physique_all_birth_countries(t.results, t.bios), 5),
    ]
    for top, full, k in pairs:
        assert [tuple(r) for r in top.collect()] == [tuple(r) for r in full.collect()[:k]]
    top_names = [tuple(r) for r in reports.top_athletes(t.results, t.bios).collect()]
    full_rows = reports.medal_rows_by_athlete(t.results, t.bios).collect()[:10]
    assert top_names == [(r.name, r.medal_count) for r in full_rows]
