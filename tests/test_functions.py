"""Parsers of single text fields: worked examples and properties."""

from __future__ import annotations

import datetime

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from podium.functions import bios as B
from podium.functions import results as R

# Raw texts below (names, places, dates) are made up for the tests; each one
# exercises one parsing rule.

POSITIONS = [
    ("1", 1, False),
    ("=17", 17, True),
    ("3 h2 r1/4", 3, False),
    ("AC h3 r1/2", 3, False),
    ("DNF", None, False),
    ("", None, False),
    ("99999999999", None, False),
    ("=DNF", None, True),
    ("–", None, False),
    (None, None, None),
]

GAMES = [
    ("1996 Summer Olympics", 1996, "Summer"),
    ("2012 Winter Youth Olympics", 2012, "Winter"),
    ("1906 Intercalated Games", None, ""),
    ("1996 summer", None, ""),
    ("Olympic Games 1996", None, ""),
    ("12345 Summer", 2345, "Summer"),
    (None, None, None),
]

MEASUREMENTS = [
    ("180 cm / 75 kg", 180.0, 75.0),
    ("180.5 cm / 75.5 kg", 180.5, 75.5),
    ("180 cm", 180.0, None),
    ("180 cm / 70-75 kg", 180.0, None),
    ("180 cm / 70, 75 kg", 180.0, None),
    ("75 kg", None, None),
    ("180cm / 75kg", None, None),
    ("", None, None),
    (None, None, None),
]

DATES = [
    ("3 March 1971 in Tromsø, Troms (NOR)", "3 March 1971", datetime.datetime(1971, 3, 3)),
    ("03 Mar 1971", "03 Mar 1971", datetime.datetime(1971, 3, 3)),
    ("3 MARCH 1971", "3 MARCH 1971", datetime.datetime(1971, 3, 3)),
    ("3 may 1971", "3 may 1971", datetime.datetime(1971, 5, 3)),
    ("2 March 1860", "2 March 1860", datetime.datetime(1860, 3, 2)),
    ("29 February 2000", "29 February 2000", datetime.datetime(2000, 2, 29)),
    ("29 February 1900", "29 February 1900", None),
    ("31 February 1950", "31 February 1950", None),
    ("3 Sept 1971", "3 Sept 1971", None),
    ("3 Foo 1971", "3 Foo 1971", None),
    ("March 1971", "", None),
    ("c. 1890", "", None),
    ("", "", None),
    (None, None, None),
]

BIRTHPLACES = [
    ("3 March 1971 in Tromsø, Troms (NOR)", "Tromsø", "Troms", "NOR"),
    ("in Halle (Saale), Sachsen-Anhalt (GER)", "Halle (Saale)", "Sachsen-Anhalt", "GER"),
    ("in Oberdorf, Unterstadt (Aue), North (GER)", "Oberdorf", "Unterstadt", "Aue"),
    ("in St. Martin Village, North (FRA)", "Village", "North", "FRA"),
    ("in St. Anne, North (USA)", "", "", ""),
    ("in Cergy, Val-d'Oise (FRA)", "", "", ""),
    ("in Soho, London, England (GBR)", "", "", ""),
    ("in A, B  (GER)", "A", "B ", "GER"),
    ("3 March 1971", "", "", ""),
    (None, None, None, None),
]


@pytest.fixture(params=["ansi", "legacy"])
def session(spark, request):
    """The shared session with ANSI mode on or off and a time zone west of UTC."""
    old_ansi = spark.conf.get("spark.sql.ansi.enabled")
    old_tz = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", str(request.param == "ansi").lower())
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    yield spark
    spark.conf.set("spark.sql.ansi.enabled", old_ansi)
    spark.conf.set("spark.sql.session.timeZone", old_tz)


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "t string")


def test_positions(session):
    df = _one_column(session, [p for p, _, _ in POSITIONS])
    got = df.select(R.place(F.col("t")), R.tied(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(p, t) for _, p, t in POSITIONS]


def test_games(session):
    df = _one_column(session, [g for g, _, _ in GAMES])
    got = df.select(R.games_year(F.col("t")), R.games_type(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(y, t) for _, y, t in GAMES]


def test_medal_values(session):
    df = _one_column(session, ["Gold", "Silver", "Bronze", "gold", "", None])
    got = [r[0] for r in df.select(R.medal_value(F.col("t"))).collect()]
    assert got == [1, 2, 3, None, None, None]


def test_names(session):
    df = _one_column(session, ["Ari•Vale", "A•B•C", "•Solo", "Masa  •Hato", None])
    got = [r[0] for r in df.select(B.display_name(F.col("t"))).collect()]
    assert got == ["Ari Vale", "A B C", " Solo", "Masa   Hato", None]


def test_measurements(session):
    df = _one_column(session, [m for m, _, _ in MEASUREMENTS])
    got = df.select(B.height_cm(F.col("t")), B.weight_kg(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(h, w) for _, h, w in MEASUREMENTS]


def test_dates_are_midnight_in_any_zone(session):
    df = _one_column(session, [d for d, _, _ in DATES])
    got = df.select(B.date_text(F.col("t")), B.text_to_date(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [(t, v) for _, t, v in DATES]


def test_birthplaces(session):
    df = _one_column(session, [b for b, *_ in BIRTHPLACES])
    got = df.select(B.birth_city(F.col("t")), B.birth_region(F.col("t")),
                    B.birth_country(F.col("t"))).collect()
    assert [tuple(r) for r in got] == [tuple(x[1:]) for x in BIRTHPLACES]


# Random text drawn from the characters that matter to the patterns.
PLACE_TEXT = st.text(alphabet=st.sampled_from(list("in ,()-.'aBcÅø_1 \t")), max_size=40)
DATE_TEXT = st.builds(
    lambda d, m, y: f"{d} {m} {y}",
    st.integers(0, 99),
    st.sampled_from(["May", "may", "Mar", "March", "Sep", "Sept", "September", "FEB",
                     "February", "Ju", "Foo", "Junee", "DECEMBER", "x"]),
    st.integers(1000, 2999),
)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(PLACE_TEXT, min_size=1, max_size=40))
def test_birthplace_cuts_equal_regex_groups(spark, texts):
    df = _one_column(spark, texts)
    cuts = df.select(B.birth_city(F.col("t")), B.birth_region(F.col("t")),
                     B.birth_country(F.col("t"))).collect()
    groups = df.select(*[F.regexp_extract("t", B.BIRTHPLACE_PATTERN, g) for g in (1, 2, 3)]
                       ).collect()
    assert [tuple(r) for r in cuts] == [tuple(r) for r in groups]


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(DATE_TEXT, min_size=1, max_size=40))
def test_month_length_choice_equals_trying_both_formats(spark, texts):
    df = _one_column(spark, texts)
    chosen = df.select(B.parse_date_text(F.col("t"))).collect()
    both = df.select(F.coalesce(F.try_to_date("t", B.FULL_MONTH_FORMAT),
                                F.try_to_date("t", B.SHORT_MONTH_FORMAT))).collect()
    assert chosen == both


@settings(max_examples=40, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=30))
def test_games_cut_equals_regex_groups_and_never_raises(spark, texts):
    df = _one_column(spark, texts)
    cut = df.select(R.games_year(F.col("t")), R.games_type(F.col("t"))).collect()
    groups = df.select(F.regexp_extract("t", R.GAMES_PATTERN, 1).try_cast("int"),
                       F.regexp_extract("t", R.GAMES_PATTERN, 2)).collect()
    assert cut == groups


@pytest.mark.parametrize("policy", ["LEGACY", "EXCEPTION"])
def test_dates_do_not_depend_on_the_parser_policy(spark, policy):
    df = _one_column(spark, [d for d, _, _ in DATES])
    old = spark.conf.get("spark.sql.legacy.timeParserPolicy")
    spark.conf.set("spark.sql.legacy.timeParserPolicy", policy)
    try:
        got = [r[0] for r in df.select(B.text_to_date(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.legacy.timeParserPolicy", old)
    assert got == [v for _, _, v in DATES]
