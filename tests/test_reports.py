"""The seven reports and their full tables against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from podium.plans import reports as R
from tests.compare import assert_same_rows
from tests.conftest import duck

CASES = [
    ("medal_counts_all_countries", R.run_medal_counts_all_countries,
     R.MEDAL_COUNTS_ALL_COUNTRIES_SQL),
    ("medals_by_country", R.run_medals_by_country, R.MEDALS_BY_COUNTRY_SQL),
    ("medals_by_discipline", R.run_medals_by_discipline, R.MEDALS_BY_DISCIPLINE_SQL),
    ("birth_country_counts", R.run_birth_country_counts, R.BIRTH_COUNTRY_COUNTS_SQL),
    ("athletes_by_birth_country", R.run_athletes_by_birth_country,
     R.ATHLETES_BY_BIRTH_COUNTRY_SQL),
    ("medal_rows_by_athlete", R.run_medal_rows_by_athlete, R.MEDAL_ROWS_BY_ATHLETE_SQL),
    ("top_athletes", R.run_top_athletes, R.TOP_ATHLETES_SQL),
    ("physique_all_birth_countries", R.run_physique_all_birth_countries,
     R.PHYSIQUE_ALL_BIRTH_COUNTRIES_SQL),
    ("physique_by_birth_country", R.run_physique_by_birth_country,
     R.PHYSIQUE_BY_BIRTH_COUNTRY_SQL),
    ("participation_by_country", R.run_participation_by_country,
     R.PARTICIPATION_BY_COUNTRY_SQL),
    ("participation_by_year", R.run_participation_by_year, R.PARTICIPATION_BY_YEAR_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_report_matches_sql(spark, small_dir, odd_dir, name, job, sql, scale):
    source = small_dir if scale == "small" else odd_dir
    got = job(spark, source).collect()
    want = duck(source).execute(sql).fetchall()
    # Every report is ordered; the tie-break makes the order repeatable.
    assert_same_rows(got, want, ordered=True)
