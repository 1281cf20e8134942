"""Table jobs, audits and analytics against DuckDB statements of the same rules."""

from __future__ import annotations

import pytest

from podium.plans import analytics as A
from podium.plans import audits as Q
from podium.plans import tables as T
from tests.compare import assert_same_rows
from tests.conftest import duck

# (name, job, sql, ordered)
CASES = [
    ("scan_results", T.run_scan_results, T.SCAN_RESULTS_SQL, False),
    ("scan_bios", T.run_scan_bios, T.SCAN_BIOS_SQL, False),
    ("normalize_column_names", T.run_normalize_column_names, T.NORMALIZE_COLUMN_NAMES_SQL,
     False),
    ("sort_results_by_year", T.run_sort_results_by_year, T.SORT_RESULTS_BY_YEAR_SQL, False),
    ("clean_results", T.run_clean_results, T.CLEAN_RESULTS_SQL, False),
    ("clean_bios", T.run_clean_bios, T.CLEAN_BIOS_SQL, False),
    ("filter_medalled", T.run_filter_medalled, T.FILTER_MEDALLED_SQL, False),
    ("filter_non_youth", T.run_filter_non_youth, T.FILTER_NON_YOUTH_SQL, False),
    ("filter_measured", T.run_filter_measured, T.FILTER_MEASURED_SQL, False),
    ("medal_awards", T.run_medal_awards, T.MEDAL_AWARDS_SQL, False),
    ("participations", T.run_participations, T.PARTICIPATIONS_SQL, False),
    ("join_results_bios", T.run_join_results_bios, T.JOIN_RESULTS_BIOS_SQL, False),
    ("join_bios_participations", T.run_join_bios_participations,
     T.JOIN_BIOS_PARTICIPATIONS_SQL, False),
    ("position_parse", Q.run_position_parse, Q.POSITION_PARSE_SQL, False),
    ("medal_value", Q.run_medal_value, Q.MEDAL_VALUE_SQL, False),
    ("games_year_type", Q.run_games_year_type, Q.GAMES_YEAR_TYPE_SQL, False),
    ("athlete_name", Q.run_athlete_name, Q.ATHLETE_NAME_SQL, False),
    ("measurements_parse", Q.run_measurements_parse, Q.MEASUREMENTS_PARSE_SQL, False),
    ("date_parse", Q.run_date_parse, Q.DATE_PARSE_SQL, False),
    ("birthplace_parse", Q.run_birthplace_parse, Q.BIRTHPLACE_PARSE_SQL, False),
    ("parse_quality_profile", Q.run_parse_quality_profile, Q.PARSE_QUALITY_PROFILE_SQL, False),
    ("duplicate_result_rows", Q.run_duplicate_result_rows, Q.DUPLICATE_RESULT_ROWS_SQL, False),
    ("duplicate_bio_ids", Q.run_duplicate_bio_ids, Q.DUPLICATE_BIO_IDS_SQL, False),
    ("results_without_bio", Q.run_results_without_bio, Q.RESULTS_WITHOUT_BIO_SQL, False),
    ("athletes_without_results", Q.run_athletes_without_results,
     Q.ATHLETES_WITHOUT_RESULTS_SQL, False),
    ("unknown_committee_codes", Q.run_unknown_committee_codes,
     Q.UNKNOWN_COMMITTEE_CODES_SQL, False),
    ("validation_summary", Q.run_validation_summary, Q.VALIDATION_SUMMARY_SQL, False),
    ("medal_table_by_country", A.run_medal_table_by_country,
     A.MEDAL_TABLE_BY_COUNTRY_SQL, True),
    ("medals_by_country_and_games", A.run_medals_by_country_and_games,
     A.MEDALS_BY_COUNTRY_AND_GAMES_SQL, False),
    ("medals_by_country_and_discipline", A.run_medals_by_country_and_discipline,
     A.MEDALS_BY_COUNTRY_AND_DISCIPLINE_SQL, False),
    ("medals_by_region", A.run_medals_by_region, A.MEDALS_BY_REGION_SQL, True),
    ("top_athletes_per_committee", A.run_top_athletes_per_committee,
     A.TOP_ATHLETES_PER_COMMITTEE_SQL, False),
    ("participation_by_year_and_season", A.run_participation_by_year_and_season,
     A.PARTICIPATION_BY_YEAR_AND_SEASON_SQL, True),
    ("participation_by_country_and_year", A.run_participation_by_country_and_year,
     A.PARTICIPATION_BY_COUNTRY_AND_YEAR_SQL, False),
    ("discipline_participation_by_year", A.run_discipline_participation_by_year,
     A.DISCIPLINE_PARTICIPATION_BY_YEAR_SQL, False),
    ("athlete_career_summary", A.run_athlete_career_summary,
     A.ATHLETE_CAREER_SUMMARY_SQL, False),
    ("physique_by_discipline", A.run_physique_by_discipline, A.PHYSIQUE_BY_DISCIPLINE_SQL, False),
    ("age_by_games", A.run_age_by_games, A.AGE_BY_GAMES_SQL, False),
    ("medal_table_by_region", A.run_medal_table_by_region, A.MEDAL_TABLE_BY_REGION_SQL, True),
    ("participation_by_sex_and_year", A.run_participation_by_sex_and_year,
     A.PARTICIPATION_BY_SEX_AND_YEAR_SQL, False),
    ("affiliation_counts", A.run_affiliation_counts, A.AFFILIATION_COUNTS_SQL, True),
    ("games_overview", A.run_games_overview, A.GAMES_OVERVIEW_SQL, True),
]


@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scale", ["small", "odd"])
def test_job_matches_sql(spark, small_dir, odd_dir, name, job, sql, ordered, scale):
    source = small_dir if scale == "small" else odd_dir
    got = job(spark, source).collect()
    want = duck(source).execute(sql).fetchall()
    assert_same_rows(got, want, ordered=ordered)


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_approx_participation_within_five_percent(spark, small_dir, odd_dir, scale):
    from podium.plans.reports import PARTICIPATION_BY_COUNTRY_SQL, PARTICIPATION_BY_YEAR_SQL

    source = small_dir if scale == "small" else odd_dir
    con = duck(source)
    for job, sql in ((A.run_approx_participation_by_year, PARTICIPATION_BY_YEAR_SQL),
                     (A.run_approx_participation_by_country, PARTICIPATION_BY_COUNTRY_SQL)):
        exact = {r[0]: r[1] for r in con.execute(sql).fetchall()}
        approx = {r[0]: r[1] for r in job(spark, source).collect()}
        assert approx.keys() == exact.keys()
        for key, count in exact.items():
            assert abs(approx[key] - count) <= 0.05 * count, (key, approx[key], count)
