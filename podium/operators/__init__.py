"""Table transforms: cleaning, filters, derived relations, joins and ranking."""

from podium.operators.cleaning import (
    clean_bios,
    clean_results,
    normalize_column_name,
    sort_results_by_year,
)
from podium.operators.ranking import rank_within, top_k
from podium.operators.relations import (
    filter_measured,
    filter_medalled,
    filter_non_youth,
    is_non_youth,
    join_bios_participations,
    join_results_bios,
    medal_awards,
    participating_athletes,
    participations,
    salted_equi_join,
)

__all__ = [
    "clean_bios",
    "clean_results",
    "filter_measured",
    "filter_medalled",
    "filter_non_youth",
    "is_non_youth",
    "join_bios_participations",
    "join_results_bios",
    "medal_awards",
    "normalize_column_name",
    "participating_athletes",
    "participations",
    "rank_within",
    "salted_equi_join",
    "sort_results_by_year",
    "top_k",
]
