"""Column expressions that parse single raw text fields.

Each function maps Columns to a Column and is built only from Spark's built-in
expressions, so it runs inside whole-stage code generation.  They never raise on
odd text: safe casts and the ``try_`` date parser give NULL instead, with ANSI
mode on or off.
"""

from podium.functions.bios import (
    birth_city,
    birth_country,
    birth_region,
    date_text,
    display_name,
    height_cm,
    parse_date_text,
    text_to_date,
    weight_kg,
)
from podium.functions.results import (
    games_type,
    games_year,
    medal_value,
    place,
    tied,
)

__all__ = [
    "birth_city",
    "birth_country",
    "birth_region",
    "date_text",
    "display_name",
    "games_type",
    "games_year",
    "height_cm",
    "medal_value",
    "parse_date_text",
    "place",
    "text_to_date",
    "tied",
    "weight_kg",
]
