"""Parsers for the text fields of result lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Edition text such as "1996 Summer Olympics": four digits, a space, a season.
# Case-sensitive, so "1996 summer" and "1906 Intercalated Games" do not match.
GAMES_PATTERN = r"(\d{4}) (Summer|Winter)"

# The whole match is "DDDD Summer" or "DDDD Winter": the year is its first four
# characters and the season, six letters either way, starts at the sixth.
YEAR_CHARS = 4
SEASON_START, SEASON_CHARS = 6, 6

# The first run of ASCII digits in a position text such as "=3" or "3 h2 r1/4".
PLACE_PATTERN = r"(\d+)"

# Rank of each medal text; any other text (including "gold") has no rank.
MEDAL_RANKS = {"Gold": 1, "Silver": 2, "Bronze": 3}


def games_match(games: Column) -> Column:
    """The first ``DDDD Summer``/``DDDD Winter`` in the edition text; ``''`` if none.

    Year and season are both cut from this one match.  When both are
    projected together, Spark's common-subexpression elimination runs the
    regular expression once per row.
    """
    return F.regexp_extract(games, GAMES_PATTERN, 0)


def games_year(games: Column) -> Column:
    """Year of the first ``DDDD Summer``/``DDDD Winter`` in the edition text, else NULL."""
    return F.substring(games_match(games), 1, YEAR_CHARS).try_cast("int")


def games_type(games: Column) -> Column:
    """Season word of that match; ``''`` when nothing matches, NULL for NULL text."""
    return F.substring(games_match(games), SEASON_START, SEASON_CHARS)


def place(pos: Column) -> Column:
    """First digit run of the position as int; NULL if none or beyond the int range."""
    return F.regexp_extract(pos, PLACE_PATTERN, 1).try_cast("int")


def tied(pos: Column) -> Column:
    """Whether the position was shared (contains ``=``); NULL for NULL text."""
    return pos.contains("=")


def medal_value(medal: Column) -> Column:
    """1, 2 or 3 for exactly Gold, Silver or Bronze; NULL for any other text."""
    expr = None
    for text, rank in MEDAL_RANKS.items():
        expr = (F.when(medal == text, F.lit(rank)) if expr is None
                else expr.when(medal == text, F.lit(rank)))
    return expr.cast("int")
