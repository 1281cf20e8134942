"""Parsers for the text fields of athlete biographies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separator between the parts of a scraped name (U+2022 BULLET).
NAME_SEPARATOR = "•"

# Units removed from the two slash-separated parts of a measurements text.
HEIGHT_UNIT = " cm"
WEIGHT_UNIT = " kg"

# A full date inside a Born/Died text: day, month word, year ("3 March 1971").
DATE_PATTERN = r"(\d{1,2} [A-Za-z]+ \d{4})"

# Day, full English month name or its three-letter form, four-digit year.
FULL_MONTH_FORMAT = "d MMMM yyyy"
SHORT_MONTH_FORMAT = "d MMM yyyy"
SHORT_MONTH_CHARS = 3

# Birthplace after "in ": city, region and a parenthesised committee code.
# \w is ASCII; \p{L} admits other letters.  The leftmost match wins.
BIRTHPLACE_PATTERN = r"in ([\w\p{L}\s()-]+), ([\w\p{L}\s-]+) \((\w+)\)"


def display_name(used_name: Column) -> Column:
    """Used name with every bullet turned into one space; nothing trimmed."""
    return F.translate(used_name, NAME_SEPARATOR, " ")


# Only such text is a number; a plain cast also takes "180d", "NaN", "Infinity" and "0x1p3".
DECIMAL_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)\s*$"


def _measurement(measurements: Column, index: int, unit: str) -> Column:
    part = F.get(F.split(measurements, "/"), index)
    number = F.replace(part, F.lit(unit), F.lit(""))
    return F.when(number.rlike(DECIMAL_PATTERN), number.try_cast("double"))


def height_cm(measurements: Column) -> Column:
    """First ``/`` part without ``' cm'`` as a number; NULL if missing or not a number.

    Position decides, not the unit: a lone ``75 kg`` is read as a height and
    fails, so both height and weight are NULL.
    """
    return _measurement(measurements, 0, HEIGHT_UNIT)


def weight_kg(measurements: Column) -> Column:
    """Second ``/`` part without ``' kg'`` as a number; a range such as ``70-75`` is NULL."""
    return _measurement(measurements, 1, WEIGHT_UNIT)


def date_text(text: Column) -> Column:
    """First ``D Month YYYY`` substring; ``''`` if there is none, NULL for NULL text."""
    return F.regexp_extract(text, DATE_PATTERN, 0)


def parse_date_text(text: Column) -> Column:
    """Read ``D Month YYYY`` (full or three-letter English month, any case) as a date.

    Blank, partial or impossible dates (``31 February 1950``) give NULL.

    The month word's length picks the one format that can succeed: English
    short names all have three letters, and the only three-letter full name,
    May, reads the same either way.  Blank text is not parsed at all.  This
    spares the parser a failed attempt, which is costly, on most rows.
    """
    month_chars = F.length(F.get(F.split(text, " "), 1))
    return (F.when(month_chars == SHORT_MONTH_CHARS, F.try_to_date(text, SHORT_MONTH_FORMAT))
            .when(month_chars > SHORT_MONTH_CHARS, F.try_to_date(text, FULL_MONTH_FORMAT)))


def text_to_date(text: Column) -> Column:
    """The first full date of a Born/Died text at midnight, without time zone."""
    return parse_date_text(date_text(text)).cast("timestamp_ntz")


def birthplace_match(born: Column) -> Column:
    """The whole birthplace match, ``in City, Region (CODE)``; ``''`` if there is none.

    City, region and code are cut from this one match with string functions,
    so the regular expression runs once per row (common-subexpression
    elimination shares it between the three columns).  The cuts are exact
    because of the pattern's character classes: neither the city nor the
    region may hold a comma, the region and the code hold no parenthesis, so
    the match has exactly one comma, the region ends at the first " (" after
    it, and the code runs from that "(" to the closing ")".
    """
    return F.regexp_extract(born, BIRTHPLACE_PATTERN, 0)


def _after_comma(born: Column) -> Column:
    # "Region (CODE)": everything after the match's only ", ".
    return F.substring_index(birthplace_match(born), ", ", -1)


def birth_city(born: Column) -> Column:
    """City of the birthplace; ``''`` when the text has no such place."""
    before_comma = F.substring_index(birthplace_match(born), ",", 1)
    return F.substr(before_comma, F.lit(len("in ") + 1))


def birth_region(born: Column) -> Column:
    """Region of the birthplace; ``''`` when the text has no such place."""
    return F.substring_index(_after_comma(born), " (", 1)


def birth_country(born: Column) -> Column:
    """Parenthesised code after the region; ``''`` when the text has no such place."""
    return F.substring_index(F.substring_index(_after_comma(born), "(", -1), ")", 1)
