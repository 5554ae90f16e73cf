"""Parsing of source date formats, and date helpers that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date formats, limited to the years 1900-2099: d/m/yy or d/m/yyyy, and yyyy-mm-dd.
_DAY_FIRST_DATE_PATTERN = r"\A\d{1,2}/\d{1,2}/(?:19|20)?\d\d\z"
_ISO_DATE_PATTERN = r"\A(?:19|20)\d\d-\d\d-\d\d\z"
# Two-digit years at or above the pivot map to the 1900s.
_PIVOT_YEAR = "69"

_MICROS_PER_DAY = 86_400_000_000
SEASON_START_MONTH = 8


def parse_match_date(text: Column) -> Column:
    """Parse a day-first or ISO date string, ignoring surrounding spaces. Return null if it is invalid."""
    text = F.trim(text)
    day = F.substring_index(text, "/", 1)
    month = F.substring_index(F.substring_index(text, "/", 2), "/", -1)
    year = F.substring_index(text, "/", -1)
    century = (
        F.when(F.length(year) == 4, "").when(year >= _PIVOT_YEAR, "19").otherwise("20")
    )
    year_first = F.concat_ws("-", F.concat(century, year), month, day)
    return (
        F.when(text.rlike(_DAY_FIRST_DATE_PATTERN), year_first)
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def to_utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    micros = F.unix_micros(timestamp)
    midnight_micros = micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))
    return F.date_from_unix_date((midnight_micros / _MICROS_PER_DAY).cast("int"))


def season_year(date_col: Column) -> Column:
    """Return the start year of the season containing a date. Seasons start on 1 August."""
    return F.year(date_col) - (F.month(date_col) < SEASON_START_MONTH).cast("int")
