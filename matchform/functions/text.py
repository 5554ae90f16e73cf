"""Column expressions for CSV parsing and name normalisation."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "NaN")

# Matches a quoted or unquoted cell and its trailing comma. Possessive quantifiers avoid backtracking on long cells.
_CSV_CELL_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'
_GOALS_PATTERN = r"\A\d{1,2}(?:\.0)?\z"


def prevent_inlining(value: Column) -> Column:
    """Wrap a value in a generator so that Catalyst won't inline it into every filter that references it."""
    return F.explode(F.array(value))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `func`. A plain column may be inlined into a loop and evaluated per element."""
    return F.transform(F.array(value), func)[0]


def split_csv_line(line: Column) -> Column:
    """Split a CSV line with any number of columns into cells, preserving quotes."""
    regex_cells = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(_CSV_CELL_PATTERN), 1
    )
    return F.when(line.contains('"'), regex_cells).otherwise(F.split(line, ","))


def unquote(cell: Column) -> Column:
    """Strip a quoted cell's enclosing quotes and unescape doubled inner quotes."""
    is_quoted = cell.startswith('"') & cell.endswith('"') & (F.length(cell) > 1)
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(is_quoted, unquoted).otherwise(cell)


def parse_csv_cell(cell: Column) -> Column:
    """Return the unquoted cell value, or null if it is one of `NULL_TOKENS`, quoted or not."""
    return F.when(
        ~cell.isin(*NULL_TOKENS, *(f'"{token}"' for token in NULL_TOKENS)),
        unquote(cell),
    )


def parse_goals(text: Column) -> Column:
    """Parse a goal count formatted like ``2`` or ``2.0``. Return null for anything else."""
    return F.when(
        text.rlike(_GOALS_PATTERN), F.substring_index(text, ".", 1).try_cast("int")
    )


def normalise_name(name: Column) -> Column:
    """Lowercase a name, collapse runs of spaces, tabs and non-breaking spaces into one space, and trim it."""
    return F.trim(F.regexp_replace(F.lower(name), r"[ \t\xA0]+", " "))
