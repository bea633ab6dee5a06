"""String parsing expressions for filing text, sheet cells and macro values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A statement amount: an optional minus sign, digits, and optionally a point
# followed by more digits. Parentheses, dashes, thousands separators and empty
# text are not amounts.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]+)?$"

# A published macro value: a signed decimal with an optional exponent. The
# missing-value marker '.' does not match.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_spaces(col: Column) -> Column:
    """Remove leading and trailing white space."""
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def first_year(col: Column) -> Column:
    """The first run of four digits in the text as an int, or NULL."""
    run = F.regexp_extract(col, r"([0-9]{4})", 1)
    return F.when(run != "", run.cast("int"))


def _finite_double(text: Column) -> Column:
    value = text.try_cast("double")
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def parse_amount(col: Column) -> Column:
    """Amount text to a double; NULL when it is not a plain decimal number or
    lies beyond the double range."""
    text = strip_spaces(col)
    return F.when(text.rlike(AMOUNT_PATTERN), _finite_double(text))


def parse_number(col: Column) -> Column:
    """Macro value text to a double; NULL for '.', other markers and overflow."""
    text = strip_spaces(col)
    return F.when(text.rlike(NUMBER_PATTERN), _finite_double(text))


def accession_from_path(path: Column) -> Column:
    """The 18-digit folder of a workbook path as a dashed accession number
    (10, 2 and 6 digits), e.g. ``0001000001-15-000000``."""
    pattern = r"/([0-9]{10})([0-9]{2})([0-9]{6})/"
    parts = [F.regexp_extract(path, pattern, i) for i in (1, 2, 3)]
    return F.when(parts[0] != "", F.concat_ws("-", *parts))
