"""Parsing of feed text into typed values.

Every parser returns NULL for text it does not accept, so that callers can tell a
blank value (NULL or empty) from a present but malformed one.  Patterns are anchored
with \\A and \\z: Java's `$` would also match before a trailing line break.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DIGITS = r"\A[0-9]+\z"
DAY_FIRST_DATE = r"\A[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
# Optional minus, digits, optional dot and digits; the money check allows 14 integer digits.
DECIMAL_TEXT = r"\A-?[0-9]+(\.[0-9]+)?\z"
MONEY_TEXT = r"\A-?[0-9]{1,14}(\.[0-9]+)?\z"
POSTAL_NUMBER = r"\A[0-9]+(\.0)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True for NULL or the empty string; white space alone is not blank."""
    c = _col(c)
    return c.isNull() | (c == F.lit(""))


def blank_to_null(c: str | Column) -> Column:
    """The empty string becomes NULL; any other text is kept exactly."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def parse_row_id(c: str | Column) -> Column:
    """A bigint when the text is only ASCII digits and fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DIGITS), c.try_cast("bigint"))


def parse_day_first_date(c: str | Column) -> Column:
    """A date when the text is dd/MM/yyyy naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def _trim_space(c: Column) -> Column:
    return F.regexp_replace(c, r"\A\s+|\s+\z", "")


def parse_money(c: str | Column) -> Column:
    """decimal(18,4) from a plain decimal after trimming surrounding white space.

    More than four decimals round half up; a value too large for the type is NULL.
    """
    t = _trim_space(_col(c))
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("decimal(18,4)"))


def is_money_text(c: str | Column) -> Column:
    """True when the trimmed text is a plain decimal with at most 14 integer digits."""
    return _trim_space(_col(c)).rlike(MONEY_TEXT)


def clean_postal_code(c: str | Column) -> Column:
    """Postal code text: empty, 'nan' or a bare '.0' become NULL and a trailing '.0' is removed."""
    c = _col(c)
    return F.when(c.isNull() | c.isin("", "nan", ".0"), F.lit(None).cast("string")).otherwise(
        F.regexp_replace(c, r"\.0\z", "")
    )


def postal_code_number(c: str | Column) -> Column:
    """Postal code as a bigint for analysts: digits, optionally with '.0'; else NULL."""
    c = _col(c)
    return F.when(c.rlike(POSTAL_NUMBER), F.regexp_replace(c, r"\.0\z", "").try_cast("bigint"))
