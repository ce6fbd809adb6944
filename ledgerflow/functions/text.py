"""Column expressions that turn delivered text into typed values.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen, and none of them raises on bad input: a value that does not parse
becomes NULL whatever the session's ANSI setting is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A money amount: optional minus, digits, then at most two decimals.
AMOUNT_PATTERN = r"^-?[0-9]+(\.[0-9]{1,2})?\z"
# A whole number written with digits only.
DIGITS_PATTERN = r"^[0-9]+\z"
# A day-first date with two-digit day and month and a four-digit year.
DAY_FIRST_DATE_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"
DAY_FIRST_DATE_FORMAT = "dd-MM-yyyy"


def col_of(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_spaces(c: Column | str) -> Column:
    """Remove U+0020 spaces from both ends; tabs and inner spaces stay."""
    return F.trim(col_of(c))


def to_amount(c: Column | str, stripped: bool = False) -> Column:
    """Text to decimal(18,2) when it reads -?digits(.d|.dd)? and fits, else NULL."""
    s = col_of(c) if stripped else strip_spaces(c)
    return F.when(s.rlike(AMOUNT_PATTERN), s.try_cast("decimal(18,2)"))


def to_int(c: Column | str, stripped: bool = False, type_: str = "int") -> Column:
    """Digits-only text to an integer type when it fits, else NULL."""
    s = col_of(c) if stripped else strip_spaces(c)
    return F.when(s.rlike(DIGITS_PATTERN), s.try_cast(type_))


def to_day_first_date(c: Column | str, stripped: bool = False) -> Column:
    """dd-MM-yyyy text to a midnight timestamp_ntz; impossible dates give NULL.

    The parsed date must format back to the same text, so a lenient parser
    setting cannot roll 30-02 over into March.
    """
    s = col_of(c) if stripped else strip_spaces(c)
    parsed = F.call_function("try_to_date", s, F.lit(DAY_FIRST_DATE_FORMAT))
    exact = F.date_format(parsed, DAY_FIRST_DATE_FORMAT) == s
    return F.when(s.rlike(DAY_FIRST_DATE_PATTERN) & exact, parsed.cast("timestamp_ntz"))


def to_timestamp_or_null(c: Column | str, fmt: str, stripped: bool = False) -> Column:
    """Text in datetime pattern ``fmt`` (e.g. 'dd-MM-yyyy HH:mm') to timestamp_ntz; NULL if it does not parse.

    The text must match the whole pattern; impossible dates and times give NULL.
    """
    s = col_of(c) if stripped else strip_spaces(c)
    return F.call_function("try_to_timestamp", s, F.lit(fmt)).cast("timestamp_ntz")
