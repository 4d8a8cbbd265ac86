"""Column expressions shared by the feeds, facts and reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them depends on the session time zone.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Occurrence text of the lake feed: MM/dd/yyyy hh:mm:ss AM|PM, hour 01-12.
US_CLOCK_PATTERN = r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}:[0-5]\d (AM|PM)\z"
# Occurrence text of the harbor feed: yyyy-MM-dd HH:mm:ss with an optional
# trailing zone offset such as +00, which is ignored.
ISO_CLOCK_PATTERN = r"\A\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d([+-]\d{2}(:?\d{2})?)?\z"

# Weekday names, Monday first, as the day dimension numbers them (1 to 7).
WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]


def _digits(col: Column, pos: int, length: int) -> Column:
    return F.substring(col, pos, length).try_cast("int")


def parse_us_clock(col: Column) -> Column:
    """Wall-clock timestamp from 12-hour US text; NULL for any other text.

    The layout is checked once with a regular expression; the fixed-width
    fields are then put in ISO order and read as one timestamp.  Impossible dates
    (February 30th), hours outside 01-12, blanks and other layouts all give
    NULL.  The result is a ``timestamp_ntz``: no zone is applied, so
    daylight-saving gaps never move the clock time.
    """
    hour12 = _digits(col, 12, 2)
    hour24 = (hour12 % 12) + F.when(F.substring(col, 21, 2) == F.lit("PM"), F.lit(12)).otherwise(F.lit(0))
    iso = F.concat(F.substring(col, 7, 4), F.lit("-"), F.substring(col, 1, 2), F.lit("-"), F.substring(col, 4, 2),
                   F.lit(" "), hour24.cast("string"), F.substring(col, 14, 6))
    return F.when(col.rlike(US_CLOCK_PATTERN) & hour12.between(1, 12), iso.try_cast("timestamp_ntz"))


def parse_iso_clock(col: Column) -> Column:
    """Wall-clock timestamp from ``yyyy-MM-dd HH:mm:ss[+hh]`` text, else NULL."""
    return F.when(col.rlike(ISO_CLOCK_PATTERN), F.substring(col, 1, 19).try_cast("timestamp_ntz"))


def weekday_name(ts: Column) -> Column:
    """Full English weekday name of a timestamp (Monday ... Sunday)."""
    # Picked from a list: formatting a date for each row takes several times as long.
    return F.get(F.array(*[F.lit(day) for day in WEEKDAYS]), F.weekday(ts))


def weekday_number(name: Column) -> Column:
    """Monday = 1 ... Sunday = 7 for an exact weekday name, NULL otherwise."""
    expr = None
    for pos, day in enumerate(WEEKDAYS, start=1):
        expr = (F.when(name == F.lit(day), F.lit(pos)) if expr is None
                else expr.when(name == F.lit(day), F.lit(pos)))
    return expr


def strip_whitespace(col: Column) -> Column:
    """Removes all leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def concat_label(*cols: Column, sep: str = "") -> Column:
    """Joins parts with a separator; any NULL part makes the label NULL."""
    parts: list[Column] = []
    for i, c in enumerate(cols):
        if i and sep:
            parts.append(F.lit(sep))
        parts.append(c.cast("string"))
    return F.concat(*parts)


def blank_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(""))


def zero_if_null(col: Column) -> Column:
    return F.coalesce(col, F.lit(0))


def integer_divide(numerator: Column, denominator: Column) -> Column:
    """Truncating integer division; a zero or NULL denominator gives NULL."""
    return F.call_function("div", numerator.cast("long"),
                           F.nullif(denominator.cast("long"), F.lit(0)))


def ratio_half_up(numerator: Column, denominator: Column, scale: int,
                  factor: int = 1) -> Column:
    """``factor * n / d`` rounded half-up to ``scale`` places, as decimal(10, scale).

    Computed with exact integer arithmetic, ``round(x) = (2x + 1) div 2``, so
    no intermediate rounding can move the last digit.  A zero or NULL
    denominator gives NULL.  Counts must be non-negative.
    """
    unit = 10 ** scale
    n = numerator.cast("long")
    d = denominator.cast("long")
    whole = integer_divide(n * F.lit(2 * factor * unit) + d, d * F.lit(2))
    # Multiplying by the unit's inverse is exact too, and much faster than dividing decimals.
    return (whole.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))).cast(f"decimal(10,{scale})")


def truncated_quotient(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Integer division (truncating), stored as decimal(10, scale)."""
    return integer_divide(numerator, denominator).cast(f"decimal(10,{scale})")
