"""Column expressions shared by every analysis.

All of them are built-in Spark SQL expressions, so they stay inside
whole-stage code generation and never raise on dirty text, whatever the
session's ANSI setting: unreadable input becomes NULL.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Layout of incident occurrence times: 12-hour clock with an AM/PM marker.
INCIDENT_TIME_FORMAT = "MM/dd/yyyy hh:mm:ss a"
INCIDENT_TIME_PATTERN = r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} [AP]M$"

# Layout of service-request received dates.
REQUEST_DATE_FORMAT = "MM/dd/yyyy"
REQUEST_DATE_PATTERN = r"^\d{2}/\d{2}/\d{4}$"

# Offense categories counted as violent, compared as exact text.
VIOLENT_TYPES = ("HOMICIDE", "ROBBERY", "CRIMINAL SEXUAL ASSAULT", "ASSAULT")

# Text read as true or false by lenient flag parsing (after trim and lower-case).
TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")

# The 28 trading signals var<i><j>, 1 <= i < j <= 8.
SIGNAL_COLUMNS = tuple(f"var{i}{j}" for i in range(1, 9) for j in range(i + 1, 9))


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wallclock(c: str | Column, fmt: str = INCIDENT_TIME_FORMAT,
                    pattern: str | None = INCIDENT_TIME_PATTERN) -> Column:
    """Parse text to a ``timestamp_ntz`` holding the wall-clock time as written.

    Parsing straight to ``timestamp_ntz`` keeps times that do not exist in the
    session zone (02:30 on a spring-forward day stays 02:30). The lenient
    ``try_to_timestamp`` guards the strict parser, so bad text gives NULL
    instead of an error under ANSI mode. ``pattern`` additionally requires the
    exact shape of the text (two-digit fields, upper-case marker).
    """
    s = _col(c)
    ok = F.try_to_timestamp(s, F.lit(fmt)).isNotNull()
    if pattern is not None:
        ok = s.rlike(pattern) & ok
    return F.when(ok, F.to_timestamp_ntz(s, F.lit(fmt)))


def parse_date(c: str | Column, fmt: str = REQUEST_DATE_FORMAT,
               pattern: str | None = REQUEST_DATE_PATTERN) -> Column:
    """Parse text to a date; impossible dates and other layouts give NULL."""
    s = _col(c)
    ok = F.try_to_timestamp(s, F.lit(fmt)).isNotNull()
    if pattern is not None:
        ok = s.rlike(pattern) & ok
    return F.when(ok, F.to_date(s, fmt))


def lenient_flag(c: str | Column) -> Column:
    """Read a yes/no text flag: true, t, yes, y, 1 / false, f, no, n, 0; else NULL."""
    s = F.lower(F.trim(_col(c)))
    return (F.when(s.isin(*TRUE_WORDS), F.lit(True))
            .when(s.isin(*FALSE_WORDS), F.lit(False)))


def int_of_text(c: str | Column) -> Column:
    """Integer value of a text column (such as the recorded year); NULL if not a number."""
    return _col(c).try_cast("int")


def truncate_int(c: str | Column) -> Column:
    """Truncate a number toward zero to int (12.7 -> 12, -12.7 -> -12); NULL stays NULL.

    Going through double first gives the lenient cast of the text form
    ('12.7' -> 12) that a direct ``try_cast`` to int would reject.
    """
    return _col(c).try_cast("double").try_cast("int")


def text_prefix(c: str | Column, length: int | None) -> Column:
    """First ``length`` characters of the text, or the whole text when None."""
    s = _col(c)
    return s if length is None else F.substring(s, 1, length)


def normalized_category(c: str | Column) -> Column:
    """Offense category with padding removed and letters upper-cased."""
    return F.upper(F.trim(_col(c)))


def category_flag(c: str | Column, values: Iterable[str] = VIOLENT_TYPES) -> Column:
    """1 when the text is exactly one of ``values``, else 0 (NULL gives 0)."""
    return F.when(_col(c).isin(*values), F.lit(1)).otherwise(F.lit(0))


def iso_week(c: str | Column) -> Column:
    """ISO-8601 week number 1-53 of a date or timestamp."""
    return F.weekofyear(_col(c))


def iso_year(c: str | Column) -> Column:
    """ISO-8601 week-based year of a date or timestamp."""
    return F.extract(F.lit("YEAROFWEEK"), _col(c)).cast("int")


def block_index(seq: str | Column, size: int = 10) -> Column:
    """Block number of a 1-based position: 1..size is block 0."""
    return F.floor((_col(seq) - 1) / size).cast("int")


def abs_pct_error(actual: str | Column, predicted: str | Column) -> Column:
    """|actual - predicted| / |actual| as a fraction; NULL when actual is 0."""
    a = _col(actual).cast("double")
    return F.abs(F.try_divide(a - _col(predicted), a))


def digits_int(c: str | Column, start: int, length: int) -> Column:
    """Integer of a fixed slice of text, NULL unless the slice is all digits."""
    piece = F.substring(_col(c), start, length)
    return F.when(piece.rlike(r"^\d+$"), piece.cast("int"))
