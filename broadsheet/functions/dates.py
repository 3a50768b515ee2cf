"""Lenient reading of dates such as ``12MAR12:00:00:00``, and rules that turn them into numbers."""

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, transform, unix_date, when

from broadsheet.functions.sql import let

DateRule = Callable[[Column], Column]
"""Maps a ``timestamp_ntz`` column to a numeric column."""

CENTURY_START = 1950

# English month names. Dates may use the full name or its three-letter abbreviation.
MONTHS = (
    "january",
    "february",
    "march",
    "april",
    "may",
    "june",
    "july",
    "august",
    "september",
    "october",
    "november",
    "december",
)

_SHORT_MONTHS = [name[:3].upper() for name in MONTHS]
_MONTH_PATTERN = "|".join(f"{name[:3]}(?:{name[3:]})?" for name in MONTHS)
_FIELD_PATTERN = "[0-9]{1,2}"
_DATE_PATTERN = f"^ *{_FIELD_PATTERN}(?i:{_MONTH_PATTERN})(?:[0-9]{{4}}|[0-9]{{2}}):{_FIELD_PATTERN}:{_FIELD_PATTERN}:{_FIELD_PATTERN}"

# Fast path: nearly all dates use this format, where each field has a fixed start and length.
_FIXED_WIDTH_DATE_PATTERN = rf"^\d\d(?:{'|'.join(_SHORT_MONTHS)})\d\d:\d\d:\d\d:\d\d"
_FIXED_WIDTH_FIELD_SPANS = ((1, 2), (3, 3), (6, 2), (9, 2), (12, 2), (15, 2))


def is_date(text: str) -> str:
    """Return a SQL predicate that checks whether ``parse_date`` can parse the text."""
    return f"{text} RLIKE r'{_DATE_PATTERN}'"


def _make_timestamp_sql(fields: Sequence[str], century_start: int) -> str:
    """Return SQL that builds a timestamp from day, month, year, hour, minute and second strings.

    The month must be an uppercase three-letter abbreviation.
    """
    day, month, year, hour, minute, second = fields
    expanded_year = f"{century_start} + pmod(int({year}) - {century_start}, 100)"
    month_start = (
        f"make_date(IF(length({year}) = 4, int({year}), {expanded_year}),"
        f" find_in_set({month}, '{','.join(_SHORT_MONTHS)}'), 1)"
    )
    offset_seconds = f"(int({day}) - 1) * 86400 + int({hour}) * 3600 + int({minute}) * 60 + int({second})"
    return f"CAST({month_start} AS TIMESTAMP_NTZ) + CAST({offset_seconds} AS INTERVAL SECOND)"


def parse_date(text: str, century_start: int = CENTURY_START) -> str:
    """Return SQL that parses the text as ``timestamp_ntz``, yielding null for invalid input.

    Spark's built-in parsers read the year ``98`` as 2098 and reject ``31FEB``. Here two-digit years
    map to the 100-year window starting at ``century_start``. The day and time are offsets from the
    start of the month, so out-of-range fields roll over. Text after the seconds is ignored.
    """
    fixed_width_fields = [
        f"substr({text}, {start}, {length})"
        for start, length in _FIXED_WIDTH_FIELD_SPANS
    ]
    parts = f"regexp_extract_all(regexp_extract({text}, r'{_DATE_PATTERN}', 0), '[0-9]+|[A-Za-z]+', 0)"
    regex_fields = [f"part[{i}]" for i in range(6)]
    # Unlike upper(), translate() does not spend seconds loading Unicode case tables per executor.
    regex_fields[1] = (
        f"translate(substr(part[1], 1, 3), '{ascii_lowercase}', '{ascii_uppercase}')"
    )
    return f"""CASE
        WHEN {text} = '' THEN NULL
        WHEN {text} RLIKE r'{_FIXED_WIDTH_DATE_PATTERN}' THEN {_make_timestamp_sql(fixed_width_fields, century_start)}
        WHEN {is_date(text)} THEN {let("part", parts, _make_timestamp_sql(regex_fields, century_start))}
    END"""


def month_ordinal(moment: Column) -> Column:
    """Return the number of months since January 1900, e.g. 1346 for March 2012."""
    return (F.year(moment) - 1900) * 12 + F.month(moment) - 1


def epoch_day(moment: Column) -> Column:
    """Return the number of days since 1970-01-01, negative for earlier dates."""
    return unix_date(moment.cast("date"))


def second_of_day(moment: Column) -> Column:
    """Return the number of seconds since midnight, from 0 to 86399."""
    return F.hour(moment) * 3600 + F.minute(moment) * 60 + F.second(moment)


def encode_date(moment: Column, rule: DateRule) -> Column:
    """Encode a timestamp as a double using ``rule``. Null timestamps become 0."""
    return when(moment.isNotNull(), rule(moment).cast("double")).otherwise(0.0)


def encode_date_array(
    array_sql: str, rule: DateRule = month_ordinal, century_start: int = CENTURY_START
) -> Column:
    """Parse each date string in a SQL array expression and encode it with ``encode_date``."""
    timestamps = expr(
        f"transform({array_sql}, text -> {parse_date('text', century_start)})"
    )
    return transform(timestamps, lambda timestamp: encode_date(timestamp, rule))
