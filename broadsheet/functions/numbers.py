"""Strict parsing of numeric strings. Every function takes and returns a SQL expression string."""

# Optional sign, ASCII digits with an optional decimal point, optional exponent.
DECIMAL_PATTERN = r"[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+"

# Candidate types for schema inference, narrowest first. Each can be widened to any later type.
TYPES_BY_WIDTH = ("int", "bigint", "double", "string")


def is_finite(value: str) -> str:
    """Check that the value is neither infinite nor NaN, which Spark orders above infinity."""
    return f"abs({value}) < double('Infinity')"


def finite_or_null(value: str) -> str:
    """Replace NaN and infinite values with null."""
    return f"IF({is_finite(value)}, {value}, NULL)"


def _is_decimal(text: str) -> str:
    return rf"{text} RLIKE r'^ *+{DECIMAL_PATTERN} *+\z'"


def parse_number(text: str) -> str:
    """Parse the text as a finite double, yielding null for invalid input.

    Leading and trailing spaces are allowed. A plain cast is not enough: it also accepts ``NaN``,
    ``1d`` and hexadecimal floats, and it throws an exception internally for each invalid value. The
    first two branches are fast paths for common values that cannot overflow.
    """
    as_double = f"try_cast({text} AS DOUBLE)"
    return rf"""CASE
        WHEN {text} = '0' THEN 0D
        WHEN {text} RLIKE r'^-?[0-9]{{1,99}}+(?:\.[0-9]*+)?+\z' THEN {as_double}
        WHEN {_is_decimal(text)} THEN {finite_or_null(as_double)}
    END"""


def narrowest_type(text: str) -> str:
    """Infer the text's narrowest type as an index into ``TYPES_BY_WIDTH``; null for empty text."""
    as_bigint = f"try_cast({text} AS BIGINT)"
    return rf"""CASE
        WHEN {text} = '' THEN NULL
        WHEN {text} = '0' OR {text} RLIKE r'^[+-]?[0-9]{{1,9}}+\z' THEN 0
        WHEN NOT {_is_decimal(text)} THEN 3
        WHEN {text} RLIKE r'^[+-]?[0-9]++\z' AND {as_bigint} IS NOT NULL
            THEN IF({as_bigint} BETWEEN {-(2**31)} AND {2**31 - 1}, 0, 1)
        WHEN {is_finite(f"try_cast({text} AS DOUBLE)")} THEN 2
        ELSE 3
    END"""
