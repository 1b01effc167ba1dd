"""Parse raw strings into typed values. Invalid input yields null instead of raising an error.

Spark's built-in casts are too permissive for source data (``NaN``, ``1d``, ``2025``, time zone names), so
each parser validates the format first. Input must already be trimmed with :func:`trim_whitespace`.
"""

from __future__ import annotations

# The characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)?"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
_NUMBER_PATTERN = rf"^{_MANTISSA_PATTERN}(?:[eE][+-]?\d++)?\z"
_SMALL_EXPONENT_NUMBER_PATTERN = rf"^{_MANTISSA_PATTERN}(?:[eE][+-]?[0-2]?\d)?\z"


def quoted(text: str) -> str:
    """Quote ``text`` as a SQL string literal, escaped to prevent Spark's ``${variable}`` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Empty strings stay empty.

    Nearly all values start and end with a printable ASCII byte, and checking that is much cheaper than trimming.
    """
    last_byte = f"substr(CAST({text} AS BINARY), -1)"
    is_trimmed = f"{text} >= '!' AND {text} <= '~' AND {last_byte} >= X'21' AND {last_byte} <= X'7E'"
    return f"IF({is_trimmed}, {text}, btrim({text}, {quoted(WHITE_SPACE)}))"


def as_text(text: str) -> str:
    """Return the text unchanged, preserving its case."""
    return text


def as_upper(text: str) -> str:
    """Convert to uppercase, for codes with inconsistent casing in the source data."""
    return f"upper({text})"


def as_lower(text: str) -> str:
    """Convert to lowercase, for labels with inconsistent casing in the source data."""
    return f"lower({text})"


def as_time(text: str) -> str:
    """Parse an ISO 8601 timestamp. The time zone defaults to UTC and the time to midnight."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'^{_DATE_PATTERN}(?:[T ]\d\d:\d\d:\d\d(?:\.\d++)?{_TIMEZONE_PATTERN})?\z' THEN {text}
        WHEN {text} RLIKE r'^{_DATE_PATTERN}[T ]\d\d:\d\d{_TIMEZONE_PATTERN}\z' THEN overlay({text} PLACING ':00' FROM 17 FOR 0)
    END AS TIMESTAMP)"""


def as_date(text: str) -> str:
    """Parse a date. For a valid timestamp, take the date part without time zone conversion."""
    return rf"""try_cast(CASE
        WHEN {text} RLIKE r'^{_DATE_PATTERN}\z' THEN {text}
        WHEN {as_time(text)} IS NOT NULL THEN left({text}, 10)
    END AS DATE)"""


def as_number(text: str) -> str:
    """Parse a finite double. Overflow yields infinity, which is multiplied by zero to get NaN and mapped to null."""
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN nanvl({value} + 0 * {value}, NULL) END"


def _as_decimal(text: str, decimal_type: str) -> str:
    # Exact conversion takes time proportional to the exponent, so cast through double for extreme exponents.
    return f"""CASE
        WHEN {text} RLIKE r'{_SMALL_EXPONENT_NUMBER_PATTERN}' THEN try_cast({text} AS {decimal_type})
        WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(try_cast({text} AS DOUBLE) AS {decimal_type})
    END"""


def as_money(text: str) -> str:
    """Parse a decimal amount, rounding to cents with ties away from zero."""
    return _as_decimal(text, "DECIMAL(14,2)")


def as_whole_number(text: str) -> str:
    """Parse a bigint. Integral values such as ``2.0`` and ``2e0`` are accepted; ``2.5`` yields null."""
    decimal_value = _as_decimal(text, "DECIMAL(38,19)")
    return rf"""CASE
        WHEN {text} RLIKE r'^[+-]?\d++\z' THEN try_cast({text} AS BIGINT)
        WHEN {decimal_value} % 1 = 0 THEN try_cast({decimal_value} AS BIGINT)
    END"""
