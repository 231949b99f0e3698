"""Lenient number and timestamp parsers that return null for invalid input instead of raising.

Text is validated against a regex before casting. Spark's casts accept formats that are not valid
in till exports, and a failed cast is many times slower than a successful one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Upper bound for valid epoch seconds; it also rules out present-day epoch milliseconds.
MAX_EPOCH_SECONDS = 9_223_372_036

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"

# Long exponents bypass the cast, which would expand '1e-999999999' digit by digit. Such a value
# either overflows every type, is zero, or underflows to zero.
_NUMBER_PATTERN = _DECIMAL_PATTERN + r"(?:[eE][+-]?0*[0-9]{1,3})?"
_SCIENTIFIC_ZERO_PATTERN = r"[+-]?(?:0++\.?+0*+|\.0++)[eE][+-]?[0-9]++"
_UNDERFLOW_PATTERN = _DECIMAL_PATTERN + r"[eE]-0*+[0-9]{4,}"

_YEAR = "((?!0000)[0-9]{4})"
_TWO_DIGITS = "([0-9]{2})"
_YEAR_FIRST = f"{_YEAR}-{_TWO_DIGITS}-{_TWO_DIGITS}[T ]"
_DAY_FIRST = f"{_TWO_DIGITS}-{_TWO_DIGITS}-{_YEAR} "
_DATE_AND_TIME = f"(?:{_YEAR_FIRST}|{_DAY_FIRST})([0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}})"


def trim(text: Column) -> Column:
    """Strip all leading and trailing whitespace; Spark's built-in trim leaves tabs."""
    return F.regexp_extract(text, r"(?Us)\A\s*+(.*\S)?", 1)


def to_decimal(text: Column, decimal_type: str, *, exponent: bool = True) -> Column:
    """Parse a decimal, rounding half away from zero. Return null if it overflows the type."""
    pattern = _full_match_pattern(
        f"({_NUMBER_PATTERN if exponent else _DECIMAL_PATTERN})"
    )
    value = F.regexp_extract(text, pattern, 1).try_cast(decimal_type)
    if not exponent:
        return value
    zero = F.lit(0).cast(decimal_type)
    return F.coalesce(
        value,
        F.when(
            text.rlike(
                _full_match_pattern(f"{_SCIENTIFIC_ZERO_PATTERN}|{_UNDERFLOW_PATTERN}")
            ),
            zero,
        ),
    )


def to_whole_number(text: Column) -> Column:
    """Parse an integer value: '3.0' and '03' become 3, while '3.5' becomes null."""
    rounded = to_decimal(text, "decimal(19,0)")
    # Rounding changes the significant digits exactly when there is a fraction, however small.
    is_integer = _significant_digits(text) == _significant_digits(
        rounded.cast("string")
    )
    return F.when(text.rlike(r"\A[0-9]{1,18}\z"), text.try_cast("bigint")).when(
        is_integer, rounded.try_cast("bigint")
    )


def to_instant(text: Column) -> Column:
    """Parse epoch seconds or a year-first or day-first datetime string as a UTC timestamp."""
    datetime_pattern = _full_match_pattern(_DATE_AND_TIME)
    # In each pair of capture groups, only the one from the matched format is non-empty.
    iso_text = F.regexp_replace(text, datetime_pattern, "$1$6-$2$5-$3$4 $7Z")
    seconds = to_decimal(text, "decimal(38,27)")
    return F.when(
        text.rlike(datetime_pattern), iso_text.try_cast("timestamp_ltz")
    ).when(
        F.abs(seconds) <= MAX_EPOCH_SECONDS,
        F.timestamp_micros((seconds * 1_000_000).cast("bigint")),
    )


def to_compact_date(digits: Column) -> Column:
    """Parse a yyyyMMdd string as a date, or return null if the date is invalid."""
    return F.regexp_replace(digits, _YEAR + 2 * _TWO_DIGITS, "$1-$2-$3").try_cast(
        "date"
    )


def _full_match_pattern(pattern: str) -> str:
    """Anchor ``pattern`` to match the entire string, ignoring surrounding whitespace."""
    return rf"(?U)\A\s*+(?:{pattern})\s*+\z"


def _significant_digits(numeric_text: Column) -> Column:
    return F.btrim(F.regexp_replace(numeric_text, r"[eE].*|[^0-9]", ""), F.lit("0"))
