"""Safe type conversion for exported string columns. Unparseable values become null instead of failing the job.

Each parser validates the format before casting, because Spark's casts are more permissive than the export format: they
accept "2018" as a timestamp and "1f" or "NaN" as a float. Parsers take a column name and ignore surrounding spaces.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_STANDARD_TIMESTAMP_PATTERN = r"\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d"
_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[ T]\d\d:\d\d:\d\d(\.\d+)?"
_TIMEZONE_PATTERN = r"(Z|[+-]\d\d:\d\d)"
_INTEGER_PATTERN = r"[+-]?\d+"
_DECIMAL_PATTERN = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"


def quoted(name: str) -> str:
    """Quote `name` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def _full_match_sql(name: str, pattern: str) -> str:
    return rf"{quoted(name)} RLIKE r'^ *{pattern} *\z'"


def parse_text(name: str) -> Column:
    """Return the string unchanged, or null if it is empty."""
    return expr(f"nullif({quoted(name)}, '')")


def parse_time(name: str) -> Column:
    """Parse an ISO date with optional time, fractional seconds and offset. The offset defaults to UTC in any session.

    Time zone parsing dominates the cost, so the standard format takes a fast path that computes epoch seconds directly.
    """
    trimmed = f"trim({quoted(name)})"
    since_epoch = (
        f"try_cast({quoted(name)} AS timestamp_ntz) - TIMESTAMP_NTZ '1970-01-01'"
    )
    with_zone = f"""CASE WHEN {_full_match_sql(name, _DATE_PATTERN + _TIME_PATTERN)} THEN {trimmed} || 'Z'
                         WHEN {_full_match_sql(name, _DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN)} THEN {trimmed}
                         WHEN {_full_match_sql(name, _DATE_PATTERN)} THEN {trimmed} || 'T00:00:00Z' END"""
    return expr(
        f"if({_full_match_sql(name, _STANDARD_TIMESTAMP_PATTERN)}, timestamp_seconds(bigint({since_epoch})), "
        f"try_cast({with_zone} AS timestamp))"
    )


def parse_integer(name: str, width: str = "int") -> Column:
    """Parse an integer in ASCII digits as type `width` ("int" or "bigint"). Return null on overflow."""
    return expr(
        f"CASE WHEN {_full_match_sql(name, _INTEGER_PATTERN)} THEN try_cast({quoted(name)} AS {width}) END"
    )


def is_plain_text(name: str) -> Column:
    """Check for a character that cannot occur in a number or timestamp, as a cheap way to skip the other checks."""
    return expr(f"{quoted(name)} RLIKE '[^-+.:0-9 eETZ]'")


def is_decimal(name: str) -> Column:
    """Check whether the string is a number in ASCII digits with optional sign, decimal point and exponent."""
    return expr(_full_match_sql(name, _DECIMAL_PATTERN))


def parse_amount(name: str) -> Column:
    """Parse a decimal number as the nearest 32-bit float. Return null on overflow."""
    amount = f"CASE WHEN {_full_match_sql(name, _DECIMAL_PATTERN)} THEN try_cast({quoted(name)} AS float) END"
    return expr(f"nullif(nullif({amount}, float('inf')), float('-inf'))")
