"""Strict numeric parsing: invalid or out-of-range strings become null instead of failing the job.

A plain cast would accept ``NaN``, ``1d`` and tab-padded strings, reject ``12.7`` as a bigint, and lose
precision on 64-bit IDs when converting through a double.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_DECIMAL_PATTERN = r"r'^ *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *\z'"
_PLAIN_DECIMAL_PATTERN = r"r'^ *[+-]?\d+(\.\d*)? *\z'"


def is_finite(number: str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return expr(f"abs({number}) < double('Infinity')")


def is_positive(number: str) -> Column:
    """Check that a number is finite and greater than 0."""
    return expr(f"{number} > 0 AND {number} < double('Infinity')")


def to_double(text: str) -> Column:
    """Parse a decimal string as a finite double, allowing surrounding spaces, a sign, a point and an exponent."""
    return expr(double_sql(text))


def double_sql(text: str) -> str:
    """Return the SQL expression for ``to_double``, for use inside a lambda."""
    cast_sql = f"try_cast({text} AS double)"
    return f"IF({text} RLIKE {_DECIMAL_PATTERN} AND abs({cast_sql}) < double('Infinity'), {cast_sql}, NULL)"


def to_bigint(text: str) -> Column:
    """Parse a decimal string as a bigint, truncating toward zero. Exact over the full 64-bit range."""
    return expr(bigint_sql(text))


def bigint_sql(text: str) -> str:
    """Return the SQL expression for ``to_bigint``, for use inside a lambda."""
    digits, integer_length = _significant_digits(text)
    sign = f"IF(startswith(ltrim({text}), '-'), '-', '')"
    return f"""CASE WHEN {text} RLIKE {_PLAIN_DECIMAL_PATTERN}
                    THEN try_cast(substring_index({text}, '.', 1) AS bigint)
                    WHEN {text} RLIKE {_DECIMAL_PATTERN}
                    THEN try_cast({sign} || '0' || rpad({digits}, {integer_length}, '0') AS bigint) END"""


def has_fraction(text: str) -> Column:
    """Check whether a decimal string has a non-zero fractional part after applying its exponent."""
    digits, integer_length = _significant_digits(text)
    return expr(
        rf"""IF({text} RLIKE {_PLAIN_DECIMAL_PATTERN}, {text} RLIKE r'\.0*[1-9]',
                length(trim(TRAILING '0' FROM {digits})) > {integer_length})"""
    )


def to_count(text: str, padded: bool = False) -> Column:
    """Parse a string of 1 to 18 digits as a bigint. ``padded`` allows surrounding spaces, tabs and line breaks."""
    padding = r"[ \t\r\n]*" if padded else ""
    return expr(
        rf"IF({text} RLIKE r'^{padding}\d{{1,18}}{padding}\z', try_cast({text} AS bigint), NULL)"
    )


def _significant_digits(text: str) -> tuple[str, str]:
    """Return SQL expressions for the digits without leading zeros and for the length of the integer part.

    The length is capped at 20 digits, which already overflows a bigint.
    """
    digits = rf"regexp_replace({text}, r'^[ +.0-]+|\.|[eE].*| ', '')"
    scale = rf"length(regexp_extract({text}, r'\.(\d*)'))"
    exponent = (
        rf"coalesce(try_cast(regexp_extract({text}, r'[eE]([+-]?\d+)') AS double), 0)"
    )
    return (
        digits,
        f"int(greatest(0, least(20, length({digits}) - {scale} + {exponent})))",
    )
