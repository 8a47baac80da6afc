"""Strict parsing of headerless CSV lines.

Spark's own casts are lenient (they trim spaces and accept full-width digits
in some paths), so ids and ratings are validated with ASCII-only patterns
before they are cast.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

INT32_MIN = -(2**31)
INT32_MAX = 2**31 - 1

# An id: optional sign, then ASCII digits only (at most ten after leading zeros).
ID_PATTERN = r"^[+-]?0*[0-9]{1,10}\z"
# A rating: optional sign, digits with an optional fraction (or a bare
# fraction), and an optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_one_cr(line: Column) -> Column:
    """Drop a single trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def csv_fields(line: Column) -> Column:
    """Split on ',' and drop trailing empty fields; quotes carry no meaning."""
    return F.split(F.regexp_replace(line, r",+\z", ""), ",")


def field(fields: Column, index: int) -> Column:
    """1-based field, null when the line is shorter."""
    return F.get(fields, index - 1)


def int32_or_null(text: Column) -> Column:
    """Parse an optional sign and ASCII digits within the signed 32-bit range.

    The pattern admits only signs, leading zeros and at most ten significant
    digits, so the cast that follows never sees spaces or other scripts.
    """
    value = F.when(text.rlike(ID_PATTERN), text.try_cast("bigint"))
    return F.when(value.between(INT32_MIN, INT32_MAX), value)


def finite_decimal_or_null(text: Column) -> Column:
    """Parse a decimal number after trimming ASCII spaces; null unless finite."""
    trimmed = F.trim(text, F.lit(" "))
    value = F.when(trimmed.rlike(DECIMAL_PATTERN), trimmed.try_cast("double"))
    return F.when(F.abs(value) != F.lit(float("inf")), value)
