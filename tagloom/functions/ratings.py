"""Predicates on rating rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_valid_rating(rating: Column) -> Column:
    """A usable rating: present and finite (0, negative and above 5 are kept)."""
    return rating.isNotNull() & ~F.isnan(rating) & (F.abs(rating) != F.lit(float("inf")))


def day_key(ts: Column) -> Column:
    """'yyyy-MM-dd' of a zone-less timestamp, read as UTC."""
    return F.date_format(ts, "yyyy-MM-dd")


def micros_between(start: Column, end: Column) -> Column:
    """Exact microseconds from start to end."""
    return F.timestamp_diff("MICROSECOND", start, end)


def utc_instant(df, col_name: str) -> Column:
    """The UTC instant of a timestamp column, for watermarks and windows.

    Zone-less values are read as UTC wall-clock times; zoned values are
    returned unchanged.
    """
    from pyspark.sql.types import TimestampNTZType

    c = F.col(col_name)
    if isinstance(df.schema[col_name].dataType, TimestampNTZType):
        epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
        return F.timestamp_micros(micros_between(epoch, c))
    return c
