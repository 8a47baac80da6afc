"""Tokenising typed hashtags."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words of a typed hashtag: Unicode white space
# except the no-break spaces U+00A0, U+2007 and U+202F.  Tab, line breaks and
# the ideographic space U+3000 separate; the no-break spaces are kept inside a
# word.  Written with \x{...} escapes, which both Java and RE2 regexes accept.
WHITE_SPACE_CLASS = (
    r"\x{9}-\x{D}\x{20}\x{85}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}"
    r"\x{2028}\x{2029}\x{205F}\x{3000}"
)
FIRST_TOKEN_PATTERN = "[^" + WHITE_SPACE_CLASS + "]+"


def first_token(col: Column) -> Column:
    """First run of non-white-space characters; null for null or blank input."""
    return F.nullif(F.regexp_extract(col, FIRST_TOKEN_PATTERN, 0), F.lit(""))
