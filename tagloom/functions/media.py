"""Post counts inside fetched media documents.

A document carries its post count at ``data.hashtag.edgeHashtagToMedia.count``.
The count is read as a VARIANT so its JSON type is known: a number gives its
integer part, a string of ASCII digits gives that integer, and anything else
(missing levels, null, other strings, objects, arrays) gives 0.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tagloom import defaults

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def strict_json(text: Column) -> Column:
    """A text as VARIANT, null unless it is exactly one JSON value.

    All reading of documents goes through this parser, so a text is broken
    either for every job or for none.  An object with a repeated key is broken.
    """
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]")))
    # One value and the zero; written as a filter so that the text is parsed once.
    whole = F.filter(F.array(F.try_variant_get(pair, "$", "array<variant>")), lambda values: F.size(values) == 2)
    return F.get(whole, F.lit(0))[0]


def count_variant(payload: Column) -> Column:
    return F.try_variant_get(strict_json(payload), defaults.POST_COUNT_PATH, "variant")


def count_from_variant(v: Column) -> Column:
    """Post count of a VARIANT value, following the rules in the module doc."""
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    number = (
        F.when(kind.isin(*_INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))
        .when(kind.startswith("DECIMAL"),
              F.try_variant_get(v, "$", "bigint"))
        .when(kind.isin("DOUBLE", "FLOAT"), F.try_variant_get(v, "$", "double").try_cast("bigint"))
        .when((kind == "STRING") & as_text.rlike(r"^[0-9]+\z"), as_text.try_cast("bigint"))
    )
    return F.coalesce(number, F.lit(0).cast("bigint"))


def post_count(payload: Column) -> Column:
    """Post count of a payload text; never null."""
    return count_from_variant(count_variant(payload))


def payload_kind(payload: Column) -> Column:
    """What went wrong with a payload, the first matching kind or 'ok'."""
    return kind_from_parsed(payload, strict_json(payload))


def kind_from_parsed(payload: Column, parsed: Column) -> Column:
    """:func:`payload_kind` given the payload and its :func:`strict_json`."""
    raw = F.try_variant_get(parsed, defaults.POST_COUNT_PATH, "variant")
    kind = F.schema_of_variant(raw)
    as_text = F.try_variant_get(raw, "$", "string")
    is_number = kind.isin(*_INTEGER_TYPES) | kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    is_digits = (kind == "STRING") & as_text.rlike(r"^[0-9]+\z")
    return (
        F.when(payload.isNull(), "null")
        .when(payload == "", "empty")
        .when(parsed.isNull(), "invalid_json")
        .when(raw.isNull() | F.is_variant_null(raw), "no_count")
        .when(~(is_number | is_digits), "bad_count")
        .when(count_from_variant(raw) == 0, "zero")
        .otherwise("ok")
    )
