"""Personal data in texts replaced by pseudonyms of the same format.

Card, phone, social security and IP numbers and dates are validated and then
moved within their own format by a keyed Feistel permutation, so equal values
stay equal in every document and different values stay different.  E-mail
addresses and credentials, which have no numeric range, get keyed digests of
the same shape.  Everything runs as Spark SQL expressions.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 6
# The session setting that holds the secret of the pseudonyms.
KEY_SETTING = "spark.tagloom.pseudonyms.key"

OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
# A name such as "password" or "token" and what stands between it and its value.
CREDENTIAL_NAME = r"(?i:password|passwd|pwd|secret|token|api[_-]?key)[^\w\n]{0,8}[=:][^\w\n]{0,8}"
# International numbers in any grouping; those of country code 1 have ten more digits.
INTERNATIONAL = r"\+(?:1(?:[ .()/-]{0,3}\d){10}|[2-9](?:[ .()/-]{0,3}\d){7,14})"
# Country codes by their first digits; all others have three digits.
COUNTRY_CODE = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
PATTERNS = {
    "email": r"(?<![\p{L}\p{N}_.+%-])[\p{L}\p{N}_.+%-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)++",
    "credential": CREDENTIAL_NAME + r"[A-Za-z0-9+/_-]{8,}+",
    "access_key": r"(?<!\w)(?:AKIA|ASIA)[A-Z0-9]{16}(?!\w)",
    "quoted_key": r'(?<=")[0-9a-fA-F]{32,}+(?=")',
    "ip": rf"(?<![\w.])(?:{OCTET}\.){{3}}{OCTET}(?!\w|\.\d)",
    "date": r"(?<![\w/.-])(?:\d{4}-\d{2}-\d{2}|\d{2}/\d{2}/\d{4}|\d{2}\.\d{2}\.\d{4})(?![\w/-])",
    "ssn": r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])",
    "phone": rf"(?<!\w)(?:{INTERNATIONAL}|(?:\+\d{{1,3}}[^\w\n]{{1,6}}\d{{2,4}}|\(\d{{3}}\)|\d{{3}}(?=-\d{{3}}-)"
    r"|[2-9]\d\d(?=\.\d{3}\.| \d{3} ))[^\w\n]{1,6}\d{3,4}[^\w\n]{1,6}\d{4})(?!\w)",
    "card": r"(?<![\w.-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?![\w-])",
}
ANY = "|".join(f"(?:{pattern})" for pattern in PATTERNS.values())
# What every match contains: texts without it are left out early.
HINT = r"[0-9@]|AKIA|ASIA|[=:]"

FIRST_DAY = "1800-01-01"
DAYS = (189, 773)  # 400 Gregorian years have 189 * 773 days
MOST_WALKS = 64


def session_key(spark: SparkSession) -> str:
    """The secret from ``KEY_SETTING``.

    A session without one draws its own, so its pseudonyms agree with each
    other but with those of no other session.
    """
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        key = secrets.token_hex(32)
        spark.conf.set(KEY_SETTING, key)
    return key


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(part.cast("string") for part in parts)), 256)


def _keyed_number(key: str, *parts: Column) -> Column:
    return F.conv(F.substring(_keyed(key, *parts), 1, 15), 16, 10).cast("bigint")


def permuted(value: Column, left: Column, right: Column, key: str) -> Column:
    """A keyed permutation of 0 to ``left * right - 1``.

    The value is split into a pair below ``left`` and ``right``; each round
    adds a keyed function of one half to the other, which can be undone.
    """

    def turn(state: Column, number: Column) -> Column:
        a = F.pmod(state["a"] + F.pmod(_keyed_number(key, number, state["b"]), left), left)
        b = F.pmod(state["b"] + F.pmod(_keyed_number(key, -number - 1, a), right), right)
        return F.struct(a.alias("a"), b.alias("b"))

    start = F.struct(F.floor(value / right).alias("a"), F.pmod(value, right).alias("b"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS // 2 - 1)), start, turn, lambda s: s["a"] * right + s["b"])


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permuted_digits(digits: Column, key: str) -> Column:
    """A string of up to 18 digits moved within the strings of its length."""
    size = F.length(digits)
    half = F.floor(size / 2)
    left, right = (F.rpad(F.lit("1"), (n + 1).cast("int"), F.lit("0")).cast("bigint") for n in (half, size - half))
    return F.lpad(permuted(digits.cast("bigint"), left, right, key).cast("string"), size, F.lit("0"))


def luhn_sum(digits: Column, doubled_last: bool) -> Column:
    """The Luhn sum, doubling every second digit from the last or the one before."""
    first = 0 if doubled_last else 1
    return F.aggregate(
        F.split(F.reverse(digits), ""),
        F.struct(F.lit(0).alias("sum"), F.lit(first).alias("at")),
        lambda s, d: F.struct(
            (s["sum"] + F.when(s["at"] % 2 == 1, d.cast("int")).otherwise(
                (2 * d.cast("int")) % 10 + F.when(d.cast("int") > 4, 1).otherwise(0)
            )).alias("sum"),
            (s["at"] + 1).alias("at"),
        ),
        lambda s: s["sum"],
    )


def in_layout(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    return F.aggregate(
        F.split(value, ""),
        F.struct(F.lit("").alias("text"), F.lit(1).alias("at")),
        lambda s, c: F.when(
            c.rlike("[0-9]"), F.struct(F.concat(s["text"], F.substring(digits, s["at"], 1)).alias("text"), (s["at"] + 1).alias("at"))
        ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))),
        lambda s: s["text"],
    )


def _card(value: Column, key: str) -> Column:
    digits = _digits(value)
    body = permuted_digits(F.left(digits, F.length(digits) - 1), key)
    check = F.pmod(10 - luhn_sum(body, doubled_last=True) % 10, F.lit(10)).cast("string")
    return F.when(luhn_sum(digits, doubled_last=False) % 10 == 0, in_layout(value, F.concat(body, check))).otherwise(value)


def _numbers(value: Column, key: str) -> Column:
    """Phone and social security numbers; the country code of a number with + stays."""
    digits = _digits(value)
    code = F.when(value.startswith("+"), F.regexp_extract(digits, f"^(?:{COUNTRY_CODE})", 0)).otherwise("")
    own = F.substring(digits, F.length(code) + 1, F.length(digits))
    return in_layout(value, F.concat(code, permuted_digits(own, key)))


def _ip(value: Column, key: str) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("bigint"), lambda s, part: s * 256 + part.cast("bigint"))
    moved = permuted(number, F.lit(65536).cast("bigint"), F.lit(65536).cast("bigint"), key)
    return F.array_join(
        F.transform(F.array(*(F.lit(16777216 >> 8 * i) for i in range(4))), lambda unit: (F.floor(moved / unit) % 256).cast("string")), "."
    )


def _late_day(day: Column, key: str) -> Column:
    """A day after the 12th of its month moved within the days of that kind.

    The permutation is repeated until it meets such a day, which takes fewer
    than two turns on average and more than ``MOST_WALKS`` once in 10^26 cases.
    """
    move = lambda of: permuted(of, *(F.lit(n).cast("bigint") for n in DAYS), key)
    late = lambda of: F.dayofmonth(F.date_add(F.lit(FIRST_DAY).cast("date"), of.cast("int"))) > 12
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(MOST_WALKS)), move(day), lambda at, _: F.when(late(at), at).otherwise(move(at))
    )


def _date(value: Column, key: str) -> Column:
    """Dates moved within 400 years.

    Dates with slashes put the month first where that is possible, so those that
    can only put the day first are moved among themselves.
    """
    moved = value
    for layout in ("dd/MM/yyyy", "MM/dd/yyyy", "dd.MM.yyyy", "yyyy-MM-dd"):
        shape = "^" + layout.replace(".", r"\.").replace("d", r"\d").replace("M", r"\d").replace("y", r"\d") + "$"
        day = F.datediff(F.try_to_date(value, layout), F.lit(FIRST_DAY).cast("date")).cast("bigint")
        other = _late_day(day, key) if layout == "dd/MM/yyyy" else permuted(day, *(F.lit(n).cast("bigint") for n in DAYS), key)
        written = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), other.cast("int")), layout)
        moved = F.when(value.rlike(shape) & day.between(0, DAYS[0] * DAYS[1] - 1), written).otherwise(moved)
    return moved


def _of_length(digest: Column, value: Column) -> Column:
    wanted = F.substring(F.repeat(digest, F.ceil(F.length(value) / 64).cast("int")), F.lit(1), F.length(value))
    return F.when(value == F.upper(value), F.upper(wanted)).otherwise(wanted)


def _letters(digest: Column, start: int, size: int) -> Column:
    return F.translate(F.substring(digest, start, size), "0123456789", "ghijklmnop")


def _email(value: Column, key: str) -> Column:
    digest = _keyed(key, F.lower(value))
    return F.concat(_letters(digest, 1, 12), F.lit("@"), _letters(digest, 13, 8), F.lit(".example"))


def _credential(value: Column, key: str) -> Column:
    name = F.regexp_extract(value, f"^(?:{CREDENTIAL_NAME}|AKIA|ASIA)", 0)
    secret = F.substring(value, F.length(name) + 1, F.length(value))
    return F.concat(name, _of_length(_keyed(key, secret), secret))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; one that fails validation is kept."""
    whole = {kind: f"^(?:{PATTERNS[kind]})$" for kind in ("ip", "date", "ssn")}
    return (
        F.when(value.contains("@"), _email(value, key))
        .when(value.rlike("[A-Za-z]") | value.rlike(r"^\d{32,}$"), _credential(value, key))
        .when(value.rlike(whole["ip"]), _ip(value, key))
        .when(value.rlike(whole["date"]), _date(value, key))
        .when(value.startswith("+") | (F.length(_digits(value)) < 13), _numbers(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymise(documents: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """Replace personal data in the column ``text``; all other columns stay.

    ``key`` is the secret of the permutation: the same key links documents,
    another key gives other pseudonyms.  Null stays null, and texts without
    personal data are returned unchanged.  With ``count``, a column of that
    name gets the number of values found.
    """
    found = text + "_found"
    while found in documents.columns:
        found += "_"
    values, between = F.col(found), F.split(F.col(text), ANY, -1)
    replaced = F.concat(
        between[0],
        F.array_join(
            F.zip_with(values, F.slice(between, F.lit(2), F.size(values)), lambda value, rest: F.concat(pseudonym(value, key), rest)),
            "",
        ),
    )
    matched = documents.withColumn(
        found, F.when(F.col(text).rlike(HINT), F.regexp_extract_all(F.col(text), F.lit(ANY), F.lit(0)))
    )
    columns = {text: F.when(F.size(values) > 0, replaced).otherwise(F.col(text))}
    if count is not None:
        columns[count] = F.when(F.size(values) > 0, F.size(values)).otherwise(0)
    return matched.withColumns(columns).drop(found)
