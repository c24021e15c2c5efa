"""Pseudonyms for personal data in texts, made of DataFrame functions only.

Numbers and dates that pass their own validity rules are permuted within the set of
valid values of their format by a Feistel network under a secret key.  Equal values get
equal pseudonyms in all documents, different ones stay different, and only the holder of
the key can turn them back.  Mail addresses and secrets, which have no such set, become
keyed hashes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadlens.llm.quality import let

ROUNDS = 8
EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+"
SECRET = r"(?i:\b(?:token|secret|password|passwd|api[_-]?key)\s{0,3}[:=]\s{0,3})[\"'][^\"'\s]{8,}+[\"']"
ADDRESS = r"(?<![\p{L}\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\p{L}\d]|\.\d)"
DATE = r"(?<![\p{L}\d./-])(?:\d{4}-\d{2}-\d{2}|\d{2}([./])\d{2}\1\d{4})(?![\p{L}\d]|[./-]\d)"
SOCIAL = r"(?<![\p{L}\d-])\d{3}-\d{2}-\d{4}(?![\p{L}\d]|-\d)"
# Phone numbers need a country code, an area code in brackets or with a leading 0, or the
# North American layout.  Grouped thousands, lists of years and versions have none of these.
_COUNTRY = r"\+[1-9]\d{0,2}[ .-]?(?!000)(?:\(0\) ?)?"
_ALONE = r"(?<![\p{L}\d])(?<!\d[ .-])"
_END = r"(?![\p{L}\d]|[.-]\d)"
_FORMS = (
    rf"(?:{_COUNTRY}(?:\(\d{{2,4}}\) ?|\d{{2,4}}[ .-])|\(\d{{2,4}}\) ?|0\d{{1,3}}[ .-])\d{{3,4}}[ .-]\d{{3,4}}",
    r"[2-9]\d\d(?:-[2-9]\d\d-|\.[2-9]\d\d\.| [2-9]\d\d )\d{4}",
    r"\+\d{8,15}",
    # pairs of digits, as in 06 12 34 56 78, and an undivided last part, as in +49 30 1234567
    rf"(?:{_COUNTRY}\d{{1,4}}|0\d{{2,4}})(?:[ ./-]\d\d){{3,4}}|0\d(?:[ .-]\d\d){{4}}",
    rf"(?:{_COUNTRY}(?:\d{{2,5}}|\(\d{{2,5}}\))[ ./-]|\(0\d{{2,4}}\) ?|0\d{{2,4}}(?:[ /-]| [/-] ))\d{{5,9}}",
)
PHONE = f"{_ALONE}(?:{'|'.join(_FORMS)}){_END}"
CARD = r"(?<![\p{L}\d.-])(?:\d{13,19}+|\d{4}[ -]\d{4}[ -]\d{4}[ -]\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?![\p{L}\d]|-\d)"
ANY = "|".join((EMAIL, SECRET, ADDRESS, DATE, SOCIAL, CARD, PHONE))

# 1901 to 2096 has no gap in its leap years: 49 times four years, or 147 times 487 days
FIRST_DAY, DAYS = "1901-01-01", (147, 487)
# three digits but 000, 666 and 900 to 999, two but 00, four but 0000
SOCIAL_AREAS, SOCIAL_GROUPS, SOCIAL_SERIALS = 898, 99, 9999


def permute(x: Column, y: Column, x_size: Column, y_size: Column, key: Column) -> Column:
    """A keyed permutation of the pairs with ``x < x_size`` and ``y < y_size``, as struct (x, y)."""

    def shift(i: Column, other: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", key, i, other).cast("binary"), 256), 1, 14), 16, 10).cast("long")

    def turn(acc: Column, i: Column) -> Column:
        odd = i % 2 == 1
        return F.struct(
            F.when(odd, (acc["x"] + shift(i, acc["y"])) % x_size).otherwise(acc["x"]).alias("x"),
            F.when(odd, acc["y"]).otherwise((acc["y"] + shift(i, acc["x"])) % y_size).alias("y"),
        )

    start = F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def permute_digits(digits: Column, key: Column) -> Column:
    """Another string of as many digits, up to 18."""
    half = (F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.pow(F.lit(10), n).cast("long")
    mixed = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), size(half), size(rest), F.concat_ws("|", key, F.length(digits)))
    return let(mixed, lambda m: F.concat(F.when(half > 0, F.lpad(m["x"], half, "0")).otherwise(""), F.lpad(m["y"], rest, "0")))


def refill(pattern: Column, digits: Column) -> Column:
    """``pattern`` with its digits replaced, in order, by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def step(acc: Column, c: Column) -> Column:
        is_digit = c.between("0", "9")
        return F.struct(
            F.concat(acc["out"], F.when(is_digit, F.substr(digits, acc["next"], F.lit(1))).otherwise(c)).alias("out"),
            (acc["next"] + is_digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(pattern, ""), start, step, lambda acc: acc["out"])


def check_digit(digits: Column) -> Column:
    """The last digit that makes a card number valid."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    values = F.transform(F.split(F.reverse(digits), ""), lambda c, i: F.when(i % 2 == 0, doubled(c.cast("int"))).otherwise(c.cast("int")))
    return ((10 - F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10) % 10).cast("string")


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, r"\D", "")


def _card(found: Column, key: Column) -> Column:
    digits = _digits(found)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    new = let(permute_digits(body, key), lambda b: F.concat(b, check_digit(b)))
    return F.when(check_digit(body) == F.right(digits, F.lit(1)), let(new, lambda n: refill(found, n))).otherwise(found)


def _phone(found: Column, key: Column) -> Column:
    country = F.regexp_extract(found, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substr(found, F.length(country) + 1)
    new = let(permute_digits(_digits(rest), key), lambda d: F.concat(country, refill(rest, d)))
    return F.when(F.length(_digits(found)).between(8, 15), new).otherwise(found)


def _address(found: Column, key: Column) -> Column:
    def new(parts: Column) -> Column:
        pair = lambda i: F.get(parts, F.lit(i)) * 256 + F.get(parts, F.lit(i + 1))
        size = F.lit(65536)
        text = lambda m: F.concat_ws(".", *(x for v in (m["x"], m["y"]) for x in ((v / 256).cast("int"), v % 256)))
        return F.when(F.array_max(parts) < 256, let(permute(pair(0), pair(2), size, size, key), text)).otherwise(found)

    return let(F.split(found, r"\.").cast("array<int>"), new)


def _date(found: Column, key: Column) -> Column:
    """Year first with hyphens, or day first with dots or slashes, and month first where only that gives a date."""
    sign = F.substr(found, F.lit(3), F.lit(1))
    forms = {
        "yyyy-MM-dd": F.when(found.like("____-%"), found),
        "dd.MM.yyyy": F.when(~found.like("____-%"), F.translate(found, "/", ".")),
        "MM.dd.yyyy": F.when(~found.like("____-%"), F.translate(found, "/", ".")),
    }
    first = F.lit(FIRST_DAY).cast("date")

    def new(form: str, day: Column) -> Column:
        at = F.datediff(day, first)
        mixed = permute(at % DAYS[0], (at / DAYS[0]).cast("int"), *map(F.lit, DAYS), key)
        text = let(mixed, lambda m: F.date_format(F.date_add(first, (m["y"] * DAYS[0] + m["x"]).cast("int")), form))
        return F.when(at.between(0, DAYS[0] * DAYS[1] - 1), text if form[0] == "y" else F.replace(text, F.lit("."), sign))

    return F.coalesce(*(new(form, F.try_to_date(text, form)) for form, text in forms.items()), found)


def _social(found: Column, key: Column) -> Column:
    area, group, serial = (F.substr(found, F.lit(a), F.lit(n)).cast("int") for a, n in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = area - 1 - (area > 666).cast("int")
    mixed = permute(place * SOCIAL_GROUPS + group - 1, serial - 1, F.lit(SOCIAL_AREAS * SOCIAL_GROUPS), F.lit(SOCIAL_SERIALS), key)

    def text(m: Column) -> Column:
        area = (m["x"] / SOCIAL_GROUPS).cast("int") + 1
        area = area + (area >= 666).cast("int")
        return F.concat_ws("-", F.lpad(area, 3, "0"), F.lpad(m["x"] % SOCIAL_GROUPS + 1, 2, "0"), F.lpad(m["y"] + 1, 4, "0"))

    return F.when(valid, let(mixed, text)).otherwise(found)


def _email(found: Column, key: Column) -> Column:
    name = F.sha2(F.concat_ws("|", key, F.lower(found)).cast("binary"), 256)
    return let(name, lambda n: F.concat(F.substring(n, 1, 12), F.lit("@"), F.substring(n, 13, 8), F.lit(".example")))


def _secret(found: Column, key: Column) -> Column:
    value = F.regexp_extract(found, "[\"'](.*)[\"']", 1)
    new = F.rpad(F.lit(""), F.length(value), F.sha2(F.concat_ws("|", key, value).cast("binary"), 256))
    return F.concat(F.substr(found, F.lit(1), F.length(found) - F.length(value) - 1), new, F.right(found, F.lit(1)))


# The kinds in the order in which a value is tried.
KINDS: tuple[tuple[str, str, Callable[[Column, Column], Column]], ...] = (
    ("email", EMAIL, _email),
    ("secret", SECRET, _secret),
    ("address", ADDRESS, _address),
    ("date", DATE, _date),
    ("social", SOCIAL, _social),
    ("card", CARD, _card),
    ("phone", PHONE, _phone),
)


def pseudonymise(text: Column | str, key: str) -> Column:
    """The text with pseudonyms in place of personal data; all else stays as it is, null stays null.

    Covers mail addresses, quoted secrets, IPv4 addresses, dates from 1901 to 2096,
    US social security numbers, card numbers with a valid check digit and phone numbers.
    """
    text = F.col(text) if isinstance(text, str) else text

    def replace(found: Column) -> Column:
        chosen = None
        for name, pattern, pseudonym in KINDS:
            case = found.rlike(f"^(?:{pattern})$"), pseudonym(found, F.lit(f"{key}|{name}"))
            chosen = F.when(*case) if chosen is None else chosen.when(*case)
        return chosen.otherwise(found)

    found = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), replace)
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    return F.when(text.rlike(r"\d\d|[@\"']") & text.rlike(ANY), joined).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret in the session's setting ``spark.leadlens.pseudonym.key``.

    Without one, a fresh secret: pseudonyms then agree within one table only.
    """
    import secrets

    return spark.conf.get("spark.leadlens.pseudonym.key", None) or secrets.token_hex(16)


def pseudonymise_documents(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """The same table with pseudonyms in its text column."""
    return docs.withColumn(text_column, pseudonymise(F.col(text_column), key))
