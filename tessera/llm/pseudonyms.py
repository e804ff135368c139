"""Replacing personal data by pseudonyms of the same format.

Valid numbers and dates are permuted with a key within the set of all values of
their format, by a Feistel network. The same value gets the same pseudonym in
every document, so records stay linked, different values never collide, and who
has the key can undo it. Everything runs as column expressions.

Dates are found in numbers with a four-digit year: year-month-day, or day and
month in either order before the year. Phone numbers are found with a country
code, in groups of 3-3-4 digits, or as ten digits in a row; national numbers in
other groups are not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.pixels import bind
from tessera.llm.tables import text_of, unused_name

ROUNDS = 8
#: Patterns of personal data by kind. A match must also be valid: see ``pseudonym``.
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
DATE = r"(?<![\d-])(?:19|20)\d\d-[01]\d-[0-3]\d(?![\d-])"
#: Day and month in either order, then the year, between dots, slashes or hyphens.
LOCAL_DATE = r"(?<![\d./-])\d?\d(?:\.\d?\d\.|/\d?\d/|-\d?\d-)(?:19|20)\d\d(?![\d/-]|\.\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])"
PHONE = r"(?<![\d(+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\)[ .-]?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
#: Country codes are one to three digits long; which, their first digits say.
COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})[ .-]?"
#: 11 digits with country code 1, else 8 to 15, in any groups; a date after the number isn't part of it.
NEXT_DIGIT = rf"(?:[ ./-]?\(?(?!{DATE}|{LOCAL_DATE})\d\)?)"
WORLD_PHONE = rf"(?<![\d+])\+(?:1{NEXT_DIGIT}{{10}}|[2-9]{NEXT_DIGIT}{{7,14}})(?!\d)"
#: Ten digits in a row that begin with a possible area code; times in seconds don't.
PLAIN_PHONE = r"(?<![\w.,+/-])[2-9](?!11)\d{9}(?!\w|[.,-]\d)"
PHONES = f"{PHONE}|{WORLD_PHONE}|{PLAIN_PHONE}"
CARD = r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)"
#: A card number in its usual groups from every place where one may begin, so that numbers beside it don't hide it.
USUAL_CARD = r"(?<!\d)(?=(\d{13,19}(?!\d)|\d{4}(?:[ -]\d{4}){3}(?!\d)|\d{4}[ -]\d{6}[ -]\d{4,5}(?!\d)))"
NUMBERS = "|".join((DATE, LOCAL_DATE, SOCIAL, PHONES))
OTHERS = f"{ADDRESS}|{NUMBERS}"
#: Days from 1900-01-01 on that dates are permuted within (to 2099-12-04), as the product of the two halves' sizes.
FIRST_DAY, DAY_SIZES = "1900-01-01", (267, 273)


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> tuple[Column, Column]:
    """Permute the pairs (left, right) of numbers below the two sizes (at most 10**10 each)."""

    def draw(number: Column, half: Column) -> Column:
        return F.conv(F.substring(F.sha2(F.concat_ws("|", F.lit(key), number.cast("string"), half.cast("string")), 256), 1, 15), 16, 10).cast("bigint")

    def swap(acc: Column, number: Column) -> Column:
        moved = (acc["left"] + draw(number, acc["right"])) % acc["left_size"]
        return F.struct(acc["right"].alias("left"), moved.alias("right"), acc["right_size"].alias("left_size"), acc["left_size"].alias("right_size"))

    halves = {"left": left, "right": right, "left_size": left_size, "right_size": right_size}
    start = F.struct(*[v.cast("bigint").alias(k) for k, v in halves.items()])
    end = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, swap)
    return end["left"], end["right"]


def permute_digits(digits: Column, key: str) -> Column:
    """A keyed permutation of all digit strings of the same length (2 to 20 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    sizes = [F.rpad(F.lit("1"), n + 1, "0").cast("bigint") for n in (half, rest)]
    left, right = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), *sizes, key)
    return F.concat(F.lpad(left.cast("string"), half, "0"), F.lpad(right.cast("string"), rest, "0"))


def refill(template: Column, digits: Column) -> Column:
    """``template`` with its digits replaced by ``digits``, in order."""
    place = lambda i: F.length(F.regexp_replace(F.substring(template, F.lit(1), i), r"\D", ""))
    at = F.sequence(F.lit(1), F.length(template))
    return F.array_join(F.transform(at, lambda i: F.when(F.substring(template, i, F.lit(1)).rlike(r"\d"), F.substring(digits, place(i), F.lit(1))).otherwise(F.substring(template, i, F.lit(1)))), "")


def luhn_sum(digits: Column, doubled_from_right: int) -> Column:
    """The Luhn sum of digits; every second one is doubled, from the given place (0: the last)."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: (c.cast("int") * F.when(i % 2 == doubled_from_right, 2).otherwise(1)))
    return F.aggregate(each, F.lit(0), lambda acc, x: acc + F.floor(x / 10).cast("int") + x % 10)


def date_of(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day)


def permute_day(day: Column, key: str) -> Column:
    """A keyed permutation of the days from ``FIRST_DAY`` on."""
    a, b = feistel(F.floor(day / DAY_SIZES[1]), day % DAY_SIZES[1], *map(F.lit, DAY_SIZES), key)
    return (a * DAY_SIZES[1] + b).cast("int")


def local_date(value: Column, key: str) -> Column:
    """The pseudonym of a match of ``LOCAL_DATE``, or null if there is no such date.

    Dates with dots are read day first and others month first, unless only the
    other order gives a date. Such a date has a day after the 12th, and so has
    its pseudonym, or that would be read in the wrong order.
    """
    fields = F.regexp_extract_all(value, F.lit(r"\d+"), F.lit(0))
    sign = F.regexp_extract(value, "[./-]", 0)
    month_first = (sign != ".") == (F.when(sign == ".", fields[1]).otherwise(fields[0]).cast("int") <= 12)
    month, day = F.when(month_first, fields[0]).otherwise(fields[1]), F.when(month_first, fields[1]).otherwise(fields[0])
    number = F.datediff(F.try_to_date(F.concat_ws("-", fields[2], F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), "yyyy-MM-dd"), F.lit(FIRST_DAY))
    # permuting until the day is late enough is a permutation of the late days
    late = lambda now, n: F.when((n > 1) & (F.dayofmonth(date_of(now)) > 12), now).otherwise(permute_day(now, key))
    new = F.when(month_first == (sign != "."), permute_day(number, key)).otherwise(F.aggregate(F.sequence(F.lit(1), F.lit(64)), number, late))

    def written(date: Column) -> Column:
        # a field of one digit was written without a leading zero
        field = lambda part, old: F.when(F.length(old) == 2, F.lpad(part.cast("string"), 2, "0")).otherwise(part.cast("string"))
        m, d = F.month(date), F.dayofmonth(date)
        first, second = F.when(month_first, m).otherwise(d), F.when(month_first, d).otherwise(m)
        return F.concat(field(first, fields[0]), sign, field(second, fields[1]), sign, F.year(date).cast("string"))

    return F.when(number < DAY_SIZES[0] * DAY_SIZES[1], bind(date_of(new), written))


def valid_cards(text: Column) -> Column:
    """The different card numbers in a text that pass the Luhn check, as they are written.

    Numbers side by side can look like one card number. Such a run counts as a
    card only if it holds no card in the usual groups and no other number.
    """
    valid = lambda value: luhn_sum(F.regexp_replace(value, r"\D", ""), 1) % 10 == 0
    usual = lambda value: F.filter(F.regexp_extract_all(value, F.lit(USUAL_CARD), F.lit(1)), valid)
    whole = lambda run: run.rlike(f"^(?:{CARD})$") & ~run.rlike(NUMBERS) & valid(run) & (F.size(usual(run)) == 0)
    runs = F.filter(F.regexp_extract_all(text, F.lit(f"{EMAIL}|{OTHERS}|{CARD}"), F.lit(0)), whole)
    return F.array_distinct(F.concat(usual(text), runs))


def personal_data(cards: Column) -> Column:
    """The pattern of all personal data in a text with these valid card numbers."""
    found = F.concat(F.lit(rf"{EMAIL}|(?<!\d)(?:"), F.array_join(cards, "|"), F.lit(rf")(?!\d)|{OTHERS}"))
    return F.when(F.size(cards) > 0, found).otherwise(f"{EMAIL}|{OTHERS}")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one match of ``personal_data``, or the match itself if it isn't valid.

    Card numbers must pass the Luhn check, and their pseudonyms do too;
    addresses have parts up to 255; dates exist. E-mail addresses have no fixed
    format: their name part becomes a keyed hash.
    """
    only = lambda pattern: value.rlike(f"^(?:{pattern})$")
    digits = F.regexp_replace(value, r"\D", "")

    payload = permute_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key)
    card = refill(value, F.concat(payload, ((10 - luhn_sum(payload, 0) % 10) % 10).cast("string")))

    parts = F.split(value, r"\.").cast("array<int>")
    high, low = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key)
    address = F.concat_ws(".", *[x.cast("int").cast("string") for x in (F.floor(high / 256), high % 256, F.floor(low / 256), low % 256)])

    day = F.datediff(F.try_to_date(value, "yyyy-MM-dd"), F.lit(FIRST_DAY))
    date = date_of(permute_day(day, key)).cast("string")

    country = F.regexp_extract(value, f"^({COUNTRY})?", 1)
    number = F.substring(value, F.length(country) + 1, F.length(value))
    phone = F.concat(country, refill(number, permute_digits(F.regexp_replace(number, r"\D", ""), key)))

    name = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lower(value)), 256), 1, 12))
    return (
        F.when(value.contains("@"), F.concat(name, F.regexp_extract(value, "@.*", 0)))
        .when(only(ADDRESS), F.when(F.array_max(parts) < 256, address).otherwise(value))
        .when(only(DATE), F.when(day < DAY_SIZES[0] * DAY_SIZES[1], date).otherwise(value))
        .when(only(LOCAL_DATE), F.coalesce(local_date(value, key), value))
        .when(only(SOCIAL), refill(value, permute_digits(digits, key)))
        .when(only(PHONES), phone)
        .otherwise(F.when(luhn_sum(digits, 1) % 10 == 0, card).otherwise(value))
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in every whole text replaced, and how many values were.

    All rows stay; an empty table stays empty. A null text stays null and has 0
    replacements. Columns other
    than the text stay as they are, except one already named ``count_col``,
    which is replaced.
    """
    text, found, new, pattern = F.col(text_col), *(unused_name(docs, name) for name in ("found", "new", "pattern"))
    pieces = F.split(text, F.col(pattern), -1)
    joined = F.array_join(F.flatten(F.zip_with(pieces, new, lambda p, m: F.array(p, F.coalesce(m, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x)).cast("long")
    searched = docs.withColumn(pattern, bind(valid_cards(text_of(text_col)), personal_data))
    searched = searched.withColumn(found, F.regexp_extract_all(text_of(text_col), F.col(pattern), F.lit(0)))
    replaced = searched.withColumn(new, F.transform(found, lambda m: pseudonym(m, key)))
    return replaced.withColumn(count_col, changed).withColumn(text_col, F.when(F.size(found) > 0, joined).otherwise(text)).drop(found, new, pattern)
