"""Format-preserving pseudonyms for personal data in texts.

Validated numbers and dates are permuted by a keyed Feistel network within their
own format, so equal values get equal pseudonyms in every document and the text
keeps its shape: a card number stays a valid card number, a date stays a date
of the same 28 years.  Mail addresses and secrets have no such format; they are
replaced by keyed digests.  Everything is built from SQL functions.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.sources.tables import read_table

ROUNDS = 8
KEY_SETTING = "spark.quarry.pseudonyms.key"
TRIAL_KEY = "trial-key-without-secrecy"

# Alternatives in order of precedence; the first that fits at a place is taken.
PATTERNS = {
    "mail": r"(?<![\p{L}\p{M}\d._%+-])[\p{L}\p{M}\d._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "secret": r"(?i:(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)[\"']?\s{0,3}[:=]\s{0,3}[\"']?"
              r"[A-Za-z0-9+/_-]{12,}+)",
    "account": r"(?<![A-Za-z\d])[A-Z]{2}\d{2}(?:[A-Z\d]{11,30}|(?: [A-Z\d]{4}){2,7}(?: [A-Z\d]{1,3})?)(?![A-Za-z\d])",
    "phone": r"(?<![\d+])\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
             r"|(?<![\d+.-])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?![\d-])",
    "social": r"(?<![\d.-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\d-])",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "date": r"(?<![\d.-])(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?![\d-]|\.\d)",
}
# Any run of digit groups that may hold a card number; it ends where something else begins.
PATTERNS["card"] = rf"(?<!\d)\d(?:(?![ -](?:{'|'.join(PATTERNS.values())}))[ -]?+\d){{12,}}+"
CARD_DIGITS = (13, 19)
# Cards are written in groups of at least so many digits, except for the last.
CARD_GROUP = 4
ANY = "|".join(PATTERNS.values())
# Calling codes of countries with one or two digits; all others have three.
CALLING_CODE = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
DATE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")

# Days of any 28 consecutive years between 1901 and 2096, and two factors of that number.
BLOCK_YEARS, FIRST_YEAR, LAST_YEAR = 28, 1901, 2096
BLOCK_DAYS = (21, 487)


def permuted(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs (``left`` < ``left_size``, ``right`` < ``right_size``)."""
    def noise(step: Column, half: Column) -> Column:
        text = F.concat_ws("|", F.lit(key), F.lit(kind), step.cast("string"), left_size.cast("string"),
                           right_size.cast("string"), half.cast("string"))
        return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")

    def turn(pair: Column, step: Column) -> Column:
        return F.when(step % 2 == 0, F.struct(
            ((pair["l"] + noise(step, pair["r"]) % left_size) % left_size).alias("l"), pair["r"].alias("r"))
        ).otherwise(F.struct(
            pair["l"].alias("l"), ((pair["r"] + noise(step, pair["l"]) % right_size) % right_size).alias("r")))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.array(*map(F.lit, range(ROUNDS))), start, turn)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often ``use`` needs it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def digits_of(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    n = F.length(digits)
    half = F.floor(n / 2).cast("int")
    sizes = [F.pow(F.lit(10.0), k).cast("long") for k in (half, n - half)]
    pair = permuted(F.substring(digits, F.lit(1), half).cast("long"), F.substring(digits, half + 1, n - half).cast("long"),
                    *sizes, key, kind)
    return F.concat(F.lpad(pair["l"].cast("string"), half, "0"), F.lpad(pair["r"].cast("string"), n - half, "0"))


def luhn_sum(digits: Column) -> Column:
    """Sum of the digits, every second from the right doubled, starting with the one before the last."""
    places = F.sequence(F.lit(1), F.length(digits))

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(places, F.lit(0), add)


def in_format(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced, from the left, by ``digits``."""
    places = F.sequence(F.lit(1), F.length(shape))
    return F.array_join(F.transform(places, lambda k: F.when(
        F.substring(shape, k, F.lit(1)).rlike("[0-9]"),
        F.substring(digits, F.length(digits_of(F.substring(shape, F.lit(1), k))), F.lit(1))
    ).otherwise(F.substring(shape, k, F.lit(1)))), "")


def card_pseudonym(text: Column, key: str) -> Column:
    """Permutes valid card numbers among themselves; null for others."""
    def changed(digits: Column) -> Column:
        body = permuted_digits(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
        return bound(body, lambda b: F.concat(b, ((10 - luhn_sum(F.concat(b, F.lit("0"))) % 10) % 10).cast("string")))

    return bound(digits_of(text), lambda digits: F.when(
        luhn_sum(digits) % 10 == 0, bound(changed(digits), lambda made: in_format(text, made))))


def cards_pseudonym(text: Column, key: str) -> Column:
    """``(text, n)``: digit groups with the ``n`` valid card numbers among them replaced.

    From the left, the longest run of whole groups that is a valid card number
    is taken.  At the start any grouping will do; further on groups must be as
    long as those of cards, since in a table of short numbers one run in ten
    would pass as a card.
    """
    least, most = CARD_DIGITS
    groups = F.regexp_extract_all(text, F.lit("[0-9]+[ -]?"), F.lit(0))

    def run(groups: Column, place: Column, n: Column) -> Column:
        return F.regexp_replace(F.array_join(F.slice(groups, place, n), ""), "[ -]$", "")

    def step(groups: Column, state: Column, place: Column) -> Column:
        def is_card(n: Column) -> Column:
            return bound(run(groups, place, n), lambda found: bound(digits_of(found), lambda digits: (
                F.length(digits).between(least, most)
                & ((place == 1) | ~found.rlike(rf"(?<!\d)\d{{1,{CARD_GROUP - 1}}}[ -]"))
                & (luhn_sum(digits) % 10 == 0))))

        group = F.element_at(groups, place)
        longest = F.least(F.size(groups) - place + 1, F.lit(most))
        taken = F.coalesce(F.get(F.filter(F.sequence(longest, F.lit(1), F.lit(-1)), is_card), F.lit(0)), F.lit(0))
        chosen = bound(taken, lambda n: F.when(n > 0, F.struct(
            (n - 1).alias("covered"),
            F.concat(state["text"], bound(run(groups, place, n), lambda found: card_pseudonym(found, key)),
                     F.regexp_extract(F.element_at(groups, place + n - 1), "[ -]?$", 0)).alias("text"),
            (state["n"] + 1).alias("n"))
        ).otherwise(F.struct(F.lit(0).alias("covered"), F.concat(state["text"], group).alias("text"),
                             state["n"].alias("n"))))
        return F.when(state["covered"] > 0, F.struct(
            (state["covered"] - 1).alias("covered"), state["text"].alias("text"), state["n"].alias("n"))
        ).otherwise(chosen)

    start = F.struct(F.lit(0).alias("covered"), F.lit("").alias("text"), F.lit(0).alias("n"))
    return bound(groups, lambda g: F.aggregate(
        F.sequence(F.lit(1), F.size(g)), start, lambda state, place: step(g, state, place),
        lambda state: F.struct(state["text"].alias("text"), state["n"].alias("n"))))


def phone_pseudonym(text: Column, key: str) -> Column:
    """Permutes all digits after the country's, so every spelling of a number gets the same ones."""
    country = F.regexp_extract(text, CALLING_CODE, 0)
    rest = F.substring(text, F.length(country) + 1, F.length(text))
    return F.concat(country, in_format(rest, permuted_digits(digits_of(rest), key, "phone")))


def remainder_97(text: Column) -> Column:
    """Remainder of the number that ``text`` spells with A for 10 to Z for 35."""
    def add(rest: Column, place: Column) -> Column:
        value = F.conv(F.substring(text, place, F.lit(1)), 36, 10).cast("long")
        return (rest * F.when(value < 10, 10).otherwise(100) + value) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(text)), F.lit(0).cast("long"), add)


def account_pseudonym(text: Column, key: str) -> Column:
    """Permutes the digits of valid international bank account numbers and mends the check digits; null for others."""
    def changed(plain: Column) -> Column:
        country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))
        made = bound(permuted_digits(digits_of(account), key, "account"), lambda digits: F.concat(F.lpad(
            (98 - remainder_97(F.concat(in_format(account, digits), country, F.lit("00")))).cast("string"), 2, "0"), digits))
        valid = remainder_97(F.concat(account, F.substring(plain, 1, 4))) == 1
        return F.when(valid, bound(made, lambda digits: F.concat(country, in_format(
            F.substring(text, F.lit(3), F.length(text)), digits))))

    return bound(F.replace(text, F.lit(" "), F.lit("")), changed)


def social_pseudonym(text: Column, key: str) -> Column:
    """Permutes the US social security numbers that can be issued."""
    area, group, serial = (F.substring(text, *part).cast("long") for part in ((1, 3), (5, 2), (8, 4)))
    pair = permuted(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999),
                    key, "social")
    return bound(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", p["l"] + F.when(p["l"] >= 665, 2).otherwise(1), F.floor(p["r"] / 9999) + 1, p["r"] % 9999 + 1))


def address_pseudonym(text: Column, key: str) -> Column:
    """Permutes valid IPv4 addresses; null for others."""
    parts = F.transform(F.split(text, r"\."), lambda p: p.cast("long"))
    size = F.lit(65536)
    pair = permuted(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, "address")
    return F.when(F.array_max(parts) < 256, F.concat_ws(".", *(
        x.cast("string") for half in (pair["l"], pair["r"]) for x in (F.floor(half / 256), half % 256))))


def date_pseudonym(text: Column, key: str) -> Column:
    """Permutes the days of each 28 years from 1901 to 2096; null for what is no such date."""
    shapes = (r"^\d{4}-", r"^\d{2}\.", r"^\d{2}/", r"^\d{2}/")
    changed = []
    for shape, form in zip(shapes, DATE_FORMATS):
        day = F.try_to_timestamp(F.when(text.rlike(shape), text), F.lit(form)).cast("date")
        first = F.make_date(F.floor((F.year(day) - FIRST_YEAR) / BLOCK_YEARS).cast("int") * BLOCK_YEARS + FIRST_YEAR,
                            F.lit(1), F.lit(1))
        place = F.datediff(day, first)
        sizes = [F.lit(n) for n in BLOCK_DAYS]
        pair = permuted(F.floor(place / BLOCK_DAYS[1]), place % BLOCK_DAYS[1], *sizes, key, "date")
        moved = F.date_add(first, (pair["l"] * BLOCK_DAYS[1] + pair["r"]).cast("int"))
        changed.append(F.when(F.year(day).between(FIRST_YEAR, LAST_YEAR), F.date_format(moved, form)))
    return F.coalesce(*changed)


def keyed_digest(text: Column, key: str, kind: str, length: int | Column) -> Column:
    return F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit(kind), text), 256), F.lit(1), F.lit(length)
                       if isinstance(length, int) else length)


def mail_pseudonym(text: Column, key: str) -> Column:
    return F.concat(F.lit("user-"), keyed_digest(F.lower(text), key, "mail", 16), F.lit("@mail.invalid"))


def secret_pseudonym(text: Column, key: str) -> Column:
    """Keeps the name in front of the secret and, up to 64 characters, the secret's length."""
    secret = F.regexp_extract(text, r"[A-Za-z0-9+/_-]+$", 0)
    digest = keyed_digest(secret, key, "secret", F.length(secret))
    return F.concat(F.substring(text, F.lit(1), F.length(text) - F.length(secret)), digest)


PSEUDONYMS = {"mail": mail_pseudonym, "secret": secret_pseudonym, "account": account_pseudonym,
              "phone": phone_pseudonym, "social": social_pseudonym, "address": address_pseudonym, "date": date_pseudonym}


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text_col`` replaced, and ``n_replaced``.

    Numbers and dates that fail validation stay as they are, null texts too.
    Repeated rows get equal results.  A column ``n_replaced`` of ``docs`` is replaced, all others are kept.
    """
    def replacement(found: Column) -> Column:
        kinds = F
        for kind, pseudonym in PSEUDONYMS.items():
            made = F.coalesce(pseudonym(found, key), found)
            kinds = kinds.when(found.rlike(f"^(?:{PATTERNS[kind]})$"), F.struct(
                made.alias("text"), (made != found).cast("int").alias("n")))
        return kinds.otherwise(cards_pseudonym(found, key))

    text = F.col(text_col)
    found_col, made_col = (name + "_" * max(map(len, docs.columns)) for name in ("found", "made"))
    found = docs.withColumn(found_col, F.when(text.rlike("[0-9@=:]"), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))))
    made = found.withColumn(made_col, F.transform(found_col, replacement))
    between = F.split(text, ANY, -1)
    joined = F.array_join(F.flatten(F.zip_with(
        between, made_col, lambda a, b: F.array(a, F.coalesce(b["text"], F.lit(""))))), "")
    changed = F.aggregate(made_col, F.lit(0), lambda total, made: total + made["n"])
    return (made.withColumn("n_replaced", F.when(F.size(found_col) > 0, changed).otherwise(0))
            .withColumn(text_col, F.when(F.col("n_replaced") > 0, joined).otherwise(text))
            .drop(found_col, made_col))


def pseudonym_key(spark: SparkSession) -> str:
    """The key from the session's settings, or else a public one for trials."""
    key = spark.conf.get(KEY_SETTING, None)
    if not key:
        logging.getLogger(__name__).warning("%s isn't set; pseudonyms use a public key and can be undone", KEY_SETTING)
    return key or TRIAL_KEY


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its personal data replaced by pseudonyms."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymised(docs, pseudonym_key(spark)).select("doc_id", "text", "n_replaced")
