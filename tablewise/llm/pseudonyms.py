"""Format-preserving pseudonyms for personal data in texts, in Spark SQL functions only.

E-mail addresses, phone numbers, payment cards, bank accounts, network addresses, access keys and
tokens, and dates are found by pattern and validated.  Each value is then permuted within its own format by a
keyed Feistel network: a card number becomes another number with a right check digit, a date
another date of its century.  Equal values get equal pseudonyms in every document, however
they are punctuated, and different values never share one.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
#: Names the secret that keeps pseudonyms equal from run to run.
KEY_SETTING = "spark.tablewise.pseudonyms.key"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![\w.%+\p{L}-])[A-Za-z0-9\p{L}][\w.%+'\p{L}-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}"
_AREA_AND_NUMBER = r"[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
PHONE = rf"\+\d{{1,3}}{_AREA_AND_NUMBER}"
_BEGIN, _END = r"(?<![\w+])(?<!\w[/-])(?<!\d[.,])", r"(?!\w|-\w|\.\d)"
PHONE_00 = rf"{_BEGIN}00[1-9]\d{{0,2}}{_AREA_AND_NUMBER}{_END}"
# Without a country: an area code in brackets that is no year, one after a 0, or three, three and four digits.
NATIONAL_PHONE = (
    rf"(?<!\w)\((?!(?:19|20)\d\d\))\d{{2,5}}\)[ .-]?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,3}}{_END}"
    rf"|{_BEGIN}(?!\d\d[./-]\d\d[./-]\d{{4}}(?!\d))(?=(?:[ ./-]?\d){{9}})0[1-9]\d{{0,3}}[ ./-]?\d{{2,4}}(?:[ .-]?\d{{2,4}}){{1,4}}{_END}"
    rf"|{_BEGIN}[2-9]\d\d[ .-]\d{{3}}[ .-]\d{{4}}{_END}"
)
# The countries of each length of an international bank account number.
_ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
ACCOUNT = r"(?<!\w)(?:" + "|".join(rf"(?:{'|'.join(names.split())})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, names in _ACCOUNT_LENGTHS.items()) + r")(?!\w)"
_MONTHS = "January|February|March|April|May|June|July|August|September|October|November|December"
DATE = rf"(?<![\d./-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]?\d([./])[0-3]?\d\1(?:19|20)\d\d)(?![\d/-]|\.\d)|(?<!\w)(?:{_MONTHS}) [0-3]?\d, (?:19|20)\d\d(?!\d)"
# A day before a month where both readings are possible.
DATE_LAYOUTS = ("yyyy-MM-dd", "dd.MM.yyyy", "d.M.yyyy", "dd/MM/yyyy", "d/M/yyyy", "MM/dd/yyyy", "M/d/yyyy", "MMMM d, yyyy")
ADDRESS = rf"(?<![\d.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\d|\.\d)"
_GROUP = "[0-9A-Fa-f]"
ADDRESS_6 = rf"(?<![\w:.])(?:(?:{_GROUP}{{1,4}}:){{7}}{_GROUP}{{1,4}}|(?=[0-9A-Fa-f:]*::){_GROUP}{{3,4}}:(?:{_GROUP}{{0,4}}:){{1,6}}{_GROUP}{{1,4}})(?![\w:])"
# Keys of well-known services begin with a prefix, which stays.
KEY = r"(?<!\w)(?:A[KS]IA[0-9A-Z]{16}|gh[opsru]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,64}|xox[abprs]-[0-9A-Za-z-]{10,80})(?!\w)"
CARD = r"(?<![\d-])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
TOKEN = r"(?<!\w)(?=[A-Fa-f]*\d)(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?!\w)"
ANY = "|".join([EMAIL, PHONE, DATE, ACCOUNT, PHONE_00, NATIONAL_PHONE, ADDRESS, ADDRESS_6, CARD, KEY, TOKEN])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _feistel(codes: Column, sizes: Column, key: str, kind: Column) -> Column:
    """Permute an array of numbers, each below the number at its place in ``sizes``.

    In every round one half is shifted by amounts that the key and the other half decide.
    """

    def turn(state: Column, number: Column) -> Column:
        def swapped(seen: Column) -> Column:
            def shift(code: Column, at: Column) -> Column:
                digest = F.sha2(F.concat_ws("|", F.lit(key), kind, number.cast("string"), at.cast("string"), seen), 256)
                return F.pmod(code + F.conv(F.substring(digest, 1, 7), 16, 10).cast("int"), F.get(state["sizes"], at))

            return F.struct(
                state["other"].alias("part"), state["other_sizes"].alias("sizes"), F.transform(state["part"], shift).alias("other"), state["sizes"].alias("other_sizes")
            )

        return _let(F.concat_ws(",", F.transform(state["other"], lambda x: x.cast("string"))), swapped)

    def permuted(value: Column) -> Column:
        codes, sizes = value["codes"], value["sizes"]
        half = F.floor(F.size(codes) / 2).cast("int")
        first, second = (F.slice(codes, 1, half), F.slice(sizes, 1, half)), (F.slice(codes, half + 1, F.size(codes)), F.slice(sizes, half + 1, F.size(codes)))
        start = F.struct(first[0].alias("part"), first[1].alias("sizes"), second[0].alias("other"), second[1].alias("other_sizes"))
        return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda state: F.concat(state["part"], state["other"]))

    return _let(F.struct(codes.alias("codes"), sizes.alias("sizes")), permuted)


def _characters(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit("."), F.lit(0))


def _permuted(symbols: Column, key: str, kind: str, letters: int = 26) -> Column:
    """Permute a string of digits and lower-case letters; digits stay digits and letters letters.

    Letters beyond a to z stay among the 32 characters around them.
    """
    first = lambda c: F.when(c.between("0", "9"), 48).when(c < "\x80", 97).otherwise(F.ascii(c) - F.ascii(c) % 32)
    character = lambda code: F.when(code < 128, F.char(code)).otherwise(F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"))

    def permuted(value: Column) -> Column:
        new = _feistel(F.transform(value["characters"], lambda c: F.ascii(c) - first(c)), value["sizes"], key, F.lit(kind))
        return F.array_join(F.zip_with(new, value["characters"], lambda code, c: character(code + first(c))), "")

    characters = _characters(symbols)
    sizes = F.transform(characters, lambda c: F.when(c.between("0", "9"), 10).when(c < "\x80", letters).otherwise(32))
    return _let(F.struct(characters.alias("characters"), sizes.alias("sizes")), permuted)


def _symbols(value: Column) -> Column:
    return F.lower(F.regexp_replace(value, r"[^0-9A-Za-z\p{L}]", ""))


def _filled(value: Column, symbols: Column) -> Column:
    """``value`` with its letters and digits replaced in order, its case and punctuation kept."""

    def filled(symbols: Column) -> Column:
        def character(at: Column) -> Column:
            old = F.substring(value, at, F.lit(1))
            new = F.substring(symbols, F.length(_symbols(F.substring(value, F.lit(1), at))), F.lit(1))
            return F.when(~old.rlike(r"[0-9A-Za-z\p{L}]"), old).when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), character), "")

    return _let(symbols, filled)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Sum of the digits from the right; those at places of parity ``doubled`` count double, less 9 if above 9."""

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return total + F.when(at % 2 != doubled, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _card(value: Column, key: str) -> Column:
    digits = _symbols(value)
    payload = _permuted(F.substring(digits, F.lit(1), F.length(digits) - 1), key, "card")
    new = _let(payload, lambda x: F.concat(x, F.pmod(-_luhn_sum(x, 0), F.lit(10)).cast("string")))
    return F.when(_luhn_sum(digits, 1) % 10 == 0, _filled(value, new)).otherwise(value)


def _account_remainder(symbols: Column) -> Column:
    """The remainder by 97 of the number that the symbols spell, where a is 10 and z is 35."""

    def add(total: Column, symbol: Column) -> Column:
        return F.when(symbol.between("0", "9"), total * 10 + F.ascii(symbol) - 48).otherwise(total * 100 + F.ascii(symbol) - 87) % 97

    return F.aggregate(_characters(symbols), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """Another account of the same country, with right check digits."""
    symbols = _symbols(value)
    country, own = F.substring(symbols, 1, 2), F.substring(symbols, F.lit(5), F.length(symbols))
    check = lambda x: F.lpad((98 - _account_remainder(F.concat(x, country, F.lit("00")))).cast("string"), 2, "0")
    new = _let(_permuted(own, key, "account"), lambda x: F.concat(country, check(x), x))
    return F.when(_account_remainder(F.concat(own, F.substring(symbols, 1, 4))) == 1, _filled(value, new)).otherwise(value)


def _date(value: Column, key: str) -> Column:
    first_day = lambda year: F.lit(f"{year}-01-01").cast("date")
    days = [(F.try_to_timestamp(value, F.lit(layout)).cast("date"), layout) for layout in DATE_LAYOUTS]
    read = F.coalesce(*[F.when(day.isNotNull(), F.struct(day.alias("day"), F.lit(layout).alias("layout"))) for day, layout in days])

    def moved(day: Column, used: Column) -> Column:
        old = F.date_diff(day, first_day(1901))
        # Days of 1901-2000 and of 2001-2100, each as a product of two numbers of about the same size.
        century = lambda begin, high, low: F.struct(F.lit(begin).alias("begin"), F.lit(high).alias("high"), F.lit(low).alias("low"))
        part = F.when(old < 36525, century(0, 75, 487)).otherwise(century(36525, 92, 397))

        def number(c: Column) -> Column:
            within = old - c["begin"]
            codes = F.array(F.floor(within / c["low"]).cast("int"), within % c["low"])
            new = _feistel(codes, F.array(c["high"], c["low"]), key, F.concat(F.lit("date "), c["begin"].cast("string")))
            return _let(new, lambda x: c["begin"] + F.get(x, F.lit(0)) * c["low"] + F.get(x, F.lit(1)))

        new = F.date_add(first_day(1901), _let(part, number))
        return _let(new, lambda x: F.coalesce(*[F.when(used == layout, F.date_format(x, layout)) for layout in DATE_LAYOUTS]))

    return F.coalesce(_let(read, lambda x: F.when(x["day"] >= first_day(1901), moved(x["day"], x["layout"]))), value)


def _pseudonym(value: Column, key: str) -> Column:
    at = F.instr(value, "@")
    name = F.substring(value, F.lit(1), at - 1)
    octets = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    address = _feistel(octets, F.array(*[F.lit(256)] * 4), key, F.lit("address"))
    # 00 stands for +, so both ways to write a number have the same pseudonym.
    phone = F.regexp_replace(_symbols(value), "^00", "")
    abroad = F.concat(F.substring(phone, 1, 1), _permuted(F.substring(phone, F.lit(2), F.length(phone)), key, "phone"))
    national = F.concat(F.substring(phone, 1, 2), _permuted(F.substring(phone, F.lit(3), F.length(phone)), key, "national phone"))
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(at > 0, F.concat(_filled(name, _permuted(_symbols(name), key, "e-mail")), F.substring(value, at, F.length(value))))
        .when(value.startswith("+"), _filled(value, abroad))
        .when(whole(rf"(?:{_OCTET}\.){{3}}{_OCTET}"), F.array_join(F.transform(address, lambda x: x.cast("string")), "."))
        .when(whole(DATE), _date(value, key))
        .when(whole(ADDRESS_6), _filled(value, _permuted(_symbols(value), key, "address", letters=6)))
        .when(whole(KEY), F.concat(F.substring(value, 1, 4), _let(F.substring(value, F.lit(5), F.length(value)), lambda x: _filled(x, _permuted(_symbols(x), key, "key")))))
        .when(whole(ACCOUNT), _account(value, key))
        .when(whole(PHONE_00), _filled(value, F.concat(F.lit("00"), abroad)))
        .when(whole(NATIONAL_PHONE), _filled(value, national))
        .when(whole(r"[0-9 -]+"), _card(value, key))
        .otherwise(_filled(value, _permuted(_symbols(value), key, "token", letters=6)))
    )


def pseudonymise(text: Column, key: str) -> Column:
    """``text`` with every validated value replaced by its pseudonym under ``key``.

    Null stays null, and a text without such values stays as it is.  Numbers that look like
    cards or accounts but have wrong check digits, and impossible dates, are left alone.  A text keeps its
    number of characters, except that the numbers of a network address may change length.
    """
    between = F.split(text, ANY, -1)
    new = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda value: _pseudonym(value, key))
    joined = F.array_join(F.zip_with(between, new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike(r"[@\d]") & text.rlike(ANY), joined).otherwise(text)


def pseudonym_key(spark: SparkSession) -> str:
    """The secret from the session's setting, or a new one that links values within this call only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def without_personal_data(docs: DataFrame, key: str | None = None) -> DataFrame:
    """``docs`` with pseudonyms in the column text; other columns and all rows stay, ``n_chars`` is brought up to date."""
    out = docs.withColumn("text", pseudonymise(F.col("text"), key or pseudonym_key(docs.sparkSession)))
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else out


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for its personal data."""
    return without_personal_data(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
