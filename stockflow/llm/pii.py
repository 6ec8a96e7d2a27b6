"""Pseudonyms for personal data that keep its format.

Numbers and dates are permuted within their format by a keyed Feistel network: a
card number becomes another card number with a fitting check digit, a date another
date of its century. Equal values get equal pseudonyms in every document, so links
between documents survive, and no two values share one. Addresses and access keys,
which aren't numbers, are replaced by keyed digests.

Everything is built from SQL functions. Most texts hold nothing to replace and
pass through after one scan for digits and at signs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EMAIL = r"(?<![\p{L}0-9._%+-])[\p{L}0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
ISSUED_KEY = r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{20,}+)(?![0-9A-Za-z])"
# Long hexadecimal numbers are keys only behind a name that says so; others are checksums.
HEX_KEY = r"[0-9a-fA-F]{32,}+(?![0-9A-Za-z])"
NAMED_KEY = r"(?<![0-9A-Za-z])(?=[0-9a-fA-F]{32})(?<=(?i:token|secret|key|passwd|password|credential|bearer|authorization)[\"']?[ ]{0,3}[=: ][ ]{0,3}[\"']?)" + HEX_KEY
# Length of an account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = (
    "(?<![0-9A-Za-z])(?i:"
    + "|".join(f"(?:{names.replace(' ', '|')})[0-9]{{2}}(?:[ -]?[0-9A-Z]){{{length - 4}}}" for length, names in IBAN_LENGTHS.items())
    + ")(?![0-9A-Za-z])"
)
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])"
ISO_DATE = r"(?<![0-9-])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![0-9-])"
LOCAL_DATE = r"(?<![0-9./])[0-9]{2}([./])[0-9]{2}\1[0-9]{4}(?![0-9])"
# Groups of digits with 13 or more in all. A short group that begins a date, an amount or an address isn't part of them.
NUMBERS = r"(?<![0-9])(?=[0-9](?:[ -]?[0-9]){12})[0-9]++(?:[ -](?![0-9]{1,3}[./][0-9])[0-9]++)*+"
# Cards that stand among other numbers: in one piece, or in the groups that issuers print.
CARD = r"(?<![0-9])(?:[0-9]{13,19}|(?=[3-6]|2[2-7])(?:(?:[0-9]{4}[ -]){4}[0-9]{3}(?![ -]?[0-9])|(?:[0-9]{4}[ -]){3}[0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}))(?![0-9])"
# Numbers that are never issued, and area codes that don't exist, are left out.
SOCIAL = r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])"
PHONE = r"\+[1-9][0-9]{0,2}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})(?:[ .-]?[0-9]{2,4}){2,3}(?![0-9])|(?<![0-9(])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])"
# The first pattern that fits a place decides.
PERSONAL = "|".join([EMAIL, ISSUED_KEY, NAMED_KEY, IBAN, ADDRESS, ISO_DATE, LOCAL_DATE.replace(r"\1", r"[./]"), NUMBERS, SOCIAL, PHONE])
AMONG_NUMBERS = "|".join([ISO_DATE, CARD, SOCIAL, PHONE])
ROUNDS = 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def permute_pair(a: Column, b: Column, left: Column, right: Column, key: Column) -> Column:
    """A keyed permutation of the pairs ``a`` below ``left`` and ``b`` below ``right``.

    An unbalanced Feistel network: the two take turns at being shifted by a keyed
    digest of the other.
    """

    def shift(half: Column, turn: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", key, turn.cast("string"), half.cast("string"), size.cast("string")), 256)
        return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint") % size

    def turn(state: Column, k: Column) -> Column:
        a, b = state["a"], state["b"]
        odd = k % 2 == 1
        return F.struct(
            F.when(odd, (a + shift(b, k, left)) % left).otherwise(a).alias("a"),
            F.when(odd, b).otherwise((b + shift(a, k, right)) % right).alias("b"),
        )

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(a.alias("a"), b.alias("b")), turn)


def permute(value: Column, left: Column, right: Column, key: Column) -> Column:
    """A keyed permutation of the whole numbers below ``left * right``."""
    pair = permute_pair(F.floor(value / right).cast("bigint"), value % right, left, right, key)
    return let(pair, lambda s: s["a"] * right + s["b"])


def permute_string(digits: Column, key: Column) -> Column:
    """Another digit string of the same length (at most 36), a permutation of all of them."""
    size = F.length(digits)
    cut = F.floor(size / 2).cast("int")
    # The zero in front stands for an empty half.
    a, b = (F.concat(F.lit("0"), x).cast("bigint") for x in (F.substring(digits, F.lit(1), cut), F.substring(digits, cut + 1, size)))
    left, right = (F.pow(F.lit(10.0), x).cast("bigint") for x in (cut, size - cut))
    return let(
        permute_pair(a, b, left, right, key),
        lambda s: F.concat(F.lpad(s["a"].cast("string"), cut, F.lit("0")), F.lpad(s["b"].cast("string"), size - cut, F.lit("0"))),
    )


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string that a check digit will follow, modulo 10."""

    def add(total: Column, k: Column) -> Column:
        # From the right, every other digit counts double, its digits summed.
        digit = F.substring(digits, -k, F.lit(1)).cast("int") * (1 + k % 2)
        return total + F.when(digit > 9, digit - 9).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10


def permute_digits(digits: Column, key: Column) -> Column:
    """Another digit string of the same length (at most 19), a permutation of all of them.

    From 13 digits on, the last one is a check digit: its distance from the right
    one stays, so valid numbers map to valid ones.
    """
    checked = F.length(digits) >= 13
    last = F.substring(digits, -1, 1).cast("int")

    def with_check(head: Column, new: Column) -> Column:
        check = (luhn_sum(head) - luhn_sum(new) + last + 10) % 10
        return F.when(checked, F.concat(new, check.cast("string"))).otherwise(new)

    head = F.substring(digits, F.lit(1), F.length(digits) - checked.cast("int"))
    return let(head, lambda h: let(permute_string(h, key), lambda new: with_check(h, new)))


def fill_layout(layout: Column, digits: Column) -> Column:
    """``layout`` with its digits replaced one after another by ``digits``."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("next"))

    def place(state: Column, char: Column) -> Column:
        is_digit = char.between("0", "9")
        return F.struct(
            F.concat(state["out"], F.when(is_digit, F.substring(digits, state["next"], F.lit(1))).otherwise(char)).alias("out"),
            (state["next"] + is_digit.cast("int")).alias("next"),
        )

    return F.aggregate(F.split(layout, ""), start, place, lambda s: s["out"])


def permute_date(date: Column, key: Column) -> Column:
    """Another day of the same century (1901 to 2000 is one), a permutation of its days."""
    century = F.floor((F.year(date) - 1) / 100)
    first = F.make_date((century * 100 + 1).cast("int"), F.lit(1), F.lit(1))
    # Centuries that end in a leap year have 75 * 487 days, others 92 * 397.
    long = (century + 1) % 4 == 0
    left, right = (F.when(long, a).otherwise(b).cast("bigint") for a, b in ((F.lit(75), F.lit(92)), (F.lit(487), F.lit(397))))
    return F.date_add(first, permute(F.datediff(date, first).cast("bigint"), left, right, key).cast("int"))


def permute_address(address: Column, key: Column) -> Column:
    """Another network address; all 2**32 of them are permuted."""
    number = F.aggregate(F.split(address, "[.]"), F.expr("0L"), lambda n, octet: n * 256 + octet.cast("bigint"))
    half = F.expr("65536L")
    octets = F.array(*[F.lit(256**k) for k in (3, 2, 1, 0)])
    return let(
        permute(number, half, half, key),
        lambda n: F.array_join(F.transform(octets, lambda unit: (F.floor(n / unit) % 256).cast("string")), "."),
    )


def is_card(found: Column) -> Column:
    """Whether a text has the 13 to 19 digits of a card number and a fitting check digit."""
    digits = F.regexp_replace(found, "[^0-9]", "")
    fits = let(digits, lambda x: (luhn_sum(F.substring(x, F.lit(1), F.length(x) - 1)) + F.substring(x, -1, 1).cast("int")) % 10 == 0)
    return F.when(F.length(digits).between(13, 19), fits).otherwise(False)


def permute_number(found: Column, key: Column) -> Column:
    """The text with its digits permuted and its layout kept."""
    digits = permute_digits(F.regexp_replace(found, "[^0-9]", ""), key)
    return let(digits, lambda new: fill_layout(found, new))


def permute_iso_date(found: Column, key: Column) -> Column:
    """Another date in place of a valid one; NULL for others."""
    return F.date_format(permute_date(F.try_to_date(found, "yyyy-MM-dd"), key), "yyyy-MM-dd")


def permute_local_date(found: Column, key: Column) -> Column:
    """Another date in place of a valid one, be it day or month first; NULL for others."""
    formats = ("dd.MM.yyyy", "dd/MM/yyyy", "MM/dd/yyyy")
    return F.coalesce(*[F.date_format(permute_date(F.try_to_date(found, x), key), x) for x in formats])


def permute_social(found: Column, key: Column) -> Column:
    """Another social security number that can be issued, a permutation of all of them."""
    area, group, serial = (F.substring(found, a, n).cast("bigint") for a, n in ((1, 3), (5, 2), (8, 4)))
    # Areas 1 to 899 but 666, groups 1 to 99 and serials 1 to 9999, numbered from 0.
    number = (area - 1 - (area > 666).cast("bigint")) * 989901 + (group - 1) * 9999 + serial - 1

    def written(n: Column) -> Column:
        area = F.floor(n / 989901) + 1
        return F.format_string("%03d-%02d-%04d", area + (area >= 666).cast("bigint"), F.floor(n % 989901 / 9999) + 1, n % 9999 + 1)

    return let(permute(number, F.expr("898L"), F.expr("989901L"), key), written)


def permute_phone(found: Column, key: Column) -> Column:
    """Another phone number; a country code stays."""
    country = F.regexp_extract(found, r"^\+[0-9]{1,3}(?=[ .(-])", 0)
    return F.concat(country, permute_number(F.substring(found, F.length(country) + 1, F.length(found)), key))


def iban_check(country: Column, account: Column) -> Column:
    """The two check digits of an IBAN; letters count as 10 to 35."""

    def add(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    rest = F.aggregate(F.split(F.concat(account, country, F.lit("00")), ""), F.lit(0), add)
    return F.lpad((98 - rest).cast("string"), 2, "0")


def permute_iban(found: Column, key: Column) -> Column:
    """Another account number of the same country and layout in place of a valid one; NULL for others."""
    plain = F.upper(F.regexp_replace(found, "[ -]", ""))
    country, account = F.substring(plain, 1, 2), F.substring(plain, F.lit(5), F.length(plain))

    def permuted(x: Column) -> Column:
        return let(permute_string(F.regexp_replace(x, "[^0-9]", ""), key), lambda new: fill_layout(x, new))

    def replaced(new: Column) -> Column:
        digits = F.regexp_replace(F.concat(iban_check(country, new), new), "[^0-9]", "")
        return let(digits, lambda x: fill_layout(found, x))

    valid = F.substring(plain, 3, 2) == iban_check(country, account)
    return F.when(valid, let(let(account, permuted), replaced))


def replace_matches(text: Column, pattern: str, use: Callable[[Column], Column]) -> Column:
    """The text with ``use(match)`` in place of every match."""
    between = F.split(text, pattern, -1)
    found = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), use)
    return F.array_join(F.flatten(F.zip_with(between, found, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")


def mask_numbers(found: Column, key: Column) -> Column:
    """Groups of digits with a pseudonym for the card, or for the personal numbers among them."""

    def mask(x: Column) -> Column:
        # A card may be followed by its three-digit security code.
        card = F.regexp_extract(x, "^(?:[0-9]{4}[ -]){3}[0-9]{4}(?=[ -])", 0)
        return (
            F.when(is_card(x), permute_number(x, key))
            .when(is_card(card), F.concat(permute_number(card, key), F.substring(x, F.length(card) + 1, F.length(x))))
            .when(x.rlike(f"^(?:{ISO_DATE})$"), F.coalesce(permute_iso_date(x, key), x))
            .when(x.rlike(f"^(?:{SOCIAL})$"), permute_social(x, key))
            .when(x.rlike(f"^(?:{PHONE})$"), permute_phone(x, key))
            .otherwise(x)
        )

    return F.when(is_card(found), permute_number(found, key)).otherwise(replace_matches(found, AMONG_NUMBERS, mask))


def pseudonym(found: Column, key: Column) -> Column:
    """What replaces one match of ``PERSONAL``; numbers, dates and addresses that aren't valid stay."""
    digest = F.sha2(F.concat(key, F.lower(found)), 256)
    long_digest = F.repeat(digest, F.ceil(F.length(found) / 64).cast("int"))
    valid_address = F.forall(F.split(found, "[.]"), lambda x: x.cast("int") <= 255)
    return (
        F.when(found.contains("@"), F.concat(F.lit("user"), F.substring(digest, 1, 12), F.lit("@mail.invalid")))
        .when(found.rlike(f"^(?:{ISSUED_KEY}|{HEX_KEY})$") & found.rlike("[A-Za-z]"), F.substring(long_digest, F.lit(1), F.length(found)))
        .when(found.rlike(f"^(?:{IBAN})$"), F.coalesce(permute_iban(found, key), mask_numbers(found, key)))
        .when(found.rlike(f"^(?:{ADDRESS})$"), F.when(valid_address, permute_address(found, key)).otherwise(found))
        .when(found.rlike(f"^(?:{ISO_DATE})$"), F.coalesce(permute_iso_date(found, key), found))
        .when(found.rlike(f"^(?:{LOCAL_DATE})$"), F.coalesce(permute_local_date(found, key), found))
        .when(found.rlike(f"^(?:{NUMBERS})$"), mask_numbers(found, key))
        .when(found.rlike(f"^(?:{SOCIAL})$"), permute_social(found, key))
        .otherwise(permute_phone(found, key))
    )


def mask_personal(text: Column, key: Column) -> Column:
    """The text with every match of ``PERSONAL`` replaced by its pseudonym."""
    masked = replace_matches(text, PERSONAL, lambda x: pseudonym(x, key))
    return F.when(text.rlike("[0-9@]|AKIA|gh[pousr]_|sk-"), masked).otherwise(text)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced; all columns and rows stay.

    ``key`` must be secret and the same for all texts whose links should
    survive. Replaced are e-mail addresses, network addresses, dates, card,
    account (IBAN), social security and phone numbers, and access keys. What has the form of a
    card number, date or address but isn't valid stays as it is, and so do checksums
    and commit numbers. NULL stays NULL and empty texts stay empty; equal texts stay equal.

    The key reaches the tasks as a table of one row, so no plan or log shows it.
    """
    name = "pseudonym_key"
    while name in docs.columns:
        name += "_"
    keys = docs.sparkSession.createDataFrame([(key,)], f"{name} string")
    return docs.join(F.broadcast(keys)).withColumn("text", mask_personal(F.col("text"), F.col(name))).drop(name)
