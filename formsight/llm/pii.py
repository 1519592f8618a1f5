"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass their validity check are permuted by a keyed Feistel
network within their own format: a card number becomes another number with a
right check digit, a date another date of the same century, an address another
address. The same value under the same key gives the same pseudonym in every
document, so links between documents survive, and the holder of the key can
invert it. Mail addresses, long network addresses and access tokens become keyed hashes of the same
shape. Everything is a Spark SQL expression over one row; nothing is shuffled.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from formsight.llm.common import whole_text

_WORD = r"\p{L}\p{N}._%+-"
EMAIL = rf"(?<![{_WORD}])[{_WORD}]++@[\p{{L}}\p{{N}}-]+(?:\.[\p{{L}}\p{{N}}-]+)+"
TOKEN = r"(?<![0-9A-Za-z])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![0-9A-Za-z])"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)"
#: Long addresses of networks in public, private or local use; "::" stands for zeros left out.
LONG_ADDRESS = (r"(?i:(?<![0-9a-z:.])(?:[23][0-9a-f]{3}|fe[89ab][0-9a-f]|f[cd][0-9a-f]{2})"
                r"(?:(?::[0-9a-f]{1,4}){7}|(?::[0-9a-f]{1,4}){0,5}:(?::[0-9a-f]{1,4}){1,6})(?![0-9a-z:]))")
DATE = (r"(?<![\d./-])(?:\d{4}(?:-\d{1,2}-|/\d{1,2}/)\d{1,2}|\d{1,2}[./]\d{1,2}[./]\d{4}|\d{1,2}-\d{1,2}-\d{4}"
        r"|\d{1,2}/\d{1,2}/\d{2})(?!\d|[./-]\d)")
#: Countries with international bank account numbers, by the length of their numbers.
_ACCOUNTS = {15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
             22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
             25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
             29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
IBAN = (r"(?<![0-9A-Za-z])(?=[A-Z]{2}\d{2})(?:"
        + "|".join(rf"(?:{names})\d{{2}}(?: ?[0-9A-Z]){{{n - 4}}}" for n, names in _ACCOUNTS.items()) + ")(?![0-9A-Za-z])")
SOCIAL = r"(?<![\d.+/-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?!\d|[./-]\d)"
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PHONE = (r"(?:(?<![\d+])\+\d{1,3}[ .-]?)?\(\d{3}\)[ .-]?\d{3}[ .-]\d{4}(?!\d)"
         r"|(?<![\d.+-])(?:\+\d{1,3}[ .-])?\d{3}[.-]\d{3}[.-]\d{4}(?![\d]|[.-]\d)"
         r"|(?<![\d+])\+\d{1,3}(?:[ .-]?\d{2,4}){2,4}(?!\d)"
         r"|(?<![\d.+-])(?<!\d )(?:00[1-9]\d{0,2}(?:[ .-]\d{2,4}){2,4}|0\d{2,4}(?:[ -]\d{3,4}){2}"
         r"|[2-9]\d{2} [2-9]\d{2} \d{4})(?! ?\d|[.-]\d)"
         r"|(?<![\p{L}\d_.,+/=#-])[2-9]\d{2}[2-9]\d{6}(?![\p{L}\d_/=]|[.,-]\d)")
ANY = "|".join((EMAIL, IBAN, SOCIAL, TOKEN, ADDRESS, LONG_ADDRESS, DATE, CARD, PHONE))

_ROUNDS = 10


def _number(key: str, kind: str, *parts: Column, hex_digits: int = 15) -> Column:
    """A keyed pseudo-random whole number below 16 ** hex_digits."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), *[p.cast("string") for p in parts]), 256)
    return F.conv(F.substring(digest, 1, hex_digits), 16, 10).cast("long")


def permute(left: Column, right: Column, n_left: Column, n_right: Column, key: str, kind: str) -> Column:
    """Keyed permutation of the pairs in [0, n_left) x [0, n_right): struct of ``x`` and ``y``.

    A Feistel network whose halves are added modulo their own size, so any two
    sizes work. Every round changes one half and swaps the roles.
    """
    state = lambda x, y, m, n: F.struct(x.cast("long").alias("x"), y.cast("long").alias("y"),
                                        m.cast("long").alias("m"), n.cast("long").alias("n"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_ROUNDS)), state(left, right, n_left, n_right),
        lambda s, r: state(s["y"], (s["x"] + _number(key, kind, s["m"], s["n"], r, s["y"]) % s["m"]) % s["m"],
                           s["n"], s["m"]))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another digit string of the same length (2 to 36 digits)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    size = lambda n: F.round(F.pow(F.lit(10.0), n)).cast("long")
    out = permute(F.substr(digits, F.lit(1), half).cast("long"), F.substr(digits, half + 1, rest).cast("long"),
                  size(half), size(rest), key, kind)
    return F.concat(F.lpad(out["x"].cast("string"), half, F.lit("0")),
                    F.lpad(out["y"].cast("string"), rest, F.lit("0")))


def _fill(shape: Column, digits: Column) -> Column:
    """``shape`` with its digits replaced one by one."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))
    return F.aggregate(
        F.split(shape, ""), start,
        lambda s, c: F.when(c.rlike(r"^\d$"), F.struct(
            F.concat(s["out"], F.substr(digits, s["at"], F.lit(1))).alias("out"), (s["at"] + 1).alias("at")))
        .otherwise(F.struct(F.concat(s["out"], c).alias("out"), s["at"].alias("at"))),
        lambda s: s["out"])


def _luhn_sum(digits: Column, double_last: bool) -> Column:
    """Sum of the digits, every second one doubled and reduced, counted from the end."""
    start = F.struct(F.lit(0).alias("sum"), F.lit(double_last).alias("twice"))
    def add(s: Column, c: Column) -> Column:
        d = c.cast("int")
        twice = F.when(d > 4, 2 * d - 9).otherwise(2 * d)
        return F.struct((s["sum"] + F.when(s["twice"], twice).otherwise(d)).alias("sum"), (~s["twice"]).alias("twice"))
    return F.aggregate(F.split(F.reverse(digits), ""), start, add, lambda s: s["sum"])


def _card(value: Column, key: str) -> Column:
    """Another number with a valid check digit; numbers without one stay as they are."""
    digits = _digits(value)
    payload = permute_digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key, "card")
    check = (10 - _luhn_sum(payload, True) % 10) % 10
    return F.when(_luhn_sum(digits, False) % 10 == 0,
                  _fill(value, F.concat(payload, check.cast("string")))).otherwise(value)


def _remainder(account: Column) -> Column:
    """Remainder by 97 of an account number, with letters read as 10 to 35."""
    def add(rest: Column, c: Column) -> Column:
        n = F.conv(c, 36, 10).cast("int")
        return (rest * F.when(n > 9, 100).otherwise(10) + n) % 97
    return F.aggregate(F.split(account, ""), F.lit(0), add)


def _account(value: Column, key: str) -> Column:
    """Another account of the same country with valid check digits.

    If the check digits are wrong it is no account number; a card number after
    the first four characters is still replaced.
    """
    plain = F.replace(value, F.lit(" "))
    country, digits = F.substring(plain, 1, 2), _digits(F.substr(plain, F.lit(5), F.length(plain)))
    payload = permute_digits(digits, key, "account")
    rest = F.substr(plain, F.lit(5), F.length(plain))
    check = F.lpad((98 - _remainder(F.concat(_fill(rest, payload), country, F.lit("00")))).cast("string"), 2, "0")
    valid = (_remainder(F.concat(rest, F.substring(plain, 1, 4))) == 1) & (F.length(digits) > 1)
    tail = F.ltrim(F.substr(value, F.lit(5), F.length(value)))
    head = F.substr(value, F.lit(1), F.length(value) - F.length(tail))
    return (F.when(valid, _fill(value, F.concat(check, payload)))
            .when(tail.rlike(rf"^(?:{CARD})$"), F.concat(head, _card(tail, key))).otherwise(value))


def _social(value: Column, key: str) -> Column:
    """Another social security number: no part is zero, and the first is neither 666 nor over 899."""
    area, group, serial = (F.get(F.split(value, "-"), F.lit(i)).cast("long") for i in range(3))
    out = permute(area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999),
                  key, "social")
    area = out["x"] + F.when(out["x"] >= 665, 2).otherwise(1)
    parts = ((area, 3), (F.floor(out["y"] / 9999) + 1, 2), (out["y"] % 9999 + 1, 4))
    return F.concat_ws("-", *(F.lpad(part.cast("string"), n, "0") for part, n in parts))


def _address(value: Column, key: str) -> Column:
    """Another four-byte network address; values with a part over 255 stay as they are."""
    octet = [F.get(F.split(value, r"\."), F.lit(i)).cast("long") for i in range(4)]
    size = F.lit(65536)
    out = permute(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], size, size, key, "address")
    parts = [F.floor(out["x"] / 256), out["x"] % 256, F.floor(out["y"] / 256), out["y"] % 256]
    return F.when(F.greatest(*octet) <= 255,
                  F.concat_ws(".", *[p.cast("string") for p in parts])).otherwise(value)


def _long_address(value: Column, key: str) -> Column:
    """A keyed hash written as an address in full; the same for every spelling. More than eight parts stay as they are."""
    parts = lambda i: F.filter(F.split(F.coalesce(F.get(F.split(F.lower(value), "::"), F.lit(i)), F.lit("")), ":"),
                               lambda part: part != "")
    gap = 8 - F.size(parts(0)) - F.size(parts(1))
    full = F.concat(parts(0), F.array_repeat(F.lit("0"), gap), parts(1))
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit("long address"), F.transform(full, lambda part: F.lpad(part, 4, "0"))), 256)
    written = F.regexp_replace(F.concat(F.lit("fd"), F.substring(digest, 1, 30)), "(.{4})(?=.)", "$1:")
    return F.when(gap >= 0, written).otherwise(value)


def _date(value: Column, key: str) -> Column:
    """Another day of the same century; impossible dates stay as they are.

    Day and month are read in the order day, month, or the other way round where
    only that is possible. A century has 36,524 = 92 x 397 days, or 36,525 =
    75 x 487 if its first year is a leap year. Where a day or month is written
    with one digit, the new ones have no leading zeros either. A year of two digits
    counts as one of the years 2000 to 2099, so that no two dates become the same.
    """
    a, b, c = (F.get(F.split(value, "[./-]"), F.lit(i)) for i in range(3))
    brief_year = value.rlike(r"^\d{1,2}\D\d{1,2}\D\d{2}$")
    c = F.when(brief_year, F.concat(F.lit("20"), c)).otherwise(c)
    year_first = value.rlike(r"^\d{4}")
    read = lambda y, m, d: F.try_to_timestamp(
        F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0")), F.lit("yyyy-MM-dd")).cast("date")
    day_first = read(c, b, a)
    day = F.when(year_first, read(a, b, c)).otherwise(F.coalesce(day_first, read(c, a, b)))
    century = F.floor(F.year(day) / 100).cast("int")
    start = F.make_date(century * 100, F.lit(1), F.lit(1))
    leap = century % 4 == 0
    n_left, n_right = F.when(leap, 75).otherwise(92), F.when(leap, 487).otherwise(397)
    offset = F.datediff(day, start)
    out = permute(F.floor(offset / n_right), offset % n_right, n_left, n_right, key, "date")
    new = F.date_add(start, (out["x"] * n_right + out["y"]).cast("int"))
    short = value.rlike(r"(?:^|\D)\d(?:\D|$)")
    part = lambda long, brief: F.when(short, F.date_format(new, brief)).otherwise(F.date_format(new, long))
    y = F.when(brief_year, F.date_format(new, "yy")).otherwise(F.date_format(new, "yyyy"))
    m, d = part("MM", "M"), part("dd", "d")
    first, second = (F.regexp_extract(value, p, 1) for p in (r"^\d+(\D)", r"(\D)\d+$"))
    written = F.when(year_first, F.concat(y, first, m, second, d)).when(
        day_first.isNotNull(), F.concat(d, first, m, second, y)).otherwise(F.concat(m, first, d, second, y))
    return F.when(day.isNotNull() & (F.year(day) >= 100), written).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """Another number with the same country code and punctuation.

    The digits after a country code or a leading zero get the same new ones however
    the number is written.
    """
    code = F.regexp_extract(value, r"^(?:\+|00)(?:\d{1,3}(?=[ .(-])|\d)|^0", 0)
    rest = F.substr(value, F.length(code) + 1, F.length(value))
    return F.concat(code, _fill(rest, permute_digits(_digits(rest), key, "phone")))


def _letters(value: Column, key: str, kind: str, length: int) -> Column:
    """Keyed hash written in lower-case letters."""
    digest = F.sha2(F.concat_ws(":", F.lit(key), F.lit(kind), value), 256)
    return F.translate(F.substring(digest, 1, length), "0123456789abcdef", "ghijklmnopabcdef")


def _email(value: Column, key: str) -> Column:
    """Keyed hashes of the name and of the host, with the top-level domain kept."""
    value = F.lower(value)
    host = F.regexp_extract(value, "@(.*)$", 1)
    return F.concat(_letters(value, key, "name", 12), F.lit("@"), _letters(host, key, "host", 8), F.lit("."),
                    F.regexp_extract(host, r"([^.]+)$", 1))


def _token(value: Column, key: str) -> Column:
    """A keyed hash with the length and letter case of the access token."""
    out = F.substr(F.concat(F.sha2(F.concat_ws(":", F.lit(key), F.lit("token"), F.lower(value)), 512)),
                   F.lit(1), F.length(value))
    return F.when(value.rlike("[A-F]"), F.upper(out)).otherwise(out)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value, which may equal it if it fails its check."""
    whole = lambda pattern: value.rlike(rf"^(?:{pattern})$")
    return (F.when(F.contains(value, F.lit("@")), _email(value, key))
            .when(whole(IBAN), _account(value, key))
            .when(whole(SOCIAL), _social(value, key))
            .when(whole(TOKEN), _token(value, key))
            .when(whole(ADDRESS), _address(value, key))
            .when(whole(LONG_ADDRESS), _long_address(value, key))
            .when(whole(DATE), _date(value, key))
            .when(whole(CARD), _card(value, key))
            .otherwise(_phone(value, key)))


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.formsight.pseudonym.key``, or else a new random one.

    Pseudonyms link equal values under one key alone, so runs whose results belong
    together need a key of their own in the setting. Whoever has it can invert them.
    """
    return spark.conf.get("spark.formsight.pseudonym.key", None) or secrets.token_hex(32)


def pseudonymize(docs: DataFrame, key: str, text: str = "text", count: str | None = None) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced; other columns stay as they are.

    ``count`` names an added column with the number of replaced values. Null
    texts stay null. Whoever has ``key`` can link and invert the pseudonyms, so
    keep it secret and use one key per corpus.
    """
    rows = docs.select(F.struct("*").alias("_row"), F.col(text).cast("string").alias("_text"))
    # Texts without a digit or an at sign hold nothing to replace.
    rows = rows.withColumn("_hits", F.when(
        whole_text("_text").rlike("[0-9@]"), F.regexp_extract_all("_text", F.lit(ANY), F.lit(0))))
    rows = rows.withColumn("_new", F.transform("_hits", lambda x: pseudonym(x, key)))
    replaced = F.array_join(F.transform(
        F.split("_text", ANY), lambda part, i: F.concat(part, F.coalesce(F.get("_new", i), F.lit("")))), "")
    rows = rows.withColumn("_text", F.when(F.size("_hits") > 0, replaced).otherwise(F.col("_text")))
    out = [F.col("_text").alias(c) if c == text else F.col(f"_row.`{c}`") for c in docs.columns]
    if count:
        changed = F.size(F.filter(F.arrays_zip("_hits", "_new"), lambda x: x["_hits"] != x["_new"]))
        out.append(F.greatest(F.coalesce(changed, F.lit(0)), F.lit(0)).cast("long").alias(count))
    return rows.select(*out)
