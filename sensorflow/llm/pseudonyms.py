"""Replacing personal numbers, dates and addresses by keyed pseudonyms of the same format.

A Feistel network changes one half of a value by amounts that depend on a key and the other half,
in turn.  Each step can be undone, so different values get different pseudonyms, and equal values
get equal ones in every document.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorflow.llm.expressions import let

ROUNDS = 6
#: Countries by the length of their IBANs.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|NI|PL|SV", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
IBAN = r"(?=[A-Z]{2}\d\d)(?:" + "|".join(rf"(?:{names})\d\d(?:[ -]?[A-Z0-9]){{{n - 4}}}" for n, names in IBAN_COUNTRIES.items()) + ")"
DATE = r"(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{1,2}(?:\.\d{1,2}\.|/\d{1,2}/|-\d{1,2}-)\d{4})"
LOCAL_PHONE = r"[2-9]\d{2}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}"
#: What stands before a secret, up to its quotation mark.
SECRET = r"(?i:token|secret|api_key|password)[\"']? ?[=:] ?"
#: Each kind of value: how it is found.  Cards, IBANs, addresses and dates are checked further.
PATTERNS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63})+",
    "phone": r"(?<![\w+])\+\d{1,3}[ .-]?(?:\(\d{2,4}\)|\d{2,4})(?:[ .-]?\d{2,4}){2,3}(?!\w)|(?<![\w(])\(\d{3}\) ?\d{3}-\d{4}(?!\w)"
             rf"|(?<![\w.+-])(?<!\d ){LOCAL_PHONE}(?![\w-]|[ .]\d)",
    "ip": r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?![\w]|\.\d)",
    "date": rf"(?<![\w./-]){DATE}(?![\w-&&[^T]]|T(?!\d\d:)|[./]\d)",
    "ssn": r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "iban": rf"(?<![A-Za-z0-9]){IBAN}(?![A-Za-z0-9])",
    "token": rf"(?<=[\"'])(?<={SECRET}[\"'])[A-Za-z0-9_-]{{16,128}}(?=[\"'])"
             rf"|(?<=[=: ])(?=[A-Za-z0-9_-]{{16}})(?=[A-Za-z_-]*\d)(?<={SECRET})[A-Za-z0-9_-]{{16,128}}(?![A-Za-z0-9_-])",
}
#: Most kinds begin with one of few characters, which is the quickest to rule out.
ANY = "|".join([f"(?=[0-9+(])(?:{'|'.join(f'(?:{p})' for k, p in PATTERNS.items() if k not in ('email', 'iban', 'token'))})", PATTERNS["iban"], PATTERNS["email"], PATTERNS["token"]])
#: Country calling codes have one or two digits in these cases and else three.
CALLING_CODE = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})|^"
DIGITS, LOWER, UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: The 400 years from this day have 189 * 773 days.
FIRST_DAY, DAYS = "1800-01-01", (189, 773)


def _amount(key: str, step: int, *seen: Column) -> Column:
    """A number from 0 to 2**32 - 1 that only the key's holder can tell from what was seen."""
    said = F.concat_ws("|", F.lit(key), F.lit(str(step)), *[c.cast("string") for c in seen])
    return F.conv(F.substring(F.sha2(said, 256), 1, 8), 16, 10).cast("long")


def permuted_text(text: Column, key: str) -> Column:
    """Each ASCII digit or letter replaced by one of its kind; other characters stay in place."""
    def shifted(half: Column, other: Column, step: int) -> Column:
        def one(c: Column, i: Column) -> Column:
            letters = F.when(c.between("0", "9"), DIGITS).when(c.between("a", "z"), LOWER).when(c.between("A", "Z"), UPPER)
            place = (F.position(c, letters) - 1 + _amount(key, step, i, other)) % F.length(letters)
            return F.coalesce(F.substring(letters, (place + 1).cast("int"), F.lit(1)), c)
        return F.array_join(F.transform(F.filter(F.split(half, ""), lambda c: c != ""), one), "")

    def step(x: Column, i: int) -> Column:
        a, b = x["a"], x["b"]
        return F.struct((a if i % 2 else shifted(a, b, i)).alias("a"), (shifted(b, a, i) if i % 2 else b).alias("b"))

    middle = (F.length(text) / 2).cast("int")
    halves = F.struct(F.substring(text, F.lit(1), middle).alias("a"), F.substring(text, middle + 1, F.length(text)).alias("b"))
    return let(reduce(lambda x, i: let(x, lambda y: step(y, i)), range(ROUNDS), halves), lambda x: F.concat(x["a"], x["b"]))


def permuted_number(number: Column, sizes: tuple[int, int], key: str) -> Column:
    """A number below the product of both sizes replaced by another one below it."""
    def step(x: Column, i: int) -> Column:
        a, b = x["a"], x["b"]
        return F.struct((a if i % 2 else (a + _amount(key, i, b)) % sizes[0]).alias("a"), ((b + _amount(key, i, a)) % sizes[1] if i % 2 else b).alias("b"))

    halves = F.struct(F.floor(number / sizes[1]).cast("long").alias("a"), (number % sizes[1]).cast("long").alias("b"))
    return let(reduce(lambda x, i: let(x, lambda y: step(y, i)), range(ROUNDS), halves), lambda x: x["a"] * sizes[1] + x["b"])


def refilled(value: Column, new: Column) -> Column:
    """``value`` with its ASCII digits and letters replaced in turn by those of ``new``; separators stay in place."""
    gaps = F.split(value, "[0-9A-Za-z]", -1)
    return F.concat(gaps[0], F.array_join(F.zip_with(F.filter(F.split(new, ""), lambda c: c != ""), F.slice(gaps, F.lit(2), F.size(gaps)), lambda c, gap: F.concat(c, gap)), ""))


def iban_rest(number: Column) -> Column:
    """The remainder by 97 of an IBAN without separators, which is 1 for a valid one."""
    chars = F.filter(F.split(F.concat(F.substring(number, F.lit(5), F.length(number)), F.substring(number, 1, 4)), ""), lambda c: c != "")
    return F.aggregate(chars, F.lit(0), lambda a, c: F.when(c.between("0", "9"), a * 10 + F.ascii(c) - 48).otherwise(a * 100 + F.ascii(c) - 55) % 97)


def moved_date(value: Column, key: str) -> Column:
    """A date replaced by another one written alike; null if the calendar has no such day.

    Between slashes the month comes first where it can; the day comes first in other dates that end with the year.
    """
    parts, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    year_first, day_first = F.length(parts[0]) == 4, (mark != "/") | (parts[0].cast("int") > 12)
    order = F.when(year_first, F.array(parts[0], parts[1], parts[2])).when(day_first, F.array(parts[2], parts[1], parts[0])).otherwise(F.array(parts[2], parts[0], parts[1]))
    iso = F.array_join(F.transform(order, lambda p: F.lpad(p, F.greatest(F.length(p), F.lit(2)), F.lit("0"))), "-")
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), first)

    def written(new: Column) -> Column:
        y, m, d = (F.date_format(new, p) for p in ("yyyy", "MM", "dd"))
        m, d = (F.when(F.length(value) < 10, x.cast("int").cast("string")).otherwise(x) for x in (m, d))
        return F.when(year_first, F.concat(y, mark, m, mark, d)).when(day_first, F.concat(d, mark, m, mark, y)).otherwise(F.concat(m, mark, d, mark, y))

    return let(day, lambda n: F.when(n.between(0, DAYS[0] * DAYS[1] - 1), let(F.date_add(first, permuted_number(n, DAYS, key).cast("int")), written)))


def luhn_rest(number: Column) -> Column:
    """The Luhn sum of the digits in a text modulo 10, which is 0 for a valid card number."""
    digits = F.reverse(F.filter(F.split(F.regexp_replace(number, r"[^0-9]", ""), ""), lambda c: c != ""))
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), d.cast("int") + 1)))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x) % 10


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; null if its check digit, date or address isn't valid."""
    plain = F.regexp_replace(value, "[^0-9A-Za-z]", "")
    body = F.concat(F.substring(plain, 1, 1), permuted_text(F.substring(plain, F.lit(2), F.length(plain) - 2), key))
    card = refilled(value, let(body, lambda x: F.concat(x, ((10 - luhn_rest(F.concat(x, F.lit("0")))) % 10).cast("string"))))

    country = F.substring(plain, 1, 2)
    iban = refilled(value, let(permuted_text(F.substring(plain, F.lit(5), F.length(plain)), key), lambda x: F.concat(
        country, F.lpad((98 - iban_rest(F.concat(country, F.lit("00"), x))).cast("string"), 2, "0"), x)))

    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("long"))
    address = let(permuted_number(F.aggregate(parts, F.lit(0).cast("long"), lambda a, x: a * 256 + x), (65536, 65536), key), lambda n: F.concat_ws(
        ".", *[F.shiftright(n, s).bitwiseAND(F.lit(255)).cast("string") for s in (24, 16, 8, 0)]))

    code = F.regexp_extract(value, CALLING_CODE, 0)
    local = F.substring(value, F.length(code) + 1, F.length(value))
    phone = F.concat(code, refilled(local, permuted_text(F.regexp_replace(local, "[^0-9]", ""), key)))
    name = F.substring_index(value, "@", 1)
    return (F.when(F.contains(value, F.lit("@")), F.concat(permuted_text(name, key), F.substring(value, F.length(name) + 1, F.length(value))))
            .when(value.rlike(f"^{DATE}$"), moved_date(value, key))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.when(value.rlike(rf"^{OCTET}(\.{OCTET}){{3}}$"), address))
            .when(value.rlike(f"^[+(]|^{LOCAL_PHONE}$"), phone)
            .when(value.rlike(r"^\d[\d -]{12,}$"), F.when(luhn_rest(value) == 0, card))
            .when(value.rlike(f"^{IBAN}$"), F.when(iban_rest(plain) == 1, iban))
            .otherwise(permuted_text(value, key)))


def pseudonymised(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with pseudonyms in ``text_col`` and their number in ``count_col``.

    E-mail names, phone numbers behind their country code, IPv4 addresses, dates with a year of four
    digits, social security numbers, card numbers, IBANs and named access tokens are replaced;
    everything around them stays as it is.  A number gets the same pseudonym however it is
    separated.  A card number keeps its first digit and a valid check digit, an IBAN its country and
    valid check digits, an address stays an address and a date a date of the same 400 years.  Card
    numbers and IBANs of wrong check digits, impossible dates and addresses are no personal data and
    stay.  So do ten digits without any separator, which may be any number.  Null and empty texts stay.  All
    other columns stay, except for an own one named ``count_col``.
    """
    text = F.col(text_col)
    values = F.transform(F.regexp_extract_all(text, F.lit(ANY), F.lit(0)), lambda v: F.struct(v.alias("old"), pseudonym(v, key).alias("new")))
    gaps = F.split(text, ANY, -1)
    done = let(F.struct(values.alias("values"), gaps.alias("gaps")), lambda x: F.struct(
        F.concat(x["gaps"][0], F.array_join(F.zip_with(x["values"], F.slice(x["gaps"], F.lit(2), F.size(x["gaps"])),
                                                       lambda v, gap: F.concat(F.coalesce(v["new"], v["old"]), gap)), "")).alias("text"),
        F.size(F.filter(x["values"], lambda v: v["new"].isNotNull())).alias("n")))
    rows = docs.drop(count_col).withColumn("_done", F.when(text.rlike(ANY), done))
    return rows.withColumn(text_col, F.coalesce("_done.text", text_col)).withColumn(count_col, F.coalesce("_done.n", F.lit(0))).drop("_done")
