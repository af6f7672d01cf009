"""Replace personal numbers and dates by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format, so equal values get equal pseudonyms in
all documents, different values different ones, and whoever holds the key can undo it.  Names of e-mail addresses are
hashed instead, which can't be undone.  Of numbers, only the digits
count: a card, phone number or date keeps its link when it is written in another of the known formats.

Known are e-mail and IPv4 addresses, US social security numbers, card numbers of 13 to 19 digits, also in groups,
phone numbers in groups or with a leading plus, and dates as 1999-12-31, 31/12/1999 or 31.12.1999.  Dates with the
month first are read so only where the day can't be first.  Numbers of up to 12 digits in one run, and dates with
names of months or short years, stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURNS = 8
FIRST_DAY, DAYS = "1900-01-01", (250, 292)  # dates are permuted among the 73,000 days from the first on

EMAIL = r"(?<![\w.%+-])[A-Za-z0-9_%+-][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}+\.){1,16}[A-Za-z]{2,}"  # bounded, or else a long run of dots overflows the stack
ISO_DATE = r"(?<![\d-])(?:19|20)\d\d-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])(?![\d-])"
OTHER_DATE = r"(?<![\d./])(?:0?[1-9]|[12]\d|3[01])(?:/(?:0?[1-9]|[12]\d|3[01])/|\.(?:0?[1-9]|1[0-2])\.)(?:19|20)\d\d(?![\d/]|\.\d)"
DATE = f"(?:{ISO_DATE}|{OTHER_DATE})"
ADDRESS = r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)"
PHONE = (
    r"(?:(?<![\d+])\+?\d{0,3}[ -]?\(\d{3}\) ?\d{3}-\d{4}(?!\d)"
    r"|(?<![\w+])\+[1-9](?:[ .-]?\(?\d\)?){7,14}(?!\d)"
    r"|(?<![\d+.-])(?:\d{1,3}[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?![\d-])"
    r"|(?<![\d+.-])0\d{2,4}[ -]\d{3,4}[ -]\d{3,4}(?![\d-]))"
)
CARD = r"(?<![\d.-])(?:[3-6]\d{3}|2[2-7]\d\d)(?:(?: \d{4}){3}(?: \d{1,3})?|(?:-\d{4}){3}(?:-\d{1,3})?|[ -]\d{6}[ -]\d{5})(?!\d)"
NUMBER = r"(?<![\d.])\d{13,19}(?!\d)"
SOCIAL = r"(?<![\d-])(?!000|666|9\d\d)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
NUMERIC = "|".join([DATE, ADDRESS, CARD, PHONE, SOCIAL, NUMBER])
PERSONAL = f"{EMAIL}|(?=[0-9+(])(?:{NUMERIC})"  # one look at a character spares most texts the numeric patterns


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str, kind: str) -> Column:
    """A keyed permutation of pairs (left below ``left_size``, right below ``right_size``)."""

    def turn(state: Column, i: Column) -> Column:
        seed = F.concat_ws("|", F.lit(key), F.lit(kind), state["m"], state["n"], i, state["b"])
        shift = F.conv(F.substring(F.sha2(seed, 256), 1, 15), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(shift, state["m"]), state["m"]).alias("b"), state["n"].alias("m"), state["m"].alias("n"))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"), left_size.cast("long").alias("m"), right_size.cast("long").alias("n"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(TURNS)), start, turn)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1), power(half), power(size - half), key, kind)
    return F.concat(F.lpad(pair["a"].cast("string"), half, "0"), F.lpad(pair["b"].cast("string"), size - half, "0"))


def luhn_digit(digits: Column) -> Column:
    """The check digit of a card number without its last digit."""
    place = F.sequence(F.lit(1), F.length(digits))
    worth = lambda i: F.substr(digits, F.length(digits) + 1 - i, F.lit(1)).cast("int") * (1 + i % 2)
    total = F.aggregate(place, F.lit(0), lambda s, i: s + F.floor(worth(i) / 10).cast("int") + worth(i) % 10)
    return F.pmod(-total, F.lit(10)).cast("string")


def refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in order."""
    character = lambda i: F.substr(form, i, F.lit(1))
    nth = lambda i: F.length(_digits(F.substr(form, F.lit(1), i)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), lambda i: F.when(character(i).rlike(r"\d"), F.substr(digits, nth(i), F.lit(1))).otherwise(character(i))), "")


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value that ``PERSONAL`` matches.

    Card numbers stay valid.  What isn't valid stays as it is: a long number whose check digit is wrong, such as a time in
    milliseconds, an impossible date, such as 30 February, or a date beyond the permuted days.
    """
    piece = lambda i: F.lpad(F.get(F.split(value, "[./]"), F.lit(i)), 2, "0")
    year = F.right(value, F.lit(4))
    day_first = F.try_to_date(F.concat_ws("-", year, piece(1), piece(0)), "yyyy-MM-dd")
    month_first = F.try_to_date(F.concat_ws("-", year, piece(0), piece(1)), "yyyy-MM-dd")
    read = F.when(value.rlike(r"^\d{4}"), F.try_to_date(value, "yyyy-MM-dd")).otherwise(F.coalesce(day_first, month_first))
    day = F.datediff(read, F.lit(FIRST_DAY).cast("date"))
    moved = feistel(F.floor(day / DAYS[1]), day % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), key, "date")
    other_day = F.date_add(F.lit(FIRST_DAY).cast("date"), (moved["a"] * DAYS[1] + moved["b"]).cast("int"))
    date = (
        F.when(value.rlike(r"^\d{4}"), F.date_format(other_day, "yyyy-MM-dd")).when(value.contains("."), F.date_format(other_day, "dd.MM.yyyy"))
        .when(day_first.isNotNull(), F.date_format(other_day, "dd/MM/yyyy")).otherwise(F.date_format(other_day, "MM/dd/yyyy"))
    )
    part = lambda i: F.split(value, r"\.")[i].cast("long")
    moved = feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), F.lit(65536), F.lit(65536), key, "address")
    address = F.concat_ws(".", F.floor(moved["a"] / 256), moved["a"] % 256, F.floor(moved["b"] / 256), moved["b"] % 256)
    digits = _digits(value)
    body = F.substr(digits, F.lit(1), F.length(digits) - 1)
    moved_body = permute_digits(body, key, "card")
    valid = luhn_digit(body) == F.right(digits, F.lit(1))
    card = F.concat(moved_body, luhn_digit(moved_body))
    local = F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256)
    last = F.right(digits, F.lit(10))
    phone = F.concat(F.substr(digits, F.lit(1), F.greatest(F.length(digits) - 10, F.lit(0))), permute_digits(last, key, "phone"))
    return (
        F.when(value.contains("@"), F.concat(F.lit("u"), F.substring(local, 1, 12), F.lit("@"), F.substring_index(value, "@", -1)))
        .when(value.rlike(f"^{DATE}$"), F.when((day >= 0) & (day < DAYS[0] * DAYS[1]), date).otherwise(value))
        .when(value.rlike(f"^{ADDRESS}$"), address)
        .when(value.rlike(rf"^(?:\d+|{CARD})$"), F.when(valid, refill(value, card)).otherwise(value))
        .when(value.rlike(f"^{SOCIAL}$"), refill(value, permute_digits(_digits(value), key, "social")))
        .otherwise(refill(value, phone))
    )


def pseudonymise(documents: DataFrame, key: str) -> DataFrame:
    """One row per document: doc_id, text with pseudonyms, and n_values, how many were replaced.

    A null text stays null.  Everything between the values stays as it is, and so do values that aren't valid.
    """
    found = F.regexp_extract_all("text", F.lit(PERSONAL), F.lit(0))
    hidden = F.transform("found", lambda x: pseudonym(x, key))
    text = F.array_join(F.zip_with(F.split("text", PERSONAL, -1), F.array_append("hidden", F.lit("")), lambda a, b: F.concat(a, b)), "")
    replaced = F.size(F.filter(F.arrays_zip("found", "hidden"), lambda x: x["found"] != x["hidden"]))
    return documents.select("doc_id", "text", found.alias("found")).withColumn("hidden", F.when(F.size("found") > 0, hidden)).select(
        "doc_id", F.when(F.size("found") > 0, text).otherwise(F.col("text")).alias("text"), F.greatest(F.coalesce(replaced, F.lit(0)), F.lit(0)).alias("n_values"),
    )
