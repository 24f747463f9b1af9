"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A Feistel network with a secret key permutes all values of a format: card
numbers stay valid card numbers, dates stay dates. Equal values get equal
pseudonyms in every document, so records remain linked, and different values
never fall together. Only values that pass a check are replaced: a card number
by its check digit, a date by the calendar, an address by its range, a phone
number by its layout and country code. Other numbers stay as they are, also those
that could be anything: ten digits in a row without a plus sign, and dates with
two-digit years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.text import whole_rows

ROUNDS = 8



def _grouped(*sizes: int) -> str:
    """Groups of digits of these sizes, all separated by a space or all by a hyphen."""
    return "|".join(separator.join(f"[0-9]{{{size}}}" for size in sizes) for separator in " -")


# Wherever a number starts, the card that may start there. Of the longest layout, the first sixteen digits may be a card
# that a security code follows, so it counts only where they are none.
CARD, LONG_CARD = (rf"(?<![0-9])(?=({layouts})(?![0-9]))" for layouts in (
    "|".join(["[0-9]{13,19}", _grouped(4, 4, 4, 4), _grouped(4, 6, 5), _grouped(4, 6, 4), _grouped(4, 3, 3, 3),
              _grouped(6, 13)]), _grouped(4, 4, 4, 4, 3)))

COUNTRY = "(?>[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"
NINE_DIGITS = "(?:27|3[134]|4[18]|61)"  # countries whose numbers all have nine digits
TRUNK = r"(?:[ .-]?\(0\))?"
NEXT = r"(?:[ .-]?\(?|\)[ .-]?)[0-9]"
# With a country code, any grouping. The usual number of digits comes first, so that a number that follows stays apart.
ABROAD = (rf"\+(?:{NINE_DIGITS}{TRUNK}(?:{NEXT}){{9}}|{COUNTRY}{TRUNK}(?:"
          + "|".join(f"(?:{NEXT}){{{n}}}(?![0-9])" for n in (10, 9, 11, 8, 12, 7)) + "))(?![0-9])")
# Without one, 663-555-6869 and (663) 555-6869, also after a 1, and the layouts that start with a zero.
AT_HOME = (r"(?<![0-9])(?:(?:1[ .-]?)?(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
           r"|(?:\(0[0-9]{2}\)|0[0-9]{2})[ .-][0-9]{4}[ .-][0-9]{4}|(?:\(0[0-9]{3}\)|0[0-9]{3})[ .-][0-9]{3}[ .-][0-9]{4}"
           r"|(?:\(0[0-9]{4}\)|0[0-9]{4})[ .-][0-9]{3}[ .-]?[0-9]{3}|0[1-9](?:[ .][0-9]{2}){4})(?![0-9])")
PHONE = f"(?:{ABROAD}|{AT_HOME})"
# What stands before the national number: a country code, or a 1 or 0 that is dialled first.
DIALLED = (rf"^(?:\+{COUNTRY}{TRUNK}|\(?[01](?=(?:[^0-9]*[0-9]){{10}}$)|0(?=[0-9](?:[ .][0-9]{{2}}){{4}}$))")
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
DATE = "(?:" + "|".join(
    rf"(?<![0-9]|[0-9]{mark})(?:[0-9]{{4}}{mark}[0-9]{{1,2}}{mark}[0-9]{{1,2}}|[0-9]{{1,2}}{mark}[0-9]{{1,2}}{mark}[0-9]{{4}})"
    rf"(?![0-9]|{mark}[0-9])" for mark in ("-", "/", r"\.")) + ")"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ANY = "|".join((DATE, PHONE, ADDRESS, EMAIL))

# The days from 1900-01-01 to 2099-12-31, as a product.
FIRST_DAY, DAY_SIDES = "1900-01-01", (17, 4297)
YEAR_FIRST, MONTH_FIRST, DAY_FIRST = "yyyy-MM-dd", "MM-dd-yyyy", "dd-MM-yyyy"
# Two in five days are among the first twelve of a month, so this many draws meet one of either kind.
DRAWS = 100


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", carry: list[str] | None = None) -> DataFrame:
    """One row per input row: ``doc`` (a struct of the ``carry`` columns, by
    default all), ``text`` with pseudonyms, and ``n_replaced``. A null text stays null.

    The plan refers to ``key`` but doesn't hold it as a literal, so neither ``explain``
    nor an event log shows it."""
    secret = docs.sparkSession.sql("SELECT secret FROM VALUES (:key) AS keys (secret)", {"key": key}).scalar()
    found = docs.select(whole_rows(carry or docs.columns), F.col(text_col).alias("text"), secret.alias("secret"))
    found = found.withColumn("cards", F.when(F.col("text").rlike("[0-9]{4}"), _cards("text")))
    # Only valid cards are looked for, so no number beside one can join it or hide it.
    found = found.withColumn("wanted", F.when(F.size("cards") > 0, F.concat(
        F.lit("(?<![0-9])(?:"), F.array_join("cards", "|"), F.lit(f")(?![0-9])|{ANY}"))).otherwise(F.lit(ANY)))
    found = found.withColumn("values", F.when(F.col("text").rlike("[0-9@]"),
                                              F.regexp_extract_all("text", F.col("wanted"), F.lit(0))))
    found = found.withColumn("pseudonyms", F.when(F.size("values") > 0, F.transform(
        "values", lambda value: pseudonym(value, F.col("secret")))))
    # The stretches between the values, each followed by its value's pseudonym.
    merged = F.array_join(F.zip_with(F.split("text", F.col("wanted"), -1), "pseudonyms",
                                     lambda gap, value: F.concat(gap, F.coalesce(value, F.lit("")))), "")
    changed = F.size(F.filter(F.arrays_zip("values", "pseudonyms"), lambda v: v["values"] != v["pseudonyms"]))
    return found.select("doc", F.when(F.col("pseudonyms").isNull(), F.col("text")).otherwise(merged).alias("text"),
                        F.when(F.col("pseudonyms").isNull(), 0).otherwise(changed).cast("long").alias("n_replaced"))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one value, or the value itself if it fails its check."""
    digits = _bare(value)
    return (F.when(value.contains("@"), _email(value, key))
            .when(value.rlike(f"^{DATE}$"), _date(value, key))
            .when(value.rlike(f"^{ADDRESS}$"), _address(value, key))
            .when(value.rlike(f"^{PHONE}$"), _phone(value, key))
            .when(_luhn(digits), _card(value, digits, key))
            .otherwise(value))


def _bare(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _cards(name: str) -> Column:
    """The different card numbers of a text, as they are written there."""
    found = F.concat(*[F.regexp_extract_all(name, F.lit(layout), F.lit(1)) for layout in (CARD, LONG_CARD)])
    return F.filter(F.array_distinct(found), lambda value: _luhn(_bare(value)))


def _feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: Column) -> Column:
    """Permute the pairs (left, right) with sides below the given sizes.

    Each round adds a keyed hash of one side to the other and swaps them.
    """
    def turn(state: Column, number: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, number, state["size"], state["other"], state["value"]), 256)
        hashed = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(((state["with"] + hashed) % state["other"]).alias("value"), state["value"].alias("with"),
                        state["other"].alias("size"), state["size"].alias("other"))

    start = F.struct(right.cast("long").alias("value"), left.cast("long").alias("with"),
                     right_size.cast("long").alias("size"), left_size.cast("long").alias("other"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn)


def _digits(digits: Column, key: Column) -> Column:
    """Permute all digit strings of one length."""
    half, n = F.floor(F.length(digits) / 2).cast("int"), F.length(digits)
    mixed = _feistel(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1),
                     F.pow(F.lit(10), half), F.pow(F.lit(10), n - half), key)
    return F.concat(F.lpad(mixed["with"].cast("string"), half, F.lit("0")),
                    F.lpad(mixed["value"].cast("string"), n - half, F.lit("0")))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order, and its other characters in place."""
    place = lambda i: F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), "[^0-9]", ""))
    return F.array_join(F.transform(F.sequence(F.lit(0), F.length(value) - 1), lambda i: F.when(
        F.substr(value, i + 1, F.lit(1)).rlike("[0-9]"), F.substr(digits, place(i), F.lit(1))).otherwise(
        F.substr(value, i + 1, F.lit(1)))), "")


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, digits: Column, key: Column) -> Column:
    body = _digits(F.substr(digits, F.lit(1), F.length(digits) - 1), key)
    numbers = F.transform(F.sequence(F.lit(0), F.lit(9)), lambda check: F.concat(body, check.cast("string")))
    return _refill(value, F.get(F.filter(numbers, _luhn), F.lit(0)))


def _phone(value: Column, key: Column) -> Column:
    """Permute the national number, which is the same with and without a country code."""
    dialled = F.regexp_extract(value, DIALLED, 0)
    national = F.substr(value, F.length(dialled) + 1)
    return F.concat(dialled, _refill(national, _digits(_bare(national), key)))


def _date(value: Column, key: Column) -> Column:
    """The pseudonym of a date, in its own order. Where day and month could be
    either, the day comes first between dots, and the month otherwise."""
    mark, plain = F.regexp_extract(value, "[./-]", 0), F.translate(value, "./", "--")

    def moved(order: str) -> Column:
        date = F.try_to_date(plain, order.replace("MM", "M").replace("dd", "d"))
        day = F.datediff(date, F.lit(FIRST_DAY).cast("date"))
        return F.when(day.between(0, DAY_SIDES[0] * DAY_SIDES[1] - 1), F.date_format(_date_at(_day(day, key)), order))

    found = F.coalesce(moved(YEAR_FIRST), F.when(mark == ".", moved(DAY_FIRST)), moved(MONTH_FIRST), moved(DAY_FIRST))
    padding = F.when(value.rlike("(?<![0-9])[0-9](?![0-9])"), "(?<![0-9])0").otherwise("^$")
    return F.coalesce(F.replace(F.regexp_replace(found, padding, F.lit("")), F.lit("-"), mark), value)


def _date_at(day: Column) -> Column:
    return F.date_add(F.lit(FIRST_DAY).cast("date"), day.cast("int"))


def _day(day: Column, key: Column) -> Column:
    """Permute the days, those up to the twelfth of a month among themselves.

    Only they can be read in two orders, so different dates in different orders
    never get the same pseudonym.
    """
    left, right = (F.lit(size) for size in DAY_SIDES)
    early = lambda day: F.dayofmonth(_date_at(day)) <= 12

    def draw(day: Column) -> Column:
        mixed = _feistel(F.floor(day / right), day % right, left, right, key)
        return mixed["with"] * right + mixed["value"]

    # A permutation repeated until it meets the same kind again is a permutation of that kind.
    walk = lambda day: F.aggregate(F.sequence(F.lit(1), F.lit(DRAWS)), draw(day), lambda found, _: F.when(
        early(found) == early(day), found).otherwise(draw(found)))
    return F.get(F.transform(F.array(day), walk), F.lit(0))


def _address(value: Column, key: Column) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda part: part.cast("int"))
    part, size = lambda i: F.get(parts, F.lit(i)), F.lit(1 << 16)
    mixed = _feistel(part(0) * 256 + part(1), part(2) * 256 + part(3), size, size, key)
    sides = [F.floor(mixed["with"] / 256), mixed["with"] % 256, F.floor(mixed["value"] / 256), mixed["value"] % 256]
    return F.when(F.exists(parts, lambda p: p > 255), value).otherwise(
        F.concat_ws(".", *[side.cast("string") for side in sides]))


def _email(value: Column, key: Column) -> Column:
    """Permute the part before the @: each half shifts the other's letters and digits."""
    local = F.substring_index(value, "@", 1)
    half = F.ceil(F.length(local) / 2).cast("int")

    def turn(state: Column, number: Column) -> Column:
        pad = F.sha2(F.concat_ws("|", key, number, state["value"]), 256)
        return F.struct(_shift(state["with"], pad).alias("value"), state["value"].alias("with"))

    mixed = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), F.struct(
        F.substr(local, half + 1).alias("value"), F.substr(local, F.lit(1), half).alias("with")), turn)
    return F.concat(mixed["with"], mixed["value"], F.lit("@"), F.substring_index(value, "@", -1))


def _shift(part: Column, pad: Column) -> Column:
    """Move every letter or digit on within its kind, by what the pad holds at its place."""
    def moved(i: Column) -> Column:
        char = F.substr(part, i + 1, F.lit(1))
        by = F.conv(F.substr(pad, i * 2 % 62 + 1, F.lit(2)), 16, 10).cast("int")
        within = lambda first, size: F.char(F.lit(ord(first)) + (F.ascii(char) - ord(first) + by) % size)
        return (F.when(char.rlike("[0-9]"), within("0", 10)).when(char.rlike("[a-z]"), within("a", 26))
                .when(char.rlike("[A-Z]"), within("A", 26)).otherwise(char))

    return F.when(F.length(part) == 0, part).otherwise(
        F.array_join(F.transform(F.sequence(F.lit(0), F.greatest(F.length(part) - 1, F.lit(0))), moved), ""))
