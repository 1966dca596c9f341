"""Format-preserving pseudonyms for personal data in texts.

What identifies a person or an account is replaced by another value of the same
format: a card number by a valid card number, a date by a date, an address by an
address of the same shape.  Each replacement is a keyed permutation, a Feistel
network over the value's own digits and letters, so equal values get equal
pseudonyms in every document and stay linked, and without the key nothing leads
back.  Values are validated first: digits that fail a card's check sum or name no
day of the calendar are no card and no date, and stay.

All of it is built-in functions over one row at a time: nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# A name has 64 characters at most.  Possessive, so that long domains need no way back.
EMAIL = r"[\p{L}\p{N}][\p{L}\p{M}\p{N}._%+\-]{0,63}@[\w\-]++(?:\.[\w\-]++)++"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)"
DATE = r"(?:19|20)\d\d-\d\d-\d\d|\d\d\.\d\d\.(?:19|20)\d\d|\d\d/\d\d/(?:19|20)\d\d"
PHONE = r"\+\d{1,3}[ .\-]?\(?\d{1,4}\)?(?:[ .\-]?\d{2,4}){2,4}|\(\d{3}\) ?\d{3}[ .\-]\d{4}|\d{3}[.\-]\d{3}[.\-]\d{4}"
NATIONAL_ID = r"\d{3}-\d{2}-\d{4}"
# A whole run of digit groups, in which cards are looked for; it ends where another kind begins.
CARD = rf"(?=\d(?:[ \-]?\d){{12}})\d++(?:[ \-](?!(?:{DATE}|{NATIONAL_ID}|{PHONE})(?!\w))\d++(?![\w@]|\.\d))*+"
# Access keys and long random strings of letters and digits.
SECRET = r"AKIA[A-Z0-9]{16}|(?=[A-Za-z]*\d)(?=\d*[A-Za-z])[0-9A-Za-z]{16,}"
KINDS = {"email": EMAIL, "address": ADDRESS, "date": DATE, "national": NATIONAL_ID, "phone": PHONE, "card": CARD, "secret": SECRET}
PRIVATE = r"(?<![\w.@])(?:" + "|".join(KINDS.values()) + r")(?![\w@]|\.\d)"

# Days are permuted among the 271 * 270 that begin on this one, which ends in
# spring 2100.
FIRST_DAY = "1900-01-01"
DAY_RADIX = (271, 270)


def _prf(key: str, *parts: Column) -> Column:
    """A keyed number below 2**48."""
    told = F.concat_ws("/", F.lit(key), *(p.cast("string") for p in parts))
    return F.conv(F.substring(F.sha2(told, 256), 1, 12), 16, 10).cast("long")


def _feistel(left: Column, right: Column, mixed) -> Column:
    """``ROUNDS`` of: the halves change places, and the left one is mixed with the right."""
    start = F.struct(left.alias("x"), right.alias("y"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        start,
        lambda s, r: F.struct(s["y"].alias("x"), mixed(s["x"], s["y"], r).alias("y")),
    )


def permuted_string(text: Column, key: str, letters: Column | None = None) -> Column:
    """Digits become digits, letters become letters of the same case among the first ``letters``.

    Every string of two characters or more is permuted among all of its
    format; one character always changes.
    """

    def shifted(c: Column, by: Column, letters: Column) -> Column:
        first = F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).otherwise(65)
        size = F.when(c.between("0", "9"), 10).otherwise(letters)
        return F.char(first + (F.ascii(c) - first + by) % size)

    def permuted(given: Column) -> Column:
        text, letters = given["text"], given["letters"]

        def mixed(x: Column, y: Column, r: Column) -> Column:
            other = F.array(F.sha2(F.concat_ws("/", F.lit(key), r.cast("string"), y), 256))
            one = lambda h: F.transform(F.split(x, ""), lambda c, i: shifted(c, _prf(key, h, i), letters))
            return F.transform(other, lambda h: F.array_join(one(h), ""))[0]

        half = (F.length(text) / 2).cast("int")
        done = _feistel(F.substring(text, F.lit(1), half), F.substring(text, half + 1, F.length(text)), mixed)
        both = F.transform(F.array(done), lambda halves: F.concat(halves["x"], halves["y"]))[0]
        size = F.when(text.between("0", "9"), 10).otherwise(letters)
        single = shifted(text, 1 + _prf(key, F.lit("single")) % (size - 1), letters)
        return F.when(F.length(text) > 1, both).when(F.length(text) == 1, single).otherwise(text)

    # As elements of an array, values are worked out once and not for every letter.
    letters = F.lit(26) if letters is None else letters
    return F.transform(F.array(F.struct(text.alias("text"), letters.alias("letters"))), permuted)[0]


def permuted_pair(a: Column, b: Column, radix: tuple[int, int], key: str) -> Column:
    """A struct ``x, y`` that permutes the pairs with ``a < radix[0]`` and ``b < radix[1]``."""

    def mixed(x: Column, y: Column, r: Column) -> Column:
        return (x + _prf(key, r, y)) % F.when(r % 2 == 1, radix[0]).otherwise(radix[1])

    return _feistel(a.cast("long"), b.cast("long"), mixed)


def check_digit(digits: Column) -> Column:
    """The digit that makes a card number of ``digits`` valid."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(d.try_cast("int"), F.lit(0)))
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 1, d).otherwise(2 * d - F.when(d > 4, 9).otherwise(0)))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda s, d: s + d) % 10) % 10).cast("string")


def _laid_back(value: Column, signs: Column) -> Column:
    """``value`` with its letters and digits replaced by ``signs`` in order."""
    each = F.split(value, "")
    seen = lambda i: F.length(F.regexp_replace(F.substring(value, F.lit(1), i + 1), "[^0-9A-Za-z]", ""))
    return F.array_join(F.transform(each, lambda c, i: F.when(c.rlike("[0-9A-Za-z]"), F.substring(signs, seen(i), F.lit(1))).otherwise(c)), "")


def _date(value: Column, layout: str, key: str) -> Column:
    """The permuted date in the same layout; null when the value is no day."""
    day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
    done = permuted_pair((day / DAY_RADIX[1]).cast("int"), day % DAY_RADIX[1], DAY_RADIX, key)
    other = F.date_add(F.lit(FIRST_DAY).cast("date"), (done["x"] * DAY_RADIX[1] + done["y"]).cast("int"))
    return F.date_format(other, layout)


def _cards(value: Column, key: str) -> Column:
    """A run of digit groups with every valid card in it replaced.

    A card is the run itself, or as much of its beginning as a card can have,
    or a part whose groups have four digits at least, save the last one.
    """
    # As an element of an array, the groups are split only once.
    return F.transform(F.array(F.split(value, r"(?<=[ \-])")), lambda groups: _cards_among(groups, key))[0]


def _cards_among(groups: Column, key: str) -> Column:
    n = F.size(groups)
    part = lambda i, j: F.array_join(F.slice(groups, i, j - i + 1), "")
    digits = lambda text: F.regexp_replace(text, "[^0-9]", "")

    def is_card(i: Column, j: Column) -> Column:
        signs = digits(part(i, j))
        whole = (i == 1) & ((j == n) | (F.length(digits(part(i, j + 1))) > 19))
        laid_out = whole | part(i, j).rlike(r"^(?:\d{4,}[ \-]?)+(?:\d{1,3}[ \-]?)?$")
        valid = F.right(signs, F.lit(1)) == check_digit(F.substring(signs, F.lit(1), F.length(signs) - 1))
        return F.length(signs).between(13, 19) & laid_out & valid

    def hidden(card: Column) -> Column:
        signs = digits(card)
        body = permuted_string(F.substring(signs, F.lit(1), F.length(signs) - 1), key)
        return _laid_back(card, F.concat(body, check_digit(body)))

    def step(done: Column, i: Column) -> Column:
        # The longest card that begins with this group.
        ends = F.filter(F.sequence(F.least(n, i + 18), i, F.lit(-1)), lambda j: is_card(i, j))
        end = F.when((i == 1) | (F.length(digits(part(i, i))) > 3), F.get(ends, F.lit(0)))
        longer = F.transform(F.array(end), lambda j: F.struct(
            F.concat(done["text"], F.when(j.isNull(), part(i, i)).otherwise(hidden(part(i, j)))).alias("text"),
            (F.coalesce(j, i) + 1).alias("next"),
        ))[0]
        return F.when(i < done["next"], done).otherwise(longer)

    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    return F.aggregate(F.sequence(F.lit(1), n), start, step)["text"]


def _hidden_name(name: Column, key: str) -> Column:
    """The name of an e-mail address with its letters and digits permuted."""
    return _laid_back(name, permuted_string(F.regexp_replace(name, "[^0-9A-Za-z]", ""), key + "/email"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one value found by ``PRIVATE``."""
    is_a = lambda kind: value.rlike(f"^(?:{KINDS[kind]})$")
    signs = F.regexp_replace(value, "[^0-9A-Za-z]", "")

    parts = F.split(value, r"\.")
    part = lambda i: F.get(parts, F.lit(i)).cast("long")
    hidden = permuted_pair(part(0) * 256 + part(1), part(2) * 256 + part(3), (65536, 65536), key + "/address")
    halves = [F.floor(hidden["x"] / 256), hidden["x"] % 256, F.floor(hidden["y"] / 256), hidden["y"] % 256]

    name, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    # Letters beyond A-Z give way to one of these first.
    plain = lambda c: F.when(c.rlike(r"[^\x00-\x7F]"), F.char(97 + _prf(key + "/letter", c) % 26)).otherwise(c)
    name = F.transform(F.array(F.array_join(F.transform(F.split(name, ""), plain), "")), lambda name: _hidden_name(name, key))[0]
    email = F.concat(name, F.lit("@"), domain)

    # The country code says little and stays.
    code = F.regexp_extract(value, r"^(\+\d{1,3}[ .\-(]+)?", 1)
    number = F.substring(value, F.length(code) + 1, F.length(value))
    phone = F.concat(code, _laid_back(number, permuted_string(F.regexp_replace(number, "[^0-9]", ""), key + "/phone")))

    layout = F.when(value.contains("-"), _date(value, "yyyy-MM-dd", key + "/date"))
    layout = layout.when(value.contains("."), _date(value, "dd.MM.yyyy", key + "/date"))
    layout = layout.otherwise(F.coalesce(*(_date(value, order, key + "/date") for order in ("MM/dd/yyyy", "dd/MM/yyyy"))))
    found = (
        F.when(value.contains("@"), email)
        .when(is_a("address"), F.concat_ws(".", *(h.cast("string") for h in halves)))
        .when(is_a("date"), layout)
        .when(is_a("national"), _laid_back(value, permuted_string(signs, key + "/national")))
        .when(is_a("phone"), phone)
        .when(value.rlike(r"^[\d \-]+$"), _cards(value, key + "/card"))
        .otherwise(permuted_string(value, key + "/secret", F.when(value.rlike("^[0-9a-fA-F]+$"), 6).otherwise(26)))
    )
    return F.coalesce(found, value)


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal data in ``text`` replaced, and ``n_pseudonyms``.

    ``docs`` needs ``text``; its other columns are kept, and one already named
    ``n_pseudonyms`` is replaced.  Replaced are e-mail names, network
    addresses, dates, card numbers, national ids, telephone numbers, access
    keys and other long secrets; ``n_pseudonyms`` counts those that changed.  A
    null text stays null, with 0.  The same ``key`` gives the same pseudonyms
    in any run and any document.
    """
    text = F.col("text")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(PRIVATE), F.lit(0)))
    rows = docs.drop("n_pseudonyms").withColumn("_found", found)
    rows = rows.withColumn("_new", F.when(F.size("_found") > 0, F.transform("_found", lambda value: pseudonym(value, key))))
    between = F.split(text, PRIVATE, -1)
    joined = F.array_join(F.zip_with(between, "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    changed = F.filter(F.arrays_zip("_found", "_new"), lambda pair: pair["_found"] != pair["_new"])
    return (
        rows.withColumn("text", F.when(F.col("_new").isNotNull(), joined).otherwise(text))
        .withColumn("n_pseudonyms", F.when(F.col("_new").isNotNull(), F.size(changed)).otherwise(0).cast("long"))
        .drop("_found", "_new")
    )
