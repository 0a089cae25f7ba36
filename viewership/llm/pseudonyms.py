"""Format-preserving pseudonyms for personal data.

Payment card numbers, telephone numbers, network addresses and dates are checked and then
permuted within their own format by a keyed Feistel network: a card number becomes another
valid card number with the same separators, a date another date. Equal values have equal
pseudonyms in all documents, so records stay linked, and only the key leads back. Mail
addresses and long hexadecimal secrets get keyed stand-ins. All other text stays as it is.

Everything is a column expression, without shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1800-01-01"
DAY_HALVES = (225, 487)  # 109,575 days, to the end of 2099 and four days more

MAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){1,8}"
SECRET = r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,128}|[0-9A-F]{32,128})(?![A-Za-z0-9])"
ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![\w]|\.[0-9])"
DATE = (r"(?<![\w/.-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{2}[./-][0-9]{2}[./-][0-9]{4})"
        r"(?!(?!T[0-9]{2}:)\w|[/-][0-9])")  # a time may follow
HYPHENED = r"[0-9]{2,4}-[0-9]{3,4}-[0-9]{3,4}(?!-?\w)"
APART = rf"(?!{ADDRESS}|{DATE}|(?<= ){HYPHENED})"  # a number doesn't go on where another value starts
CARD = rf"(?<![\w.])(?!{HYPHENED})[0-9](?:[0-9]|[ -]{APART}[0-9]){{12,18}}(?!\w)"
PHONE = (rf"(?<![\w.+])(?:\+[0-9]{{1,3}}[ .-]?)?\(?[0-9]{{2,4}}\)?[ .-]{APART}[0-9]{{3,4}}[ .-]{APART}[0-9]{{3,4}}(?!\w)"
         r"|(?<!\w)\+[0-9]{8,14}(?!\w)")
# Country codes of telephone numbers; no code is the beginning of another.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})[ .-]?"
# From each place where a card number can start, as many groups of digits as it can have, with one
# separator between them. A blank doesn't join digits to what a hyphen has joined already.
GROUPS = (r"(?<![\w.])(?=(?:[ -]?[0-9]){13})(?=([0-9]{4,19}(?:((?<![0-9]-[0-9]{4,19}) |-)[0-9]{4,15}"
          r"(?:\2[0-9]{4,15}){0,2}(?:\2[0-9]{3,15})?)?)(?!\w))")
MARK = "\ufdd0"  # stands around card numbers while a text is searched; Unicode keeps it for internal use
MARKED = f"{MARK}[0-9][0-9 -]{{11,22}}[0-9]{MARK}"
FORMATS = "|".join((MAIL, SECRET, MARKED, ADDRESS, DATE, CARD, PHONE))


def _digest(key: str, *parts: Column | str) -> Column:
    return F.sha2(F.concat_ws(":", F.lit(key), *parts), 256)


def feistel(left: Column, right: Column, size_left: Column, size_right: Column, key: str, kind: str) -> Column:
    """A permutation of the pairs of 0 <= left < size_left and 0 <= right < size_right, as
    a struct (l, r). In turn, each half is shifted by a keyed hash of the other."""
    def shift(value: Column, by: Column, turn: Column, size: Column) -> Column:
        hashed = F.conv(F.substring(_digest(key, F.lit(kind), turn.cast("string"), by.cast("string")), 1, 14), 16, 10)
        return F.pmod(value + hashed.cast("long"), size)

    def one_round(pair: Column, turn: Column) -> Column:
        even = turn % 2 == 0
        return F.struct(
            F.when(even, shift(pair["l"], pair["r"], turn, size_left)).otherwise(pair["l"]).alias("l"),
            F.when(even, pair["r"]).otherwise(shift(pair["r"], pair["l"], turn, size_right)).alias("r"))

    start = F.struct(left.cast("long").alias("l"), right.cast("long").alias("r"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, one_round)


def permute_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits, for 2 to 36 digits."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    power = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    pair = feistel(F.left(digits, half), F.right(digits, rest), power(half), power(rest), key, kind)
    return _with(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"), F.lpad(p["r"].cast("string"), rest, "0")))


def _with(value: Column, use) -> Column:
    """use(value), computing the value once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum, doubling the digits whose place from the right is `doubled` modulo 2."""
    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == doubled, twice - F.when(twice > 9, 9).otherwise(0)).otherwise(digit)
    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add)


def _refill(template: Column, digits: Column) -> Column:
    """The template with its digits replaced in order."""
    def char(i: Column) -> Column:
        own = F.substring(template, i, F.lit(1))
        place = F.length(F.regexp_replace(F.substring(template, F.lit(1), i), "[^0-9]", ""))
        return F.when(own.rlike("[0-9]"), F.substring(digits, place, F.lit(1))).otherwise(own)
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), char), "")


def _card(found: Column, key: str) -> Column:
    def permuted(digits: Column) -> Column:
        body = permute_digits(F.left(digits, F.length(digits) - 1), key, "card")
        full = _with(body, lambda b: F.concat(b, F.pmod(-_luhn_sum(b, 0), F.lit(10)).cast("string")))
        return F.when(_luhn_sum(digits, 1) % 10 == 0, _refill(found, full)).otherwise(found)
    return _with(F.regexp_replace(found, "[^0-9]", ""), permuted)


def _mark_cards(text: Column) -> Column:
    """The text with a mark on both sides of each card number. Only the check digit tells
    which groups of digits belong to the card and which are a number beside it, such as a
    security code or a year. Of several numbers from one place, the shortest counts."""
    def valid(groups: Column) -> Column:
        starts = F.array(*(F.regexp_extract(groups, f"^[0-9](?:[ -]?[0-9]){{{n - 1}}}(?![0-9])", 0) for n in range(13, 20)))
        return F.filter(starts, lambda x: (x != "") & (_luhn_sum(F.regexp_replace(x, "[^0-9]", ""), 1) % 10 == 0))

    def marked(cards: Column) -> Column:
        ordered = F.transform(F.array_sort(F.transform(cards, lambda c: F.struct(F.length(c).alias("n"), c.alias("card")))),
                              lambda x: x["card"])
        # Digits within a mail address belong to the address.
        pattern = F.concat(F.lit(r"(?<![\w.])(?=[0-9])(?:"), F.array_join(ordered, "|"),
                           F.lit(r")(?!\w|[A-Za-z0-9._%+-]*+@[A-Za-z0-9])(?<!@[A-Za-z0-9.-]{13,99})"))
        return F.when(F.size(cards) > 0, F.regexp_replace(text, pattern, F.lit(f"{MARK}$0{MARK}"))).otherwise(text)

    groups = F.array_distinct(F.regexp_extract_all(text, F.lit(GROUPS), F.lit(1)))
    return _with(F.array_distinct(F.flatten(F.transform(groups, valid))), marked)


def _phone(found: Column, key: str) -> Column:
    """The country code stays; the other digits are permuted."""
    code = F.regexp_extract(found, COUNTRY, 0)
    number = F.substring(found, F.length(code) + 1, F.length(found))
    return F.concat(code, _refill(number, permute_digits(F.regexp_replace(number, "[^0-9]", ""), key, "phone")))


def _address(found: Column, key: str) -> Column:
    def permuted(parts: Column) -> Column:
        size = F.lit(1 << 16)
        pair = feistel(parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], size, size, key, "address")
        text = _with(pair, lambda p: F.concat_ws(".", *(x.cast("string") for half in (p["l"], p["r"])
                                                       for x in (F.floor(half / 256), half % 256))))
        return F.when(F.forall(parts, lambda x: x < 256), text).otherwise(found)
    return _with(F.transform(F.split(found, r"\."), lambda x: x.cast("int")), permuted)


def _date(found: Column, key: str) -> Column:
    """Year first, or day and month before the year; month before day only where day
    before month is no date."""
    sign = F.regexp_extract(found, "[./-]", 0)
    out = found
    for order in ("MM{0}dd{0}yyyy", "dd{0}MM{0}yyyy", "yyyy{0}MM{0}dd"):
        plain = order.format("-")
        day = F.to_date(F.try_to_timestamp(F.regexp_replace(found, "[./]", "-"), F.lit(plain)))
        number = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
        low = DAY_HALVES[1]
        pair = feistel(F.floor(number / low), number % low, F.lit(DAY_HALVES[0]), F.lit(low), key, "date")
        moved = F.date_add(F.lit(FIRST_DAY).cast("date"), _with(pair, lambda p: (p["l"] * low + p["r"]).cast("int")))
        fits = number.between(0, DAY_HALVES[0] * low - 1)
        shape = r"^[0-9]{4}" if plain.startswith("yyyy") else r"[./-][0-9]{4}$"
        out = F.when(found.rlike(shape) & fits,
                     F.regexp_replace(F.date_format(moved, plain), F.lit("-"), sign)).otherwise(out)
    return out


def pseudonym(found: Column, key: str) -> Column:
    """The stand-in for one match of FORMATS; a value that fails its check stays. A secret in
    capitals gets one in capitals."""
    secret = F.left(F.concat(*(_digest(key, F.lit(f"secret{i}"), found) for i in range(2))), F.length(found))
    whole = lambda pattern: found.rlike(f"^(?:{pattern})$")
    return (F.when(found.contains("@"), F.concat(F.lit("user-"), F.left(_digest(key, F.lit("mail"), F.lower(found)), F.lit(12)),
                                                 F.lit("@example.invalid")))
            .when(whole(MARKED), _card(F.regexp_replace(found, MARK, ""), key))
            .when(whole(ADDRESS), _address(found, key))
            .when(whole(DATE), _date(found, key))
            .when(whole(CARD), _card(found, key))
            .when(whole(PHONE), _phone(found, key))
            .otherwise(F.when(found.rlike("[A-F]"), F.upper(secret)).otherwise(secret)))


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """`docs` (text, any others) with the personal data in text replaced, and n_found,
    the number of places that look like personal data. Null texts stay null."""
    def replaced(text: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(FORMATS), F.lit(0))
        return _with(found, lambda places: F.struct(F.array_join(F.transform(
            F.arrays_zip(F.split(text, FORMATS, -1).alias("between"), F.transform(places, lambda m: pseudonym(m, key)).alias("name")),
            lambda x: F.concat(x["between"], F.coalesce(x["name"], F.lit("")))), "").alias("text"),
            F.size(places).cast("long").alias("n_found")))

    text = F.col("text")
    unchanged = F.struct(text.alias("text"), F.lit(0).cast("long").alias("n_found"))
    result = F.when(text.rlike("[0-9@]|[A-Fa-f]{32}"), _with(_mark_cards(text), replaced)).otherwise(unchanged)
    return docs.withColumn("text", result).withColumns({"text": F.col("text.text"), "n_found": F.col("text.n_found")})


def pseudonymous_documents(spark: SparkSession, root: str, key: str = "replace this key") -> DataFrame:
    """All `documents` with pseudonyms for personal data. Keep the key of a real run secret."""
    return pseudonymise(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), key)
