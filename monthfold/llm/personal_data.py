"""Personal data in texts, with column functions only.

A regular expression proposes the spans of each kind, a checksum or format test
confirms them, and words near a span raise its score.  Kinds that a test can't
confirm, such as telephone numbers without a country code, need such a word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of an IBAN after its two check digits, by country.
IBAN_LENGTHS = {
    11: "NO", 12: "BE", 14: "DK FI FO GL NL", 15: "MK SI", 16: "AT BA EE KZ LT LU XK", 17: "CH HR LI LV",
    18: "BG BH CR DE GB GE IE ME RS VA", 19: "AE GI IL IQ TL", 20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "LY PT ST", 22: "IS TR", 23: "FR GR IT MC MR SM", 24: "AL AZ BY CY DO GT HU LB PL SV",
    25: "BR EG PS QA UA", 26: "JO KW MU", 27: "MT SC", 28: "LC",
}
#: Characters before and after a span in which words count as near.
BEFORE, AFTER = 40, 20
#: What a nearby word adds to a score, and the score from which a span is reported.
NEAR, LEAST = 0.25, 0.5
#: Lengths summed at a time, so that texts with very many spans take time in proportion.
BLOCK = 256


def digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def bytes_at_most_255(span: Column) -> Column:
    return span.rlike(r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$")


def luhn(span: Column) -> Column:
    return F.call_function("luhn_check", digits(span))


def mod_97(span: Column) -> Column:
    """The ISO 7064 check of IBANs: moved behind the rest, the first four signs make a remainder of 1."""
    signs = F.regexp_replace(span, " ", "")
    turned = F.split(F.concat(F.substr(signs, F.lit(5)), F.left(signs, F.lit(4))), "")

    def add(rest: Column, sign: Column) -> Column:
        code = F.ascii(sign)
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.reduce(turned, F.lit(0), add) == 1


def digit_count(least: int, most: int) -> Callable[[Column], Column]:
    return lambda span: F.length(digits(span)).between(least, most)


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``pattern`` must go over a text in linear time: repetitions are possessive
    and a match can't begin inside what an earlier attempt has read.  ``sign``
    is a character or pattern without which a text has no such span.
    """

    name: str
    pattern: str
    confirm: Callable[[Column], Column]
    words: str
    sign: str
    score: float = 0.7


_IBAN = "|".join(f"(?:{'|'.join(c.split())})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, c in IBAN_LENGTHS.items())

EMAIL = Kind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    Column.isNotNull, r"e-?mail|contact|write to|correo|courriel", "@",
)
IP = Kind(
    "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", bytes_at_most_255,
    r"\bip\b|host|server|address|adresse", r"[0-9]\.[0-9]",
)
#: Only whole runs of digits, with single spaces or hyphens, that have 16 to 19 of them.
CARD = Kind(
    "card", r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){15,18}+(?![ -]?[0-9])", luhn,
    r"card|visa|credit|payment|tarjeta|carte|karte", "[0-9]",
)
PHONE = Kind(
    "phone", r"\+[0-9][ ().0-9-]+[0-9]", digit_count(8, 15), r"phone|mobile|\btel|call|fax|móvil", r"\+[0-9]"
)
IBAN = Kind(
    "iban", rf"(?<![A-Za-z0-9])(?:{_IBAN})(?![A-Za-z0-9])", mod_97, r"iban|account|bank|konto|compte|cuenta", "[A-Z]{2}[0-9]{2}"
)
#: Numbers dialled within a country look like many others.
LOCAL_PHONE = Kind(
    "local_phone", r"(?<![0-9A-Za-z+.,/(-])(?<![0-9] )\(?0[1-9][0-9]{1,4}\)?[ /-][0-9][0-9 -]{3,14}[0-9](?![0-9])",
    digit_count(8, 12), PHONE.words, "0[1-9]", score=0.3,
)
KINDS = (EMAIL, IP, CARD, PHONE, IBAN, LOCAL_PHONE)


def running_totals(numbers: str) -> Column:
    """The sum of an array column's numbers up to each place."""
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(numbers) - 1) / BLOCK).cast("int")),
        lambda i: F.slice(numbers, i * BLOCK + 1, F.lit(BLOCK)),
    )

    def add(sums: Column, number: Column) -> Column:
        return F.array_append(sums, F.element_at(sums, -1) + number)

    def add_block(done: Column, block: Column) -> Column:
        return F.array_append(done, F.reduce(block, F.array(F.element_at(F.element_at(done, -1), -1)), add))

    # Every block begins with the total before it.
    sums = F.reduce(blocks, F.array(F.array(F.lit(0))), add_block)
    return F.flatten(F.transform(sums, lambda block: F.slice(block, 2, F.size(block))))


def _confirmed(kind: Kind, found: Column, between: Column, ends: Column) -> Column:
    """The spans of one kind, from its matches, the texts between these, and where each match ends."""

    def describe(piece: Column, end: Column) -> Column:
        span = piece["span"]
        around = F.concat(F.right(piece["before"], F.lit(BEFORE)), F.lit("\n"), F.left(piece["after"], F.lit(AFTER)))
        near = F.when(around.rlike(f"(?i){kind.words}"), F.lit(NEAR)).otherwise(F.lit(0.0))
        score = F.when(kind.confirm(span), F.lit(kind.score) + near).otherwise(F.lit(0.0))
        return F.struct(
            F.lit(kind.name).alias("kind"), (end - F.length(span)).alias("start"), end.alias("end"), score.alias("score")
        )

    after = F.slice(between, 2, F.size(between))
    pieces = F.arrays_zip(found.alias("span"), between.alias("before"), after.alias("after"))
    return F.filter(F.zip_with(pieces, ends, describe), lambda span: span["score"] >= LEAST)


def find_personal_data(
    docs: DataFrame, text: str = "text", spans: str = "spans", kinds: Iterable[Kind] = KINDS
) -> DataFrame:
    """Every row of ``docs`` with the personal data in its whole text.

    ``spans`` is an array of kind, start, end and score, in the order of
    ``kinds`` and then of places; places count code points, and ``end`` is the
    one after the span.  Spans of one kind don't overlap, and those that a test
    refuses are dropped without looking for shorter ones.  Near a span are the
    ``BEFORE`` characters before and ``AFTER`` after it, as far as no other
    match of its kind lies between.  NULL and empty texts have no spans.
    Repeated rows stay; other columns pass through, except one already named
    like ``spans``, which is replaced.
    """
    kinds = list(kinds)
    kept = [F.col(f"`{name}`") for name in docs.columns if name != spans]
    rows = docs.select(F.struct(*kept).alias("_row"), F.col(f"`{text}`").alias("_text"))
    whole = F.col("_text")

    # One select for all kinds at each step.  What a lambda uses comes in as its
    # argument: a column named inside it could be computed again for every element.
    def add(name: str, make: Callable[[Kind], Column]) -> DataFrame:
        return rows.select("*", *(make(kind).alias(f"{name}_{kind.name}") for kind in kinds))

    def of(name: str, kind: Kind) -> Column:
        return F.col(f"{name}_{kind.name}")

    # A text is the pieces between matches and the matches, in turn; their lengths give the places.
    rows = add("_found", lambda k: F.when(whole.rlike(k.sign), F.regexp_extract_all(whole, F.lit(k.pattern), 0)))
    rows = add("_between", lambda k: F.when(F.size(of("_found", k)) > 0, F.split(whole, k.pattern)))
    rows = add("_lengths", lambda k: F.zip_with(
        of("_between", k), of("_found", k), lambda gap, span: F.length(gap) + F.coalesce(F.length(span), F.lit(0))
    ))
    every = [_confirmed(k, of("_found", k), of("_between", k), running_totals(f"_lengths_{k.name}")) for k in kinds]
    nothing = F.array().cast("array<struct<kind:string,start:int,end:int,score:double>>")
    return rows.select("_row.*", F.concat(*(F.coalesce(found, nothing) for found in every)).alias(spans))
