"""Personal data: patterns propose spans, checksums confirm them, nearby words adjust the score.

Four kinds count whenever their own test holds: e-mail addresses, IPv4 addresses, payment cards
(Luhn) and international phone numbers. Three more kinds are proposed by looser patterns and need
a score of at least 0.5: bank accounts (IBAN, mod 97), national phone numbers and social security
numbers. Context words just before a span raise its score, misleading ones lower it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.llm.columns import apart, let, matches

KINDS = ("email", "ip", "card", "phone", "iban", "local_phone", "ssn")

# Possessive quantifiers and the look-behinds keep matching linear on long runs of one character
# class; they match the same text as the plain forms.
EMAIL = (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++"
         r"(?:\.[A-Za-z0-9-]++)++")
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Length of an account number (IBAN) by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST", 26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR PS QA UA", 30: "JO KW MU", 31: "MT SC", 32: "LC", 33: "RU",
}
IBAN = r"\b(?:" + "|".join(
    rf"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{length - 4}}}"
    for length, countries in IBAN_LENGTHS.items()) + r")\b"
LOCAL_PHONE = r"(?<![0-9+.-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9.-])"
SSN = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"


@dataclass(frozen=True)
class Context:
    """Start score of a kind and the words that change it within ``reach`` characters before."""

    start: float
    helps: str
    hurts: str = "order|invoice|version|ticket|part no"
    reach: int = 40

    def score(self, before: Column) -> Column:
        near = F.lower(F.right(before, F.lit(self.reach)))
        return (F.lit(self.start) + F.when(near.rlike(rf"\b(?:{self.helps})\b"), 0.3).otherwise(0.0)
                - F.when(near.rlike(rf"\b(?:{self.hurts})\b"), 0.3).otherwise(0.0))


CONTEXTS = {
    "email": Context(0.9, "mail|email|e-mail|contact|write"),
    "ip": Context(0.7, "ip|host|server|address"),
    "card": Context(0.7, "card|visa|mastercard|credit|payment|pay"),
    "phone": Context(0.7, "phone|tel|call|mobile|fax|contact"),
    "iban": Context(0.7, "iban|account|bank|transfer"),
    "local_phone": Context(0.3, "phone|tel|call|mobile|fax|contact"),
    "ssn": Context(0.3, "ssn|social|security|taxpayer"),
}


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn_valid(number: Column) -> Column:
    """Whether a string of digits passes the Luhn check."""
    def doubled(d: Column) -> Column:
        return F.when(d > 4, d * 2 - 9).otherwise(d * 2)

    values = F.transform(F.split(F.reverse(number), ""), lambda c: F.ascii(c) - 48)
    weighted = F.transform(values, lambda d, i: F.when(i % 2 == 1, doubled(d)).otherwise(d))
    return F.aggregate(weighted, F.lit(0), lambda acc, d: acc + d) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an account number passes the mod-97 check; spaces are ignored."""
    plain = F.regexp_replace(account, " ", "")
    codes = F.transform(F.split(F.concat(F.substr(plain, F.lit(5)), F.left(plain, F.lit(4))), ""),
                        F.ascii)
    remainder = F.aggregate(codes, F.lit(0), lambda acc, c: F.when(
        c >= 65, (acc * 100 + c - 55) % 97).otherwise((acc * 10 + c - 48) % 97))
    return remainder == 1


def small_parts(address: Column) -> Column:
    """Whether every dotted part is at most 255, however many leading zeros it has."""
    return F.forall(F.split(address, r"\."), lambda p: let(
        F.ltrim(p, F.lit("0")), lambda q: (F.length(q) < 3) | ((F.length(q) == 3) & (q <= "255"))))


def _length_between(value: Column, least: int, most: int) -> Column:
    return F.length(digits(value)).between(least, most)


TESTS = {
    "email": (EMAIL, lambda m: F.lit(True)),
    "ip": (IP, small_parts),
    "card": (CARD, lambda m: F.when(_length_between(m, 14, 19), luhn_valid(digits(m)))
             .otherwise(False)),
    "phone": (PHONE, lambda m: _length_between(m, 10, 15)),
    "iban": (IBAN, mod97_valid),
    "local_phone": (LOCAL_PHONE, lambda m: F.lit(True)),
    "ssn": (SSN, lambda m: ~m.rlike("^(?:000|666|9)|-00-|0000$")),
}


def _spans(text: Column, kind: str) -> Column:
    """Valid matches of a kind, each scored by the text before it, earlier matches included."""
    pattern, valid = TESTS[kind]
    context = CONTEXTS[kind]
    # Every pattern matches two characters or more, so this many pieces fill the reach.
    pieces = context.reach // 2

    def scored(found: Column, ends: Column) -> Column:
        def span(p: Column) -> Column:
            m, i = p["m"], p["i"]
            earlier = F.slice(ends, F.greatest(i - pieces, F.lit(0)) + 1, F.least(i, F.lit(pieces)))
            before = F.concat(F.array_join(earlier, ""), F.right(m["before"], F.lit(context.reach)))
            return F.struct(m["start"], m["end"], F.lit(kind).alias("kind"),
                            context.score(before).alias("score"))

        numbered = F.transform(found, lambda m, i: F.struct(m.alias("m"), i.alias("i")))
        return F.transform(F.filter(numbered, lambda p: valid(p["m"]["match"])), span)

    return let(matches(text, pattern), lambda found: let(F.transform(found, lambda m: F.right(
        F.concat(m["before"], m["match"]), F.lit(context.reach))), lambda ends: scored(found, ends)))


def find_personal_data(docs: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Add ``personal``, array<struct<start, end, kind, score>>, to documents with ``text``.

    Positions are code points, end exclusive. The first four kinds are always kept, whatever
    their score. Spans of the other kinds need ``min_score`` and never overlap those. A NULL or
    empty text has none. Other columns pass through; a column already named ``personal`` is
    replaced.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = F.concat(*[_spans(text, k) for k in KINDS[:4]])
    loose = F.concat(*[_spans(text, k) for k in KINDS[4:]])
    return docs.withColumn("personal", F.when(text.rlike("[0-9@]"), let(
        base, lambda b: let(F.filter(loose, lambda s: s["score"] >= min_score),
                            lambda others: F.concat(b, apart(others, b)))))
        .otherwise(F.array().cast("array<struct<start:bigint,end:bigint,kind:string,score:double>>")))
