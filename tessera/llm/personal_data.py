"""Finding personal data: patterns propose, validators confirm, context adjusts the score.

Everything runs as built-in column functions in one pass over the documents,
without a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import bind, find_matches, merge_spans

CONTEXT_BONUS = 0.3


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(value: Column) -> Column:
    """14 to 19 digits whose Luhn check digit is right."""
    return bind(digits(value), lambda d: F.length(d).between(14, 19) & F.call_function("luhn_check", d))


def phone_length(value: Column) -> Column:
    return F.length(digits(value)).between(10, 15)


def address_parts(value: Column) -> Column:
    """Four numbers of at most 255, leading zeros allowed."""
    part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
    return value.rlike(rf"^{part}(?:\.{part}){{3}}$")


def iban_valid(value: Column) -> Column:
    """Account numbers whose rearranged digits leave 1 when divided by 97."""
    def remainder(compact: Column) -> Column:
        moved = F.concat(F.substring(compact, 5, 34), F.substring(compact, 1, 4))
        letters = F.transform(F.sequence(F.lit(1), F.length(moved)), lambda i: F.substr(moved, i, F.lit(1)))
        return F.aggregate(letters, F.lit(0), lambda r, c: F.when(
            c.between("0", "9"), (r * 10 + F.ascii(c) - 48) % 97).otherwise((r * 100 + F.ascii(c) - 55) % 97))

    return bind(F.regexp_replace(value, " ", ""),
                lambda v: F.length(v).between(15, 34) & (remainder(v) == 1))


#: Length of an account number by country, also where numbers are in use but not registered.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ DZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(rf"(?:{c.replace(' ', '|')})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}" for n, c in IBAN_COUNTRIES.items())


@dataclass(frozen=True)
class PersonalRule:
    """A kind of personal data; ``score`` is raised when a context word stands just before the match."""

    kind: str
    pattern: str
    score: float
    context: str
    accept: Callable[[Column], Column] | None = None


# Look-behinds keep a search from starting again inside a run that has already
# failed, and possessive repeats keep it from backtracking, so that very long
# runs of letters or digits cost linear time.  Neither changes what matches.
DEFAULT_RULES = (
    PersonalRule("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
                 0.7, r"e-?mail|contact|write to"),
    PersonalRule("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.5, r"\bip\b|address|host|server", address_parts),
    PersonalRule("card", r"[0-9](?:[\x20-]?[0-9])++", 0.6, r"card|visa|credit|payment", luhn_valid),
    PersonalRule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 0.5, r"phone|tel|call|mobile|fax", phone_length),
    PersonalRule("iban", rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
                 0.6, r"iban|account|bank", iban_valid),
    PersonalRule("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])", 0.3, r"ssn|social security"),
)


def scan_personal_data(docs: DataFrame, text_column: str = "text", rules=DEFAULT_RULES,
                       min_score: float = 0.5) -> DataFrame:
    """The documents' rows with a column ``personal``: kind, start, end and score of every find.

    Finds are leftmost and non-overlapping within a kind and count code points.
    Those scoring below ``min_score`` are left out; with the default rules that
    is a number shaped like a social security number without a word saying so.
    Null and empty texts hold nothing.
    """
    def spans(number: int, rule: PersonalRule) -> Column:
        matches = find_matches(F.col(text_column), rule.pattern)
        if rule.accept:
            matches = F.filter(matches, lambda m: rule.accept(m["value"]))
        near = rf"(?i)(?:{rule.context})"
        scored = F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("rank"), F.lit(rule.kind).alias("kind"),
            m["end"].alias("end"),
            (F.lit(rule.score) + F.when(m["before"].rlike(near), CONTEXT_BONUS).otherwise(0.0)).alias("score")))
        return F.filter(scored, lambda s: s["score"] >= min_score)

    return docs.withColumn("personal", merge_spans([spans(n, r) for n, r in enumerate(rules)]))
