"""Boolean trigram queries: which trigrams must a text hold for a regular expression to match it?

The expression is read as a sequence of parts.  Neighbouring parts that stand
for a few literal strings are multiplied out; a match must contain one string
of every such run, so the run whose shortest string is longest makes the most
selective query.  It is returned in disjunctive form: a list of trigram sets,
one of which must be present in full.
"""

from __future__ import annotations

from re import _constants as op
from re import _parser

MOST_STRINGS = 64


def _strings(kind, value) -> set[str] | None:
    """The few strings that a part can match, or None if they are too many to list."""
    if kind is op.LITERAL:
        return {chr(value).lower()}
    if kind is op.IN:
        if all(k is op.LITERAL for k, _ in value):
            return {chr(c).lower() for _, c in value}
        return None
    if kind is op.SUBPATTERN:
        return _sequence(value[3])
    if kind is op.BRANCH:
        branches = [_sequence(b) for b in value[1]]
        return None if None in branches else set().union(*branches)
    if kind in (op.MAX_REPEAT, op.MIN_REPEAT, op.POSSESSIVE_REPEAT) and value[1] <= 4:
        low, high, part = value
        once = _sequence(part)
        if once is None:
            return None
        out: set[str] = set()
        for n in range(low, high + 1):
            grown = {""}
            for _ in range(n):
                grown = {a + b for a in grown for b in once}
            out |= grown
        return out
    if kind in (op.AT, op.ASSERT_NOT):
        return {""}
    return None


def _sequence(parts) -> set[str] | None:
    out = {""}
    for kind, value in parts:
        found = _strings(kind, value)
        if found is None or len(out) * len(found) > MOST_STRINGS:
            return None
        out = {a + b for a in out for b in found}
    return out


def _runs(parts) -> list[set[str]]:
    runs, current = [], {""}
    for kind, value in parts:
        found = _strings(kind, value)
        if found is None:
            runs.append(current)
            current = {""}
            if kind is op.SUBPATTERN:
                runs += _runs(value[3])
        elif len(current) * len(found) > MOST_STRINGS:
            runs.append(current)
            current = found
        else:
            current = {a + b for a in current for b in found}
    return [*runs, current]


def trigrams_of(text: str) -> frozenset[str]:
    return frozenset(text[i:i + 3] for i in range(len(text) - 2))


def trigram_query(pattern: str) -> list[frozenset[str]] | None:
    """Trigram sets (lower case) of which a matching text holds at least one in full.

    None when no trigram is mandatory, so every text has to be scanned.
    """
    runs = [r for r in _runs(_parser.parse(pattern)) if min(map(len, r)) >= 3]
    if not runs:
        return None
    best = max(runs, key=lambda r: (min(map(len, r)), -len(r)))
    clauses = {trigrams_of(s) for s in best}
    return sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)
