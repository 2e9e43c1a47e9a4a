"""Finding credentials in documents through a trigram inverted index.

Each rule's regular expression is turned into a Boolean trigram query.  The
index lists, for every trigram that some rule asks for, the documents holding
it; intersecting the postings leaves each rule's candidates, and only those are
verified with the expression itself.  A rule without mandatory trigrams has
every document as a candidate.  All steps are built-in column functions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.spans import SPAN_TYPE, bind, find_matches, merge_spans
from tessera.llm.trigrams import trigram_query


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: its pattern (read alike by Java and Python) and a test of each match."""

    kind: str
    pattern: str
    accept: Callable[[Column], Column] | None = None


ASSIGNMENT = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")

#: Assigned credentials, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    SecretRule("assign", ASSIGNMENT, lambda v: F.length(F.regexp_extract(v, ASSIGNMENT, 2)) >= 6),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

#: Published token formats of common services, key files, and passwords in addresses.
SERVICE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("google", r"AIza[A-Za-z0-9_-]{35}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    SecretRule("url_login", r"://[^\s/:@]{1,64}:[^\s/:@]{3,128}@"),
)
DEFAULT_RULES = BASE_RULES + SERVICE_RULES


def trigram_postings(docs: DataFrame, id_column: str, text_column: str, trigrams: list[str]) -> DataFrame:
    """Inverted index over the given trigrams: ``(trigram, id)`` for every document that holds one."""
    wanted = F.array(*map(F.lit, trigrams))
    present = bind(F.lower(text_column), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))
    return docs.select(F.explode(present).alias("trigram"), F.col(id_column).alias("_id"))


def rule_candidates(docs: DataFrame, id_column: str, text_column: str, rules) -> DataFrame:
    """``(_id, _rules)``: the indexes of the rules whose trigram query the document meets."""
    terms = []
    clause_number = 0
    for number, rule in enumerate(rules):
        for clause in trigram_query(rule.pattern) or []:
            need = (1 << len(clause)) - 1
            terms += [(t, number, clause_number, 1 << i, need) for i, t in enumerate(sorted(clause))]
            clause_number += 1
    queries = docs.sparkSession.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(t).alias("trigram"), F.lit(r).alias("rule"), F.lit(c).alias("clause"),
                 F.lit(bit).cast("bigint").alias("bit"), F.lit(need).cast("bigint").alias("need"))
        for t, r, c, bit, need in terms])))
    postings = trigram_postings(docs, id_column, text_column, sorted({t[0] for t in terms}))
    # The queries are a few hundred rows fixed by the rules, whatever the corpus.
    return (postings.join(F.broadcast(queries), "trigram")
            .groupBy("_id", "rule", "clause").agg(F.bit_or("bit").alias("have"), F.max("need").alias("need"))
            .where(F.col("have") == F.col("need"))
            .groupBy("_id").agg(F.collect_set("rule").alias("_rules")))


def scan_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 rules=DEFAULT_RULES) -> DataFrame:
    """The documents' rows with a column ``secrets``: every secret's kind, start and end.

    Matches are leftmost and non-overlapping within a kind, found in whole
    texts; positions count code points.  Null and empty texts hold no secrets.
    Rows with a null or repeated id are scanned like any other: sharing an id
    can only add candidates, never lose one.
    """
    candidates = rule_candidates(docs, id_column, text_column, rules)
    joined = docs.join(candidates, docs[id_column].eqNullSafe(candidates["_id"]), "left")
    text = docs[text_column]

    def spans(number: int, rule: SecretRule) -> Column:
        matches = find_matches(text, rule.pattern)
        if rule.accept:
            matches = F.filter(matches, lambda m: rule.accept(m["value"]))
        found = F.transform(matches, lambda m: F.struct(
            m["start"].alias("start"), F.lit(number).alias("rank"), F.lit(rule.kind).alias("kind"),
            m["end"].alias("end"), F.lit(1.0).alias("score")))
        if trigram_query(rule.pattern) is None:
            return found
        return F.when(F.array_contains("_rules", number), found).otherwise(F.array().cast(SPAN_TYPE))

    secrets = merge_spans([spans(n, r) for n, r in enumerate(rules)])
    return joined.select(*[docs[c] for c in docs.columns if c != "secrets"], secrets.alias("secrets"))
