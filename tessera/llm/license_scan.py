"""Licences of files: by their own wording, else from the nearest directory that has a licence file.

Passages that mention licensing are compared with licence templates by the
cosine of sparse TF-IDF vectors.  A word weighs by the share of all files that
hold it, so a notice scores alike in a small and in a large collection.  A
file without a licence of its own takes that of the licence file in its own or
its nearest ancestor directory, found by joining directories on their paths.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.license_templates import TEMPLATES

CUE = r"(?i)licen[cs]e|copyright|permission is hereby|redistribut|free software|public domain|creative commons"
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)([-._].*)?$"
_TERM = re.compile(r"[a-z0-9]+(?:\.[0-9]+)*")
_CUE = re.compile(CUE)
#: Words in fewer than one of this many files all count as equally rare, so only common words are sent to the tasks.
RAREST = 1000
_FLUSH_TERMS = 200_000
_PASSAGE = re.compile(r"\n+|(?<=[.!?;:])[ \t]+")


def terms(text: str) -> list[str]:
    return _TERM.findall(text.lower())


def passages(text: str) -> list[str]:
    """Sentences that mention licensing, and each of them joined with the two that follow."""
    parts = [p for p in _PASSAGE.split(text) if p.strip()]
    cued = [i for i, p in enumerate(parts) if _CUE.search(p)]
    return [parts[i] for i in cued] + [" ".join(parts[i:i + 3]) for i in cued if i + 1 < len(parts)]


class TemplateMatcher:
    """Cosine of passages to every template; ``shares`` has the share of files for each term that is not among the rarest."""

    def __init__(self, templates: dict[str, tuple[str, ...]], shares: dict[str, float]):
        self.shares = shares
        self.templates = [(name, self.vector(text)) for name, texts in templates.items() for text in texts]

    def vector(self, text: str) -> dict[str, float]:
        counts = Counter(terms(text))
        raw = {t: (1 + math.log(n)) * math.log(1 + 1 / self.shares.get(t, 1 / RAREST)) for t, n in counts.items()}
        norm = math.sqrt(sum(v * v for v in raw.values())) or 1.0
        return {t: v / norm for t, v in raw.items()}

    def best(self, text: str) -> tuple[str | None, float]:
        found: tuple[float, str | None] = (0.0, None)
        for passage in dict.fromkeys(passages(text)):
            vector = self.vector(passage)
            for name, template in self.templates:
                cosine = sum(v * vector.get(t, 0.0) for t, v in template.items())
                if cosine > found[0] + 1e-12:
                    found = (cosine, name)
        return found[1], found[0]


def common_terms(files: DataFrame, text_column: str) -> dict[str, float]:
    """The share of files that hold a term besides the one looked at, for terms in at least one of ``RAREST`` files.

    So a word that only one notice has counts as rare, however few the files are.
    Every term is counted, in Spark.  A file of n different terms adds at most n * RAREST / files to
    the number of common ones, so the result is bounded by the files' mean length, not by their number.
    """
    def count(batches):
        total: Counter[str] = Counter()
        for batch in batches:
            for text in batch[text_column]:
                total.update(set(terms(text or "")))
                if len(total) > _FLUSH_TERMS:
                    yield pd.DataFrame({"term": list(total), "n": list(total.values())})
                    total.clear()
        yield pd.DataFrame({"term": list(total), "n": list(total.values())}).astype({"n": "int64", "term": "str"})

    every = files.count()
    rows = (files.select(text_column).mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))
            .where((F.col("n") - 1) * RAREST >= every))
    return {r["term"]: (r["n"] - 1) / every for r in rows.toLocalIterator()}


def scan_licenses(files: DataFrame, path_column: str = "path", text_column: str = "text",
                  templates: dict[str, tuple[str, ...]] = TEMPLATES, min_cosine: float = 0.7) -> DataFrame:
    """The files' rows with ``license``, ``similarity`` and ``license_path``.

    ``license_path`` is null for a file with wording of its own, and otherwise the
    licence file it inherits from; a directory with several takes the most
    similar, then the first by name.  A file without either has nulls.  A null
    text has no wording; a null path inherits nothing.
    """
    known = files.sparkSession.sparkContext.broadcast(common_terms(files, text_column))

    @F.pandas_udf("license string, similarity double")
    def match(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        matcher = TemplateMatcher(templates, known.value)
        for texts in batches:
            yield best_matches(matcher, texts)

    def best_matches(matcher: TemplateMatcher, texts: pd.Series) -> pd.DataFrame:
        found = [matcher.best(t) if t else (None, 0.0) for t in texts]
        return pd.DataFrame([(n, c) if c >= min_cosine else (None, None) for n, c in found], columns=["license", "similarity"]).astype(
            {"similarity": "float64"})

    added = ["license", "similarity", "license_path"]
    columns = [c for c in files.columns if c not in added]
    cued = F.when(F.col(text_column).rlike(CUE), F.col(text_column))
    folder = F.regexp_extract(path_column, r"^(.*)/[^/]*$", 1)
    own = files.select(*columns, match(cued).alias("_own"), folder.alias("_folder"))

    name = F.regexp_extract(path_column, r"([^/]*)$", 1)
    stated = (own.where(name.rlike(LICENSE_FILE) & F.col("_own.license").isNotNull())
              .groupBy(F.col("_folder").alias("_above"))
              .agg(F.min(F.struct((-F.col("_own.similarity")).alias("order"), F.col(path_column).alias("path"),
                                  F.col("_own.license").alias("license"))).alias("_stated")))
    steps = F.split("_folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("_above")))
    nearest = (files.select(folder.alias("_folder")).where("_folder is not null").distinct()
               .select("_folder", F.inline(above)).join(stated, "_above")
               .groupBy("_folder").agg(F.max_by("_stated", "depth").alias("_inherited")))
    inherits = F.col("_own.license").isNull()
    return own.join(nearest, "_folder", "left").select(
        *columns, F.coalesce("_own.license", "_inherited.license").alias("license"),
        F.when(inherits, -F.col("_inherited.order")).otherwise(F.col("_own.similarity")).alias("similarity"),
        F.when(inherits, F.col("_inherited.path")).alias("license_path"))
