"""Dropping lines that recur across documents, such as notices and menus.

The lines seen so far are kept as sorted runs: tables of line hashes, bucketed and
sorted by hash, with the number of documents that hold each line and the largest
of their ids.  A new batch of documents is merge-joined with the runs; what they
already settle is left out, and the rest becomes a run of its own.  When a level
holds ``fan_out`` runs they are merged into one run of the next level, so a batch
meets few runs however many came before.  Batches that come newest first settle
most lines early.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.exact_dedup import fold_ascii

WHITE = " \t\n\x0b\f\r"
#: A line in more than 1/HOT_SHARE of all (line, document) pairs is joined apart; there are fewer than HOT_SHARE of them.
HOT_SHARE = 200


class LineRuns:
    """Levelled runs of ``(line, docs, last)``; ``drop`` removes the tables that this object wrote."""

    def __init__(self, spark: SparkSession, min_docs: int, fan_out: int = 3):
        self.spark, self.min_docs, self.fan_out = spark, min_docs, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.name = f"line_run_{uuid.uuid4().hex}"
        self.written = 0
        self.levels: list[list[str]] = [[]]

    def _write(self, run: DataFrame) -> str:
        table = f"{self.name}_{self.written}"
        self.written += 1
        run.write.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(table)
        return table

    def _merged(self, tables: list[str]) -> DataFrame:
        merged = self.spark.table(tables[0])
        for table in tables[1:]:
            run = self.spark.table(table).select(*[F.col(c).alias(f"_{c}") for c in ("line", "docs", "last")]).hint("merge")
            merged = merged.join(run, F.col("line") == F.col("_line"), "full_outer").select(
                F.coalesce("line", "_line").alias("line"), (F.coalesce("docs", F.lit(0)) + F.coalesce("_docs", F.lit(0))).alias("docs"),
                F.greatest("last", "_last").alias("last"))
        return merged

    def add(self, batch: DataFrame) -> None:
        """Add a batch's ``(line, id)`` pairs, each once; no document may come in two batches."""
        new = batch.groupBy("line").agg(F.count(F.lit(1)).alias("docs"), F.max("id").alias("last"))
        for table in [t for level in self.levels for t in level]:
            run = self.spark.table(table).where(F.col("docs") >= self.min_docs).select("line", F.col("last").alias("_last"))
            settled = F.coalesce(F.col("_last") >= F.col("last"), F.col("last").isNull())
            new = new.join(run.hint("merge").alias("run"), (new["line"] == F.col("run.line")) & settled, "left_anti")
        self.levels[0].append(self._write(new))
        for number, level in enumerate(self.levels):
            if len(level) >= self.fan_out:
                if number + 1 == len(self.levels):
                    self.levels.append([])
                self.levels[number + 1].append(self._write(self._merged(level)))
                self._remove(level)
                self.levels[number] = []

    def frequent(self) -> DataFrame:
        """``(line, docs, last)`` of lines in at least ``min_docs`` documents; ``docs`` may count too few beyond that."""
        return self._merged([t for level in self.levels for t in level]).where(F.col("docs") >= self.min_docs)

    def _remove(self, tables: list[str]) -> None:
        for table in tables:
            self.spark.sql(f"DROP TABLE {table}")

    def drop(self) -> None:
        self._remove([t for level in self.levels for t in level])
        self.levels = [[]]


def line_hashes(text: Column, min_chars: int) -> Column:
    """Position and hash of each line with at least ``min_chars`` characters between white space, A-Z in lower case."""
    lines = F.transform(F.split(fold_ascii(text), "\n", -1), lambda line, at: F.struct(at.alias("at"), F.trim(line, F.lit(WHITE)).alias("line")))
    return F.transform(F.filter(lines, lambda x: F.length(x["line"]) >= min_chars), lambda x: F.struct(x["at"], F.md5(x["line"]).alias("line")))


def without_lines(text: Column, dropped: Column) -> Column:
    """The text without the lines at the positions ``dropped``, a sorted array."""
    lines = F.split(text, "\n", -1)
    ends = F.concat(dropped, F.array(F.size(lines)))
    stretches = F.zip_with(F.concat(F.array(F.lit(-1)), dropped), ends, lambda before, end: F.slice(lines, before + 2, end - before - 1))
    return F.array_join(F.flatten(stretches), "\n")


def drop_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_chars: int = 40,
                        min_docs: int = 5, batches: int = 6) -> DataFrame:
    """The documents without lines that others repeat, with ``n_lines`` (before) and ``n_dropped``.

    Lines of at least ``min_chars`` characters that ``min_docs`` documents hold, compared
    without white space at their ends and with A-Z lower-cased, stay only in the
    document with the largest id.  Ids are whole numbers; a null id counts as smaller
    than all others.  Rows that repeat an id count one by one and keep or lose a line
    together.  A null text stays null and counts as one empty line.  Own columns
    named ``n_lines`` or ``n_dropped`` are replaced.
    """
    own = docs.select(*[F.col(c).alias(f"own_{c}") for c in docs.columns])
    ident, text = F.col(f"own_{id_column}"), F.coalesce(F.col(f"own_{text_column}"), F.lit(""))
    hashed = own.select(ident.alias("id"), F.xxhash64(text).alias("content"), line_hashes(text, min_chars).alias("lines")).where(
        F.size("lines") > 0).checkpoint()

    steps = [1 - i / batches for i in range(1, batches)]
    edges = sorted({e for e in hashed.agg(F.percentile_approx("id", steps, 1000)).first()[0] or []}, reverse=True)
    number = F.size(F.filter(F.array(*[F.lit(e) for e in edges]), lambda e: e >= F.coalesce(F.col("id"), e))) if edges else F.lit(0)
    runs = LineRuns(docs.sparkSession, min_docs)
    for batch in range(len(edges) + 1):
        runs.add(hashed.where(number == batch).select("id", F.explode(F.array_distinct(F.col("lines.line"))).alias("line")))
    frequent = runs.frequent().checkpoint()
    runs.drop()

    pairs = frequent.agg(F.sum("docs")).first()[0] or 0
    hot = frequent.where(F.col("docs") * HOT_SHARE > pairs).select("line", F.struct("last").alias("hot"))
    rest = frequent.where(F.col("docs") * HOT_SHARE <= pairs).select("line", "last")
    held = hashed.select("id", "content", F.explode("lines").alias("x")).select("id", "content", "x.*").join(F.broadcast(hot), "line", "left")
    lost = (held.where(F.col("hot").isNotNull()).select("id", "content", "at", "hot.last")
            .unionAll(held.where(F.col("hot").isNull()).join(rest, "line").select("id", "content", "at", "last"))
            .where(~F.col("id").eqNullSafe(F.col("last"))))
    places = lost.groupBy("id", "content").agg(F.sort_array(F.collect_set("at")).alias("dropped"))

    joined = own.withColumn("_content", F.xxhash64(text)).join(places, ident.eqNullSafe(F.col("id")) & (F.col("_content") == F.col("content")), "left")
    kept = F.when(F.col("dropped").isNull(), F.col(f"own_{text_column}")).otherwise(without_lines(text, F.col("dropped")))
    return joined.select(*[(kept if c == text_column else F.col(f"own_{c}")).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
                         F.size(F.split(text, "\n", -1)).cast("bigint").alias("n_lines"),
                         F.coalesce(F.size("dropped"), F.lit(0)).cast("bigint").alias("n_dropped"))
