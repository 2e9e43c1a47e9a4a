"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is measured in words and handed out in equal blocks.  Each source's
target says how many words it should give; blocks go to sources by the highest
quotients ``target / (2 * blocks + 1)``, and each source's blocks go to its shards
in the same way.  Every shard lines its documents up in a seeded order, repeats
that line as often as needed, and gives its first blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
#: A source is divided into shards of this many documents, or of 1/MOST_SHARDS of the corpus if that is more.
SHARD_DOCUMENTS = 1000
MOST_SHARDS = 512


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights=WEIGHTS, most_repeats: int = 3) -> DataFrame:
    """``(source, rows, source_size, target)``: how many words each source should give.

    Sources in code point order, null last, take the weights in turn and share
    the corpus's total size by them.  A target stops at ``most_repeats`` times its
    source's size and the rest is shared again by weight.  That ends with one
    share per weight for all sources below their limit, found here in one pass:
    in the order of limit per weight, a source is limited exactly if the share
    left to it and those after it exceeds its limit.
    """
    totals = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("source_size"))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limited = totals.withColumn("weight", weight).withColumn("limit", F.col("source_size") * most_repeats)
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    share = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0)))
             / F.sum("weight").over(rest))
    shared = limited.withColumn("_share", share).withColumn("_open", F.col("_share") * F.col("weight") <= F.col("limit"))
    final = F.max(F.when(F.col("_open"), F.col("_share"))).over(everything)
    return shared.select("source", "rows", "source_size", F.when(
        F.col("_open"), F.col("weight") * final).otherwise(F.col("limit")).cast("double").alias("target"))


def apportion(parties: DataFrame, votes: str, seats: str, group: list[str]) -> DataFrame:
    """The parties with a column ``won``: their seats by the Sainte-Laguë method within each group.

    ``seats`` is a column with the number of seats of the party's group.  With n
    parties, rounding ``votes / price`` at a price a little above or below the
    average brackets the result, so only about two seats per party are ranked by
    their quotients, never all seats.
    """
    whole = Window.partitionBy(*group)
    parties = (parties.withColumn("_n", F.count(F.lit(1)).over(whole)).withColumn("_votes", F.sum(votes).over(whole))
               .withColumn("_fair", F.when(F.col("_votes") > 0, F.col(votes) * F.col(seats) / F.col("_votes")).otherwise(0.0)))
    slack = F.col("_n") / 2 + 1
    low = F.floor(F.col("_fair") * F.col(seats) / (F.col(seats) + slack * 2) + 0.5 - 1e-9)
    high = F.floor(F.col("_fair") * (F.col(seats) + slack * 2) / F.greatest(F.col(seats), F.lit(1)) + 0.5) + 1
    parties = parties.withColumn("_sure", F.greatest(low, F.lit(0))).withColumn("_high", F.when(F.col("_fair") > 0, high).otherwise(0))
    open_seats = F.when(F.col("_high") > F.col("_sure"), F.sequence("_sure", F.col("_high") - 1)).otherwise(F.array())
    keys = [c for c in parties.columns if not c.startswith("_")]
    contest = parties.withColumn("_left", F.col(seats) - F.sum("_sure").over(whole)).select(
        *keys, "_sure", "_left", F.explode_outer(open_seats).alias("_seat"))
    quotient = F.col(votes) / (2 * F.col("_seat") + 1)
    ranked = contest.withColumn("_rank", F.when(F.col("_seat").isNotNull(), F.row_number().over(
        whole.orderBy(quotient.desc_nulls_last(), *[F.col(k).asc_nulls_last() for k in keys]))))
    return ranked.groupBy(*keys).agg((F.max("_sure") + F.count(F.when(
        F.col("_rank") <= F.col("_left"), 1))).alias("won"))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights=WEIGHTS, block_words: int = 128, most_repeats: int = 3, seed: int = 7,
                whole_rows: bool = False) -> DataFrame:
    """``(id, size, source_size, target, taken)``: how many of each document's words the mix takes.

    ``taken`` counts repeats: twice the size means two whole copies.  Only the
    document at the end of a shard's last block is taken in part.  Documents
    without words give none; the null source is a source of its own; rows that
    repeat an id each count.  The same rows, seed and weights give the same mix.
    With ``whole_rows`` each document's own row comes along as a struct ``row``.
    """
    measured = docs.select(F.col(id_column).alias("_id"), F.col(source_column).alias("source"), count_words(F.col(text_column)).alias("size"),
                           F.xxhash64(text_column).alias("_content"), F.struct(*docs.columns).alias("row"))
    sizes = measured.drop("row").checkpoint()
    targets = source_targets(sizes, weights, most_repeats)
    all_rows = Window.partitionBy()
    blocks = F.round(F.sum("target").over(all_rows) / block_words).cast("bigint")
    quotas = apportion(targets.withColumn("_all", F.sum("rows").over(all_rows)).withColumn("blocks", blocks).withColumn(
        "shards", F.ceil(F.col("rows") / F.greatest(F.lit(SHARD_DOCUMENTS), F.col("_all") / MOST_SHARDS))).drop("_all"),
        "target", "blocks", []).drop("blocks").checkpoint()

    named = F.broadcast(quotas.withColumnRenamed("source", "_source"))

    def deal(rows: DataFrame) -> DataFrame:
        return rows.join(named, F.col("source").eqNullSafe(F.col("_source"))).withColumn(
            "shard", F.pmod(F.xxhash64(F.lit(seed + 1), "_id", "_content"), F.col("shards")))

    order = F.xxhash64(F.lit(seed), "_id", "_content")
    shards = deal(sizes).groupBy("source", "shard").agg(F.sum("size").cast("double").alias("votes"), F.max("won").alias("seats"))
    won = apportion(shards, "votes", "seats", ["source"]).select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), F.col("won").alias("_blocks"),
        F.col("votes").cast("bigint").alias("_line"))
    line = Window.partitionBy("source", "shard").orderBy(order, "_id", "size", "_content")
    placed = deal(measured if whole_rows else sizes).withColumn("_end", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    given = F.least(F.col("_blocks") * block_words, F.col("_line") * most_repeats)
    rounds = F.when(F.col("_line") > 0, F.floor(given / F.col("_line"))).otherwise(0)
    partial = F.greatest(F.lit(0), F.least(F.col("size"), given - rounds * F.col("_line") - F.col("_end") + F.col("size")))
    return (placed.drop("_source").join(F.broadcast(won), F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard")))
            .select(F.col("_id").alias(id_column), "size", "source_size", "target",
                    (rounds * F.col("size") + partial).cast("bigint").alias("taken"), *["row"] * whole_rows))


def take_mix(docs: DataFrame, text_column: str = "text", **settings) -> DataFrame:
    """The documents as ``mix_sources`` takes them with the same settings, with their own columns.

    A document taken n times over comes n times; the part beyond whole copies is
    its first words, up to the white space before the next.  Other columns stay as they are.
    Each row gives its own words, also where ids are null or repeated.
    """
    mix = mix_sources(docs, text_column=text_column, whole_rows=True, **settings).where("taken > 0")
    whole, rest = F.floor(F.col("taken") / F.col("size")), F.col("taken") % F.col("size")
    parts = F.concat(F.array_repeat(F.lit(0).cast("bigint"), whole.cast("int")), F.when(rest > 0, F.array(rest)).otherwise(F.array()))
    spread = mix.select("row", F.explode(parts).alias("part"))
    full = F.col("row")[text_column]
    words = F.regexp_extract_all(full, F.lit(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+"), F.lit(0))
    text = F.when(F.col("part") > 0, F.array_join(F.slice(words, F.lit(1), F.col("part").cast("int")), "")).otherwise(full)
    return spread.select(*[(text if c == text_column else F.col("row")[c]).alias(c) for c in docs.columns])
