"""A catalogue of the gold tables: what every column means and holds."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.schema import GOLD_TABLES, SALES_MEASURES

#: Numbers whose value range means something; keys and flags have none.
RANGED_NUMBERS = (*SALES_MEASURES, "critic_score", "year_id")

#: What each column means, wherever it appears.
MEANINGS = {
    "sale_id": "Key of the listing: one title on one platform code",
    "title_id": "Key of the title",
    "platform_id": "Key of the platform code",
    "genre_id": "Key of the genre",
    "publisher_id": "Key of the publisher; empty where the publisher is unknown",
    "year_id": "Calendar year of the release",
    "title": "Name of the game, with surplus blanks removed",
    "developer": "Studio that made the game; the first by name where listings disagree",
    "platform_code": "Platform code as the sources write it",
    "platform": "Full name of the platform",
    "platform_family": "Manufacturer or group that the platform belongs to",
    "genre": "Genre as the sources name it",
    "is_generic_genre": "Whether the genre is a catch-all that says little about the game",
    "publisher": "Company that published the game",
    "publisher_group": "Company group that the publisher belongs to",
    "decade": "Decade of the release year",
    "in_sales_window": "Whether the year lies in the period that sales figures cover",
    "total_sales": "Copies sold worldwide, in millions",
    "na_sales": "Copies sold in North America, in millions",
    "jp_sales": "Copies sold in Japan, in millions",
    "pal_sales": "Copies sold in Europe, Australia and other PAL regions, in millions",
    "other_sales": "Copies sold in the rest of the world, in millions",
    "critic_score": "Critics' score from 0 to 10",
    "has_sales": "Whether worldwide sales are known",
    "has_score": "Whether a critics' score is known",
    "is_approximate_date": "Whether the release date only stands for its year",
    "is_placeholder_image": "Whether the cover image is the source's stand-in picture",
    "loaded_at": "When the listing's export file was loaded",
    "checksum": "SHA-256 that the sender declared for the listing's export file",
}


def column_facts(table: DataFrame) -> DataFrame:
    """Per column position: NULLs, exact distinct values, and the ranges of texts and of ``RANGED_NUMBERS``.

    All columns are counted in one scan.  Equal values are counted together before they are shuffled,
    so a value that fills most of a column costs no more than a rare one.
    """
    def cell(position: int, name: str, kind: str):
        # Adding zero turns a negative zero into the zero that it equals.
        value = F.col(name) + F.lit(0.0) if kind == "double" else F.col(name)
        return F.struct(F.lit(position).alias("position"), value.cast("string").alias("value"))

    kinds = dict(table.dtypes)
    values = (table.select(F.inline(F.array(*[cell(i, n, k) for i, (n, k) in enumerate(table.dtypes, 1)])))
              .groupBy("position", "value").agg(F.count(F.lit(1)).alias("n")))
    texts = [i for i, k in enumerate(kinds.values(), 1) if k == "string"]
    numbers = [i for i, n in enumerate(kinds, 1) if n in RANGED_NUMBERS]
    text = F.when(F.col("position").isin(texts), F.col("value"))
    number = F.when(F.col("position").isin(numbers), F.col("value")).try_cast("double")
    return values.groupBy("position").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"), F.count("value").alias("distinct_values"),
        F.min(text).alias("min_text"), F.max(text).alias("max_text"), F.min(number).alias("min_number"), F.max(number).alias("max_number"))


def gold_catalog(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per gold table and column: type, meaning, gaps, distinct values and range.  Empty tables have their columns too."""
    fields = [(t, i, name, kind, MEANINGS[name]) for t in GOLD_TABLES for i, (name, kind) in enumerate(tables[t].dtypes, 1)]
    listed = spark.createDataFrame(fields, "table_name string, position int, column_name string, data_type string, description string")
    facts = None
    for name in GOLD_TABLES:
        found = column_facts(tables[name]).withColumn("table_name", F.lit(name))
        facts = found if facts is None else facts.unionByName(found)
    zero = F.lit(0).cast("bigint")
    return listed.join(facts, ["table_name", "position"], "left").select(
        *listed.columns, F.coalesce("null_count", zero).alias("null_count"), F.coalesce("distinct_values", zero).alias("distinct_values"),
        "min_text", "max_text", "min_number", "max_number").orderBy("table_name", "position")
