"""One record per game and platform, where the listings write its title in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.keys import key_encoding
from tessera.functions.measures import exact_sum, exact, round_half_away
from tessera.operators.dedup import asc, best_row_struct
from tessera.plans.silver import silver_ranking
from tessera.sources.tables import Warehouse

# Unicode's white space: controls, blanks of every width, line and paragraph separators.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
GAME_COLUMNS = ("title", "platform_code", "platform", "genre", "publisher", "critic_score", "total_sales")


def with_game_key(silver: DataFrame) -> DataFrame:
    """Silver with ``game_key``: equal for titles on one platform that differ only in letter case and white space.

    Rows without a title or platform have a key of their own.
    """
    folded = F.regexp_replace(F.lower("title"), WHITE_SPACE, "")
    return silver.withColumn("game_key", F.when((folded != "") & F.col("platform").isNotNull(), key_encoding(F.lit("game"), "platform", folded))
                             .otherwise(key_encoding(F.lit("row"), "title", "platform_code")))


def merge_games(silver: DataFrame) -> DataFrame:
    """One row per game with the values of its best listing, the number of variants and the others' sales."""
    keyed = with_game_key(silver)
    ranking = (*silver_ranking(), asc("title"), asc("platform_code"))
    games = keyed.groupBy("game_key").agg(F.min(best_row_struct(keyed, ranking, GAME_COLUMNS)).alias("b"),
                                          F.count(F.lit(1)).alias("variants"), exact_sum("total_sales").alias("s"))
    zero = F.lit(0).cast("decimal(24,6)")
    return games.select("game_key", *[F.col(f"b.{c}").alias(c) for c in GAME_COLUMNS], "variants",
                        round_half_away(F.coalesce("s", zero) - F.coalesce(exact("b.total_sales"), zero), 2).alias("repeated_sales"))


def build_game_master(silver: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write the merged games, and for each silver listing the game it went to; return the games."""
    games = warehouse.overwrite(merge_games(silver), "gold", "game_master")
    chosen = games.select("game_key", F.col("title").alias("game_title"), F.col("platform_code").alias("game_platform_code"))
    members = with_game_key(silver).select("title", "platform_code", "game_key").join(chosen, "game_key").drop("game_key")
    warehouse.overwrite(members, "gold", "game_master_members")
    return games.drop("game_key")
