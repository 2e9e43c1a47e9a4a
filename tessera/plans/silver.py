"""Silver: cleansed, typed listings with one best row per (title, platform code)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.cleansing import (
    approximate_date_flag,
    generic_category_flag,
    non_negative,
    normalize_text,
    null_outside,
    null_sentinels,
    parse_date,
    placeholder_flag,
    strict_number,
)
from tessera.operators.dedup import Rank, asc, desc, keep_best
from tessera.operators.lookup import canonicalize, lookup_table
from tessera.plans.schema import (
    CLEAN_COLUMNS,
    FALLBACK_FAMILY,
    GENERIC_GENRES,
    LINEAGE_COLUMNS,
    LISTING_KEY,
    MISSING_SENTINELS,
    PLACEHOLDER_SUFFIX,
    PLATFORM_RULE_NOTE,
    SALES_MEASURES,
    SCORE_RANGE,
    SILVER_COLUMNS,
)


def cleanse_listings(bronze: DataFrame) -> DataFrame:
    """Type and standardize every bronze row; no row is dropped or merged.

    Numbers are parsed once in a first projection and range-checked in a
    second, so each raw value goes through the number pattern a single time.
    """
    low, high = SCORE_RANGE
    parsed = bronze.select(
        normalize_text("title").alias("title"),
        null_sentinels("developer", MISSING_SENTINELS).alias("developer"),
        normalize_text("console").alias("platform_code"),
        normalize_text("genre").alias("genre"),
        null_sentinels("publisher", MISSING_SENTINELS).alias("publisher"),
        strict_number("critic_score").alias("critic_score"),
        *[strict_number(m).alias(m) for m in SALES_MEASURES],
        parse_date("release_date").alias("release_date"),
        parse_date("last_update").alias("last_update"),
        normalize_text("img").alias("image"),
        *LINEAGE_COLUMNS,
    )
    return parsed.withColumns({
        "critic_score": null_outside("critic_score", low, high),
        **{m: non_negative(m) for m in SALES_MEASURES},
    })


def silver_ranking() -> tuple[Rank, ...]:
    """The silver ranking terms, best first.

    Has sales, has a score, higher sales, higher score, later update, then the
    remaining columns ascending, so ties are broken the same way on every run
    and partitioning.  NULLs always rank last.
    """
    return (
        desc(F.col("total_sales").isNotNull()),
        desc(F.col("critic_score").isNotNull()),
        desc("total_sales"),
        desc("critic_score"),
        desc("last_update"),
        asc("image"),
        asc("genre"),
        asc("publisher"),
        asc("developer"),
        asc("na_sales"),
        asc("jp_sales"),
        asc("pal_sales"),
        asc("other_sales"),
        asc("release_date"),
        asc("file_id"),
    )


def best_listings(cleansed: DataFrame) -> DataFrame:
    """One whole cleansed row per (title, platform_code) by the silver ranking."""
    return keep_best(cleansed, LISTING_KEY, silver_ranking(), columns=CLEAN_COLUMNS)


def platform_lookup(platform_codes: DataFrame, note: str = PLATFORM_RULE_NOTE) -> DataFrame:
    """The platform lookup silver joins: code, platform, family and a constant rule note.

    Refuses a code present twice, which would multiply silver rows.
    """
    return lookup_table(platform_codes, "platform_code", ["platform", "platform_family"],
                        note_column="rule", note=note)


def enrich_listings(best: DataFrame, platforms: DataFrame, publisher_groups: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Add canonical platform, family, publisher group and the quality flags; columns in ``keep`` stay too."""
    with_platform = canonicalize(
        best,
        platforms.select("platform_code", "platform", "platform_family"),
        on="platform_code",
        values={
            "platform": F.coalesce(F.col("lk_platform"), F.col("platform_code")),
            "platform_family": F.coalesce(F.col("lk_platform_family"), F.lit(FALLBACK_FAMILY)),
        },
    )
    with_group = canonicalize(
        with_platform,
        publisher_groups.select("publisher", "publisher_group"),
        on="publisher",
        values={"publisher_group": F.coalesce(F.col("lk_publisher_group"), F.col("publisher"))},
    )
    flagged = with_group.withColumns(
        {
            "has_sales": F.col("total_sales").isNotNull(),
            "has_score": F.col("critic_score").isNotNull(),
            "release_year": F.year("release_date").cast("int"),
            "is_approximate_date": approximate_date_flag("release_date"),
            "is_generic_genre": generic_category_flag("genre", GENERIC_GENRES),
            "is_placeholder_image": placeholder_flag("image", PLACEHOLDER_SUFFIX),
        }
    )
    return flagged.select(*SILVER_COLUMNS, *keep)


#: Lineage texts, which are the same on all rows of a file.
FILE_TEXTS = tuple(c for c in LINEAGE_COLUMNS if c not in ("file_id", "loaded_at"))


def best_listings_of_files(cleansed: DataFrame) -> DataFrame:
    """As ``best_listings``, for rows of few files: a hash stands for a file's lineage texts while rows are sorted and moved."""
    coded = cleansed.withColumns({
        "_lineage": F.xxhash64(*[F.coalesce(c, F.lit("\0")) for c in FILE_TEXTS]),
        # Files without an id are told apart by name.
        "_unlisted": F.when(F.col("file_id").isNull(), F.col("source_file")),
    })
    carried = [c for c in CLEAN_COLUMNS if c not in FILE_TEXTS]
    best = keep_best(coded, LISTING_KEY, silver_ranking(), columns=["_unlisted", "_lineage", *carried])
    files = coded.select("_lineage", *FILE_TEXTS).distinct()
    return best.join(F.broadcast(files), "_lineage").select(*CLEAN_COLUMNS)


def build_silver(cleansed: DataFrame, platforms: DataFrame, publisher_groups: DataFrame) -> DataFrame:
    """Deduplicate cleansed rows, then enrich the survivors."""
    return enrich_listings(best_listings_of_files(cleansed), platforms, publisher_groups)


def merge_into_silver(silver: DataFrame, cleansed_batch: DataFrame, platforms: DataFrame,
                      publisher_groups: DataFrame) -> DataFrame:
    """Silver after merging a batch of cleansed rows: per key, the best of old and new.

    Because the ranking is total, the result equals silver rebuilt from all
    rows seen so far, whatever the batch sizes or order, and merging the same
    batch twice changes nothing.
    """
    old = silver.select(*CLEAN_COLUMNS)
    merged = best_listings(old.unionByName(cleansed_batch.select(*CLEAN_COLUMNS)))
    return enrich_listings(merged, platforms, publisher_groups)


FILLED_COLUMNS = ("genre", "publisher", "developer", "critic_score", "release_date")


def fill_gaps(silver: DataFrame, cleansed: DataFrame) -> DataFrame:
    """Silver's rows with gaps filled from the listing's other rows, and how many were.

    Each column takes the value with the latest update, then the highest file id, then the smallest
    value, so values may come from different rows.  All are found in one aggregation.  Rows without
    a title or platform code mix different games and are never filled.
    """
    named = cleansed.where("title <> '' and platform_code is not null")
    found = named.groupBy(*LISTING_KEY).agg(*[
        F.min(F.when(F.col(c).cast("string") != "", F.struct(
            F.col("last_update").isNull(), -F.unix_date("last_update"), F.col("file_id").isNull(), -F.col("file_id"), F.col(c).alias("value")))).alias(f"_{c}")
        for c in FILLED_COLUMNS])
    filled = [F.when(F.col(c).isNull() & F.col(f"_{c}").isNotNull(), 1).otherwise(0) for c in FILLED_COLUMNS]
    return silver.join(found, list(LISTING_KEY), "left").select(
        *LISTING_KEY, *[F.coalesce(c, F.col(f"_{c}.value")).alias(c) for c in FILLED_COLUMNS], sum(filled[1:], filled[0]).alias("filled_values"))
