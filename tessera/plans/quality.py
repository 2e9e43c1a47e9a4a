"""Data-quality checks of the sales mart: rule hits, duplicates, conflicts, manifests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.cleansing import is_plain_number, is_sentinel, parse_date, strict_number
from tessera.functions.measures import exact, round_ratio
from tessera.operators.profile import null_profile, reconcile_layers
from tessera.plans.schema import CLEAN_LISTING_COLUMNS, LISTING_KEY, MISSING_SENTINELS, SALES_MEASURES, SILVER_COLUMNS


def rule_hits(bronze: DataFrame) -> list[tuple[str, str, Column]]:
    """Every (raw column, rule, condition) where a rule turns a present raw value into NULL.

    Each value counts under one rule at most.
    """
    hits: list[tuple[str, str, Column]] = []
    score = F.col("critic_score")
    hits.append(("critic_score", "not_numeric", score.isNotNull() & ~is_plain_number(score)))
    hits.append(("critic_score", "out_of_range", ~strict_number(score).between(0.0, 10.0)))
    for m in SALES_MEASURES:
        raw = F.col(m)
        hits.append((m, "not_numeric", raw.isNotNull() & ~is_plain_number(raw)))
        hits.append((m, "negative", strict_number(raw) < 0))
    for d in ("release_date", "last_update"):
        raw = F.col(d)
        hits.append((d, "bad_date", raw.isNotNull() & parse_date(raw).isNull()))
    for t in ("publisher", "developer"):
        raw = F.col(t)
        hits.append((t, "unknown", raw.isNotNull() & is_sentinel(raw, MISSING_SENTINELS)))
    return hits


def rule_violation_counts(bronze: DataFrame, by_file: bool = False) -> DataFrame:
    """Rows per (raw column, rule) whose value the cleansing rules turned into NULL.

    One scan with one conditional count per (column, rule), aggregated on the
    map side; only combinations with at least one hit are returned.
    ``by_file=True`` keeps a row per file as well.
    """
    hits = rule_hits(bronze)
    aggs = [F.count_if(F.coalesce(cond, F.lit(False))).alias(f"_h{i}") for i, (_, _, cond) in enumerate(hits)]
    grouped = bronze.groupBy("file_id").agg(*aggs) if by_file else bronze.agg(*aggs)
    keep = ["file_id"] if by_file else []
    stacked = grouped.select(
        *keep,
        F.explode(F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"), F.col(f"_h{i}").alias("rows"))
            for i, (col, rule, _) in enumerate(hits)
        ])).alias("h"),
    )
    return stacked.select(*keep, "h.column_name", "h.rule", F.col("h.rows").cast("bigint").alias("rows")).where(
        F.col("rows") > 0
    )


def duplicate_key_report(cleansed: DataFrame) -> DataFrame:
    """Listing keys arriving more than once: rows, exact repeats and files.

    A key's rows are told apart by 128 bits of hashes, so that no row is moved or sorted whole.
    """
    values = [v for c in CLEAN_LISTING_COLUMNS if c not in LISTING_KEY for v in (F.col(c), F.col(c).isNull())]
    listing = F.struct(*[F.xxhash64(F.lit(seed), *values) for seed in (0, 1)])
    agg = cleansed.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_distinct(listing).cast("bigint").alias("_distinct"),
        F.count_distinct("file_id").cast("bigint").alias("files"),
    )
    return agg.where(F.col("rows") > 1).select(
        *LISTING_KEY, "rows", (F.col("rows") - F.col("_distinct")).alias("exact_repeats"), "files"
    )


def conflicting_title_attributes(silver: DataFrame) -> DataFrame:
    """Titles whose platform listings disagree on developer or genre, and the developer kept."""
    agg = silver.where(F.col("title").isNotNull()).groupBy("title").agg(
        F.count_distinct("developer").cast("bigint").alias("developers"),
        F.count_distinct("genre").cast("bigint").alias("genres"),
        F.min("developer").alias("chosen_developer"),
    )
    return agg.where((F.col("developers") > 1) | (F.col("genres") > 1))


def unmapped_platform_codes(cleansed: DataFrame, silver: DataFrame, platform_codes: DataFrame) -> DataFrame:
    """Cleaned platform codes with no exact match in the lookup, with cleansed and silver rows."""
    mapped = platform_codes.select(F.col("platform_code").alias("_code"))

    def counts(df: DataFrame, name: str) -> DataFrame:
        rows = df.select("platform_code").where(F.col("platform_code").isNotNull())
        unmapped = rows.join(mapped, F.col("platform_code") == F.col("_code"), "left_anti")
        return unmapped.groupBy("platform_code").agg(F.count(F.lit(1)).cast("bigint").alias(name))

    return counts(cleansed, "cleansed_rows").join(counts(silver, "silver_rows"), "platform_code", "left") \
        .select("platform_code", "cleansed_rows", F.coalesce("silver_rows", F.lit(0)).cast("bigint")
                .alias("silver_rows"))


def layer_reconciliation(bronze: DataFrame, silver: DataFrame) -> DataFrame:
    """Bronze rows in, silver rows out, rows removed, and silver counts of key flags."""
    return reconcile_layers(bronze, silver, {
        "with_sales": F.col("has_sales"),
        "with_score": F.col("has_score"),
        "approximate_dates": F.col("is_approximate_date"),
        "null_publishers": F.col("publisher").isNull(),
    })


def silver_null_profile(silver: DataFrame) -> DataFrame:
    """NULL count and percentage of every silver column."""
    return null_profile(silver, SILVER_COLUMNS)


def top_null_columns(profile: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` columns with the most NULLs, ranked."""
    from tessera.operators.ranking import top_k

    order = [F.col("null_pct").desc_nulls_last(), F.col("null_count").desc(), F.col("column_name").asc()]
    return top_k(profile, order, k).select(F.col("rank").cast("int"), "column_name", "null_count", "null_pct")


def manifest_validation(manifest: DataFrame, listings: DataFrame) -> DataFrame:
    """Each manifest entry against the rows that arrived, plus files missing from the manifest."""
    arrived = listings.groupBy("file_id").agg(F.count(F.lit(1)).cast("bigint").alias("arrived"))
    entries = manifest.select("file_id", "file_name", "declared_rows", "declared_sha256",
                              F.lit(True).alias("_listed"))
    joined = entries.join(arrived, "file_id", "full")
    arrived_rows = F.coalesce(F.col("arrived"), F.lit(0)).cast("bigint")
    status = (
        F.when(F.col("_listed").isNull(), F.lit("unlisted"))
        .when(arrived_rows == 0, F.lit("missing"))
        .when(F.col("declared_rows").isNotNull() & (F.col("declared_rows") != arrived_rows),
              F.lit("row_count_mismatch"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "file_id", "file_name", F.col("declared_rows").cast("bigint"),
        arrived_rows.alias("arrived_rows"),
        (F.col("declared_rows") == arrived_rows).alias("rows_declared_match"),
        F.coalesce(F.col("declared_sha256").isNotNull() & F.col("_listed"), F.lit(False)).alias("has_checksum"),
        status.alias("status"),
    )


def lineage_summary(bronze: DataFrame) -> DataFrame:
    """Files and rows supplied by each (source, licence, collection method)."""
    return bronze.groupBy("source_name", "license", "collection_method").agg(
        F.count_distinct("file_id").cast("bigint").alias("files"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    )


def checksum_report(checksums: DataFrame, manifest: DataFrame) -> DataFrame:
    """Each file's measured SHA-256 and size against the checksum its sender declared."""
    declared = manifest.select(F.col("file_name").alias("_name"), "declared_sha256")
    joined = checksums.join(declared, F.col("file_name") == F.col("_name"), "left")
    return joined.select(
        "file_name", "size_bytes", "sha256", "declared_sha256",
        F.when(F.col("declared_sha256").isNotNull(),
               F.lower("sha256") == F.lower("declared_sha256")).alias("checksum_match"),
    )


def duplicate_value_drift(cleansed: DataFrame) -> DataFrame:
    """How far sales and scores spread across the copies of each listing that arrives more than once."""
    measures = {"sales": "total_sales", "score": "critic_score"}
    found = cleansed.groupBy(*LISTING_KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        *[F.count_distinct(c).alias(f"{name}_values") for name, c in measures.items()],
        *[(F.max(exact(c)) - F.min(exact(c))).cast("double").alias(f"{name}_spread") for name, c in measures.items()])
    return found.where("copies > 1").select(*LISTING_KEY, "copies", "sales_values", "sales_spread", "score_values", "score_spread")


def source_revision_ranking(cleansed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Sources ranked by how often a delivery changes a listing's sales or score against the one before it.

    A delivery is a file's best row for a listing.  Only its sales and score matter here, and the ranking
    of rows starts with them, so the largest of these four values per listing and file is enough.
    """
    best = cleansed.where("title <> '' and platform_code is not null").groupBy(*LISTING_KEY, "file_id").agg(
        F.max(F.struct(F.col("total_sales").isNotNull(), F.col("critic_score").isNotNull(), "total_sales", "critic_score")).alias("b"))
    files = manifest.select("file_id", "source_name", "snapshot_date", "received_at")
    order = Window.partitionBy(*LISTING_KEY).orderBy(*[F.asc_nulls_last(c) for c in ("snapshot_date", "received_at", "file_id")])
    steps = best.join(files, "file_id").select("source_name", *[part for name, c in (("sales", "total_sales"), ("scores", "critic_score")) for part in (
        exact(f"b.{c}").alias(name), F.lag(exact(f"b.{c}")).over(order).alias(f"last_{name}"))])
    changes = {name: F.abs(F.col(name) - F.col(f"last_{name}")) for name in ("sales", "scores")}
    counts = steps.groupBy("source_name").agg(
        *[F.count(c).alias(f"{name}_compared") for name, c in changes.items()],
        *[F.count_if(c > 0).alias(f"{name}_revised") for name, c in changes.items()],
        F.coalesce(F.sum(changes["sales"]), F.lit(0)).cast("double").alias("sales_change"))
    revised, compared = F.expr("sales_revised + scores_revised"), F.expr("sales_compared + scores_compared")
    # One row per source is left here.
    rank = F.rank().over(Window.orderBy(F.desc_nulls_last(F.when(compared > 0, revised / compared))))
    return counts.select("source_name", "sales_compared", "sales_revised", "scores_compared", "scores_revised", "sales_change",
                         round_ratio(revised.cast("decimal(20,0)"), compared.cast("decimal(20,0)"), 1).alias("revised_pct"), rank.alias("revision_rank"))
