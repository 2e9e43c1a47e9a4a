"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads ``game_listings``, ``feed_files``, ``platform_codes`` and
``publisher_groups`` from ``<folder>/<name>.parquet``, derives what it needs
and returns a DataFrame.  Jobs that must persist tables write them under the
session's checkpoint folder (see ``tessera.session``), in databases tagged by
the input folder so that several data sets never overwrite each other.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.labels import DECADE_PERIODS
from tessera.plans import analytics, book, catalog, drift, gold, incremental, masters, models, quality, recall, reports
from tessera.plans.bronze import RAW_DISTINCT
from tessera.plans.pipeline import refresh_gold, refresh_silver
from tessera.functions.keys import surrogate_key
from tessera.plans.deltas import DeltaSilver
from tessera.plans.schema import CLEAN_COLUMNS, GOLD_TABLES
from tessera.plans.silver import fill_gaps
from tessera.plans.stored import StoredMart
from tessera.session import checkpoint_root, dataset_tag, scratch_folder
from tessera.sources.tables import DEFAULT_DATABASES, Warehouse, table_detail


def job_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """The warehouse jobs over ``folder`` write to."""
    tag = dataset_tag(folder)
    return Warehouse(
        spark,
        scratch_folder(spark, "warehouse", tag),
        {layer: f"{db}_{tag}" for layer, db in DEFAULT_DATABASES.items()},
    )


def fresh_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    """A warehouse of its own for a job that builds up tables step by step, so no former run's tables are in its way."""
    tag = f"{dataset_tag(folder)}_{uuid.uuid4().hex[:10]}"
    checkpoint_root(spark)
    return Warehouse(spark, scratch_folder(spark, "warehouse", tag), {layer: f"{db}_{tag}" for layer, db in DEFAULT_DATABASES.items()})


def _mart(spark: SparkSession, folder: str) -> StoredMart:
    """The inputs and layers of ``folder``; its silver is built once and then read by every job until an input changes."""
    return StoredMart.over(spark, folder, job_warehouse(spark, folder))


# ------------------------------------------------------------------ layers


def listing_cleanse(spark: SparkSession, folder: str) -> DataFrame:
    """Every bronze row typed and standardized by the cleansing rules."""
    return _mart(spark, folder).cleansed.select(*CLEAN_COLUMNS)


def listing_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Write the platform lookup and silver (with reconciliation and NULL profile); return silver."""
    return refresh_silver(_mart(spark, folder), job_warehouse(spark, folder))["silver"]


def platform_lookup_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the platform lookup silver joins, refusing duplicate codes."""
    mart = _mart(spark, folder)
    return job_warehouse(spark, folder).overwrite(mart.platforms, "silver", "platform_map")


def gold_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build silver, then write the dimensions and fact and publish the flat view; return the fact."""
    wh = job_warehouse(spark, folder)
    silver = refresh_silver(_mart(spark, folder), wh)["silver"]
    return refresh_gold(silver, wh)["fact_sales"]


def sales_flat_view(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the flat view over freshly built gold tables and return it."""
    wh = job_warehouse(spark, folder)
    silver = refresh_silver(_mart(spark, folder), wh)["silver"]
    return refresh_gold(silver, wh)["sales_flat"]


def _dimension_job(name: str):
    builder = getattr(gold, name)

    def job(spark: SparkSession, folder: str) -> DataFrame:
        silver = _mart(spark, folder).silver
        return job_warehouse(spark, folder).overwrite(builder(silver), "gold", name)

    job.__name__ = name
    job.__doc__ = f"Write the {name} table from silver and return it."
    return job


title_dimension = _dimension_job("dim_title")
platform_dimension = _dimension_job("dim_platform")
genre_dimension = _dimension_job("dim_genre")
publisher_dimension = _dimension_job("dim_publisher")
year_dimension = _dimension_job("dim_year")


def gold_table_census(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six gold tables, built from silver."""
    silver = _mart(spark, folder).silver
    tables = gold.build_dimensions(silver)
    tables["fact_sales"] = gold.build_fact(silver)
    return gold.gold_census(tables)


def gold_data_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Write the catalogue of the gold tables: each column's type, meaning, gaps, distinct values and range."""
    silver = _mart(spark, folder).silver
    tables = gold.build_dimensions(silver) | {"fact_sales": gold.build_fact(silver)}
    return job_warehouse(spark, folder).overwrite(catalog.gold_catalog(spark, tables), "reports", "gold_data_catalog")


def surrogate_key_collision_check(spark: SparkSession, folder: str) -> DataFrame:
    """Key values shared by different natural keys in the dimensions or the fact."""
    silver = _mart(spark, folder).silver
    tables = gold.build_dimensions(silver)
    fact_natural = silver.select(surrogate_key("title", "platform_code").alias("sale_id"),
                                 "title", "platform_code")
    return gold.surrogate_key_collisions(tables, fact_natural)


def referential_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and dangling foreign keys of the fact per dimension."""
    silver = _mart(spark, folder).silver
    tables = gold.build_dimensions(silver)
    return gold.referential_integrity(gold.build_fact(silver), tables)


# ------------------------------------------------------------------ quality


def bronze_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows and exact distinct raw titles, consoles, genres and publishers."""
    from tessera.operators.profile import cardinality_profile

    return cardinality_profile(_mart(spark, folder).bronze, RAW_DISTINCT)


def approx_cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """As bronze_cardinality_profile, with HyperLogLog++ distinct counts."""
    from tessera.operators.profile import cardinality_profile

    return cardinality_profile(_mart(spark, folder).bronze, RAW_DISTINCT, approximate=True)


def silver_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    return quality.silver_null_profile(_mart(spark, folder).silver).orderBy(F.desc("null_count"), "column_name")


def null_profile_top15(spark: SparkSession, folder: str) -> DataFrame:
    return quality.top_null_columns(quality.silver_null_profile(_mart(spark, folder).silver), 15)


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder)
    return quality.layer_reconciliation(mart.bronze, mart.silver)


def unmapped_platform_codes(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder)
    return quality.unmapped_platform_codes(mart.cleansed, mart.silver, mart.platform_codes)


def rule_violation_counts(spark: SparkSession, folder: str) -> DataFrame:
    return quality.rule_violation_counts(_mart(spark, folder).bronze)


def duplicate_key_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.duplicate_key_report(_mart(spark, folder).cleansed)


def duplicate_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far sales and scores spread across the copies of a listing."""
    return quality.duplicate_value_drift(_mart(spark, folder).cleansed)


def delivery_mix_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each export file's mix of platforms, genres and publishers departs from all earlier files."""
    mart = _mart(spark, folder)
    return drift.delivery_mix_drift(mart.cleansed, mart.manifest)


def source_revision_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Sources ranked by how often they revise a listing's sales or score."""
    mart = _mart(spark, folder)
    return quality.source_revision_ranking(mart.cleansed, mart.manifest)


def conflicting_title_attributes(spark: SparkSession, folder: str) -> DataFrame:
    return quality.conflicting_title_attributes(_mart(spark, folder).silver)


def manifest_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the manifest against arrived rows and write the results table."""
    mart = _mart(spark, folder)
    result = quality.manifest_validation(mart.manifest, mart.listings)
    return job_warehouse(spark, folder).overwrite(result, "reports", "manifest_validation")


def lineage_summary(spark: SparkSession, folder: str) -> DataFrame:
    return quality.lineage_summary(_mart(spark, folder).bronze)


def regional_sum_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_sum_mismatch(_mart(spark, folder).silver)


def quality_flags_by_year(spark: SparkSession, folder: str) -> DataFrame:
    return reports.quality_flags_by_year(_mart(spark, folder).silver)


# ------------------------------------------------------------------ reports


def platform_decade_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_leaders(_mart(spark, folder).flat, 5, "kept").orderBy("decade", F.desc("sales"), "platform")


def platform_decade_share_of_decade(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_leaders(_mart(spark, folder).flat, 5, "all").orderBy("decade", F.desc("sales"), "platform")


def decade_regional_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_sales(_mart(spark, folder).flat).orderBy("decade")


def genre_publisher_top10(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_publisher_top(_mart(spark, folder).flat, (2010, 2019), 10)


def publisher_period_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publisher_share(_mart(spark, folder).flat, DECADE_PERIODS, 5, "publisher").orderBy("period", F.desc("sales"), "publisher")


def publisher_group_period_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publisher_share(_mart(spark, folder).flat, DECADE_PERIODS, 5, "publisher_group").orderBy("period", F.desc("sales"), "publisher_group")


def publisher_concentration(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publisher_concentration(_mart(spark, folder).flat, DECADE_PERIODS, 5)


def score_band_sales(spark: SparkSession, folder: str) -> DataFrame:
    return reports.sales_by_score_band(_mart(spark, folder).flat).orderBy("min_score")


def acclaimed_best_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return reports.acclaimed_best_sellers(_mart(spark, folder).flat, 9.0, 100)


def regional_stack_series(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stacked_series(reports.regional_sales(_mart(spark, folder).flat))


def platform_leader_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.leader_bars(reports.platform_leaders(_mart(spark, folder).flat, 5, "kept"))


def genre_publisher_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pair_bars(reports.genre_publisher_top(_mart(spark, folder).flat))


def acclaimed_title_bars(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_bars(reports.acclaimed_best_sellers(_mart(spark, folder).flat), 15)


def family_decade_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.family_decade_share(_mart(spark, folder).flat)


def yearly_market_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.yearly_market_totals(_mart(spark, folder).flat)


def genre_decade_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.genre_decade_mix(_mart(spark, folder).flat)


def regional_share_by_family(spark: SparkSession, folder: str) -> DataFrame:
    return reports.regional_share_by_family(_mart(spark, folder).flat)


def title_cross_platform_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.title_cross_platform_totals(_mart(spark, folder).silver)


def family_exclusives(spark: SparkSession, folder: str) -> DataFrame:
    return reports.family_exclusives(_mart(spark, folder).silver)


def platform_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_lifecycle(_mart(spark, folder).silver)


def publisher_yearly_rank(spark: SparkSession, folder: str) -> DataFrame:
    return reports.publisher_yearly_rank(_mart(spark, folder).flat, 10)


def platform_yoy_growth(spark: SparkSession, folder: str) -> DataFrame:
    return reports.platform_yoy_growth(_mart(spark, folder).flat)


def developer_decade_leaders(spark: SparkSession, folder: str) -> DataFrame:
    return reports.developer_leaders(_mart(spark, folder).flat, 5)


def score_sales_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return reports.score_sales_correlation(_mart(spark, folder).flat)


MARKET_REPORTS = {
    "platform_decade_leaders": lambda flat: reports.platform_leaders(flat, 5, "kept"),
    "decade_regional_sales": reports.regional_sales,
    "genre_publisher_top10": lambda flat: reports.genre_publisher_top(flat, (2010, 2019), 10),
    "publisher_period_share": lambda flat: reports.publisher_share(flat, DECADE_PERIODS, 5, "publisher"),
    "publisher_concentration": lambda flat: reports.publisher_concentration(flat, DECADE_PERIODS, 5),
    "score_band_sales": reports.sales_by_score_band,
    "acclaimed_best_sellers": lambda flat: reports.acclaimed_best_sellers(flat, 9.0, 100),
}


def refresh_market_reports(flat: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Write every market report to its own table and return each table's row count."""
    written = {name: warehouse.overwrite(build(flat), "reports", name) for name, build in MARKET_REPORTS.items()}
    counts = [df.agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
              .select(F.lit(name).alias("report_name"), "row_count") for name, df in written.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def market_report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, then refresh all market reports from the published flat view."""
    wh = job_warehouse(spark, folder)
    silver = refresh_silver(_mart(spark, folder), wh)["silver"]
    flat = refresh_gold(silver, wh)["sales_flat"]
    return refresh_market_reports(flat, wh)


def market_report_book(spark: SparkSession, folder: str) -> DataFrame:
    """Build gold, then print all market reports from the published flat view as one book in reading order."""
    wh = job_warehouse(spark, folder)
    refresh_gold(_mart(spark, folder).silver, wh)
    return book.report_book(wh)


def release_month_sales(spark: SparkSession, folder: str) -> DataFrame:
    """In which months each genre's releases sell best."""
    return reports.release_month_sales(_mart(spark, folder).silver)


def platform_family_generation_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How long old hardware keeps selling: titles released on two adjacent generations of a family."""
    mart = _mart(spark, folder)
    return reports.generation_overlap(mart.silver, mart.platform_codes, spark.read.parquet(f"{folder.rstrip('/')}/platform_generations.parquet"))


def game_master_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write one record per game and platform, merging listings whose titles differ only in letter case or white space."""
    return masters.build_game_master(_mart(spark, folder).silver, job_warehouse(spark, folder))


def sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Write the summary table of sales by every combination of decade, family, genre and publisher group."""
    return job_warehouse(spark, folder).overwrite(reports.sales_cube(_mart(spark, folder).flat), "reports", "sales_cube")


def game_series_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Game series with their entries, years, sales and best-selling entry."""
    return reports.series_sales(_mart(spark, folder).silver)


def listing_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Silver with missing values taken from the listings' other rows."""
    mart = _mart(spark, folder)
    return fill_gaps(mart.silver, mart.cleansed)


def silver_delta_merge(spark: SparkSession, folder: str, compact_every: int = 8) -> DataFrame:
    """Load the files in order of arrival, storing only changes; return what each file's load stored.

    With more than ``compact_every`` files, several are loaded in one go; silver is compacted after ``compact_every`` goes.
    """
    mart, wh = _mart(spark, folder), fresh_warehouse(spark, folder)
    silver = DeltaSilver(wh, mart.platforms, mart.publisher_groups)
    arrived = mart.manifest.join(mart.listings.select("file_id"), "file_id", "left_semi")
    files = [r[0] for r in arrived.orderBy("received_at", "file_id").select("file_id").collect()]
    goes = min(len(files), compact_every)
    for number in range(1, goes + 1):
        some = files[len(files) * (number - 1) // goes:len(files) * number // goes]
        silver.load_files(mart.bronze.where(F.col("file_id").isin(some)), some)
        if number % compact_every == 0:
            silver.compact()
    return silver.report().orderBy("load_number")


def export_file_recall(spark: SparkSession, folder: str, file_id: int | None = None) -> DataFrame:
    """Load the mart, take back one file (by default the one received last) and return the repaired listings."""
    mart, wh = _mart(spark, folder), fresh_warehouse(spark, folder)
    recall.load_mart(mart, wh)
    chosen = recall.latest_file(mart) if file_id is None else file_id
    return recall.recall_file(spark, wh, chosen, mart.platforms, mart.publisher_groups)


# ------------------------------------------------------------------ history

AS_OF_DEFAULT = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
CHANGES_FROM_DEFAULT = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
CHANGES_TO_DEFAULT = dt.datetime(2025, 7, 1, tzinfo=dt.timezone.utc)


def silver_as_of(spark: SparkSession, folder: str, instant: dt.datetime = AS_OF_DEFAULT) -> DataFrame:
    """Silver as it stood at ``instant``, from the files received by then."""
    mart = _mart(spark, folder)
    return incremental.silver_as_of(mart.cleansed, mart.manifest, mart.platforms, mart.publisher_groups, instant)


def silver_changes_between(spark: SparkSession, folder: str, start: dt.datetime = CHANGES_FROM_DEFAULT,
                           end: dt.datetime = CHANGES_TO_DEFAULT) -> DataFrame:
    """Listing keys whose silver row was inserted or changed between two instants."""
    mart = _mart(spark, folder)
    args = (mart.cleansed, mart.manifest, mart.platforms, mart.publisher_groups)
    return incremental.changes_between(incremental.silver_as_of(*args, start),
                                       incremental.silver_as_of(*args, end))


def listing_value_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each listing's worldwide sales across export snapshots, one row per change."""
    mart = _mart(spark, folder)
    return incremental.value_history(mart.cleansed, mart.manifest)


def table_storage_detail(spark: SparkSession, folder: str) -> DataFrame:
    """Write bronze, silver and gold, then report each table's storage format, files, bytes and rows."""
    mart = _mart(spark, folder)
    wh = job_warehouse(spark, folder)
    bronze = wh.overwrite(mart.bronze, "bronze", "raw_sales")
    silver = refresh_silver(mart, wh, bronze=bronze)["silver"]
    refresh_gold(silver, wh)
    names = [wh.table_name("bronze", "raw_sales"), wh.table_name("silver", "listings")] + [
        wh.table_name("gold", t) for t in GOLD_TABLES]
    details = [table_detail(spark, n) for n in names]
    out = details[0]
    for d in details[1:]:
        out = out.unionByName(d)
    return out


# ------------------------------------------------------------------ analytics


def title_variant_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.title_variant_clusters(_mart(spark, folder).silver)


def publisher_developer_components(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.publisher_developer_components(_mart(spark, folder).silver)


def late_file_report(spark: SparkSession, folder: str) -> DataFrame:
    mart = _mart(spark, folder)
    return analytics.late_files(mart.manifest, mart.listings)


def approx_sales_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.sales_percentiles(_mart(spark, folder).silver)


def approx_heavy_listings(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.heavy_listings(_mart(spark, folder).cleansed, 0.01)


def stratified_listing_sample(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.family_sample(_mart(spark, folder).silver, 0.01)


# ------------------------------------------------------------------ models


def sales_regression(spark: SparkSession, folder: str) -> DataFrame:
    return models.sales_regression(_mart(spark, folder).silver)


def critic_score_imputation(spark: SparkSession, folder: str) -> DataFrame:
    return models.critic_score_imputation(_mart(spark, folder).silver)


def genre_from_title(spark: SparkSession, folder: str) -> DataFrame:
    return models.genre_from_title(_mart(spark, folder).silver)


def publisher_hhi_by_year(spark: SparkSession, folder: str) -> DataFrame:
    """Publisher concentration per release year as a Herfindahl-Hirschman index."""
    return reports.publisher_hhi_by_year(_mart(spark, folder).flat)
