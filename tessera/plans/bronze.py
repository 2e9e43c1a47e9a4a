"""Bronze: raw export rows, all text, stamped with file lineage."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profile import cardinality_profile
from tessera.plans.schema import BRONZE_COLUMNS, RAW_COLUMNS
from tessera.sources.delimited import header_mismatches, inspect_csv, read_raw_csv
from tessera.sources.tables import Warehouse


#: Raw columns whose distinct values the profile of bronze counts.
RAW_DISTINCT = {"distinct_titles": "title", "distinct_consoles": "console",
                "distinct_genres": "genre", "distinct_publishers": "publisher"}


class HeaderMismatchError(ValueError):
    """An export file's header is not the declared 14 columns in order."""


def load_time(loaded_at: dt.datetime | None = None) -> Column:
    """One load timestamp for a whole run, fixed on the driver so every table agrees."""
    moment = loaded_at or dt.datetime.now(dt.timezone.utc)
    return F.lit(moment).cast("timestamp")


def manifest_lineage(manifest: DataFrame) -> DataFrame:
    """The lineage columns a manifest gives each file."""
    return manifest.select(
        "file_id",
        F.col("file_name").alias("source_file"),
        "source_name",
        "source_url",
        "license",
        "collection_method",
        "source_format",
        F.col("declared_sha256").alias("checksum"),
    )


def stamp_lineage(rows: DataFrame, manifest: DataFrame, loaded_at: Column, on: str = "file_id",
                  extra: Sequence[str] = ()) -> DataFrame:
    """Attach manifest lineage and the load time to raw rows (left join: no row is lost), keeping ``extra`` columns.

    The manifest grows with the data, so no broadcast is forced: the planner
    broadcasts it when its measured size is small and otherwise shuffles,
    with adaptive execution splitting a file that holds most rows.
    """
    lineage = manifest_lineage(manifest)
    if on == "file_id":
        joined = rows.join(lineage, "file_id", "left")
    else:
        joined = rows.join(lineage.withColumnRenamed("source_file", "_name"),
                           F.col(on) == F.col("_name"), "left").drop("_name")
    return joined.withColumn("loaded_at", loaded_at).select(*BRONZE_COLUMNS, *extra)


def bronze_from_listings(listings: DataFrame, manifest: DataFrame, loaded_at: Column) -> DataFrame:
    """Bronze rows from listing rows already carrying ``file_id``."""
    return stamp_lineage(listings.select(*RAW_COLUMNS, "file_id"), manifest, loaded_at)


def validate_headers(spark: SparkSession, paths: str | Sequence[str],
                     columns: Sequence[str] = RAW_COLUMNS) -> None:
    """Fail when any file's header is not exactly ``columns`` in order."""
    bad = header_mismatches(inspect_csv(spark, paths), columns).limit(20).collect()
    if bad:
        raise HeaderMismatchError(f"unexpected header in: {sorted(r['file_name'] for r in bad)}")


def read_export_files(spark: SparkSession, paths: str | Sequence[str], manifest: DataFrame,
                      loaded_at: Column) -> DataFrame:
    """Bronze rows from export CSV files: all-text columns plus lineage by file name."""
    raw = read_raw_csv(spark, paths, RAW_COLUMNS)
    lineage = manifest_lineage(manifest).withColumnRenamed("source_file", "_name")
    joined = raw.join(lineage, F.col("source_file") == F.col("_name"), "left").drop("_name")
    return joined.withColumn("loaded_at", loaded_at).select(*BRONZE_COLUMNS)


def ingest_bronze(spark: SparkSession, paths: str | Sequence[str], manifest: DataFrame,
                  warehouse: Warehouse, loaded_at: dt.datetime | None = None,
                  table: str = "raw_sales") -> DataFrame:
    """Validate headers, load every export file, replace the bronze table and its profile of rows and distinct values."""
    validate_headers(spark, paths)
    rows = read_export_files(spark, paths, manifest, load_time(loaded_at))
    stored = warehouse.overwrite(rows, "bronze", table)
    warehouse.overwrite(cardinality_profile(stored, RAW_DISTINCT), "reports", f"{table}_profile")
    return stored
