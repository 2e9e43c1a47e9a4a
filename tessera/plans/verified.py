"""Loading export files only when their bytes are what the sender declared.

Every file's SHA-256 is computed before any of its rows is read.  A damaged file goes to a
quarantine table with both checksums and is looked at again in the next run, so an intact
redelivery under the same name is loaded, once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bronze import load_time, read_export_files, validate_headers
from tessera.plans.schema import BRONZE_COLUMNS
from tessera.sources.checksums import file_checksums
from tessera.sources.tables import Warehouse

TABLE, LOG, QUARANTINE = "raw_sales_verified", "verified_files", "quarantined_files"


def check_files(spark: SparkSession, landing: str, manifest: DataFrame) -> DataFrame:
    """The landed files that the manifest lists, with declared and actual checksum and ``checksum_status``."""
    actual = file_checksums(spark, landing, "*.csv").select("path", "file_name", F.col("sha256").alias("actual_sha256"))
    declared = F.col("declared_sha256")
    status = (F.when(declared.isNull(), "unverified").when(F.lower(declared) == F.lower("actual_sha256"), "verified").otherwise("damaged"))
    return actual.join(manifest.select("file_name", "declared_sha256"), "file_name").withColumn("checksum_status", status)


def load_verified_files(spark: SparkSession, landing: str, manifest: DataFrame, warehouse: Warehouse,
                        loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the landed files that are not damaged and not loaded yet; return the table of loaded rows.

    Each file's rows form a partition that is written before the file is logged, so a stopped run is
    repaired by the next.  A damaged file is recorded once for every content that it arrived with.
    """
    moment = loaded_at or dt.datetime.now(dt.timezone.utc)
    checked = check_files(spark, landing, manifest)
    loaded, quarantined = warehouse.stored("bronze", LOG), warehouse.stored("bronze", QUARANTINE)
    if loaded is not None:
        checked = checked.join(loaded.select("file_name"), "file_name", "left_anti")
    checked = checked.withColumn("seen_at", F.lit(moment).cast("timestamp")).checkpoint()

    damaged = checked.where("checksum_status = 'damaged'").drop("path", "checksum_status")
    if quarantined is not None:
        damaged = damaged.join(quarantined.select("file_name", "actual_sha256"), ["file_name", "actual_sha256"], "left_anti").select(*damaged.columns)
    damaged.write.mode("append").format(warehouse.format).save(warehouse.location("bronze", QUARANTINE))

    good = checked.where("checksum_status <> 'damaged'")
    paths = [r["path"] for r in good.select("path").collect()]
    if paths:
        validate_headers(spark, paths)
        status = good.select(F.col("file_name").alias("source_file"), "checksum_status")
        rows = read_export_files(spark, paths, manifest, load_time(moment)).join(status, "source_file")
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source_file")
         .format(warehouse.format).save(warehouse.location("bronze", TABLE)))
        good.drop("path").write.mode("append").format(warehouse.format).save(warehouse.location("bronze", LOG))
    warehouse.ensure_database("bronze")
    return warehouse.register("bronze", TABLE).select(*BRONZE_COLUMNS, "checksum_status")
