"""Silver kept between reports, so that only the first one cleans and deduplicates the raw feed."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tessera.plans.pipeline import INPUT_TABLES, SalesMart
from tessera.sources.tables import Warehouse, files_stamp

SILVER, STAMP = "report_listings", "report_listings_inputs"


@dataclass
class StoredMart(SalesMart):
    """A mart over a folder of inputs whose silver is written once and read by everything after it.

    Changed input files are noticed, and silver is built anew.  Another application builds its own,
    as its rules may differ.
    """

    folder: str = ""
    warehouse: Warehouse | None = None

    @classmethod
    def over(cls, spark: SparkSession, folder: str, warehouse: Warehouse) -> StoredMart:
        mart = SalesMart.from_folder(spark, folder)
        return cls(mart.listings, mart.manifest, mart.platform_codes, mart.publisher_groups, mart.loaded_at, folder, warehouse)

    @cached_property
    def silver(self) -> DataFrame:
        spark, wh = self.warehouse.spark, self.warehouse
        stamp = f"{spark.sparkContext.applicationId} " + files_stamp(spark, [f"{self.folder.rstrip('/')}/{n}.parquet" for n in INPUT_TABLES])
        known = wh.stored("reports", STAMP)
        if known is None or [r[0] for r in known.collect()] != [stamp]:
            # An empty entry while silver is replaced: a stop in between leaves nothing that looks finished.
            self._note([])
            wh.overwrite(super().silver, "silver", SILVER)
            self._note([(stamp,)])
        return wh.read("silver", SILVER)

    def _note(self, rows: list[tuple[str]]) -> None:
        self.warehouse.overwrite(self.warehouse.spark.createDataFrame(rows, "inputs string").coalesce(1), "reports", STAMP)
