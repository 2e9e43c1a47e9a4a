"""The sales mart pipeline: bronze → silver → gold as one rerunnable full refresh.

``SalesMart`` holds the four inputs (listing rows, the export manifest and the
two curated lookups) and derives each layer lazily, so a job asks only for
what it needs and Spark plans it end to end.  The ``refresh_*`` functions
write the layers into a ``Warehouse``, replacing each table whole, and read
every layer back from storage before building the next, so a rerun after a
stop starts from finished tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import gold, quality
from tessera.plans.bronze import bronze_from_listings, ingest_bronze, load_time
from tessera.plans.schema import GOLD_TABLES
from tessera.plans.silver import build_silver, cleanse_listings, platform_lookup
from tessera.sources.tables import Warehouse, table_detail

INPUT_TABLES = ("game_listings", "feed_files", "platform_codes", "publisher_groups")


@dataclass
class SalesMart:
    """Inputs of the mart and the layers derived from them."""

    listings: DataFrame
    manifest: DataFrame
    platform_codes: DataFrame
    publisher_groups: DataFrame
    loaded_at: dt.datetime = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, loaded_at: dt.datetime | None = None) -> SalesMart:
        """Read the four input tables stored as ``<folder>/<name>.parquet``."""
        base = folder.rstrip("/")
        frames = {name: spark.read.parquet(f"{base}/{name}.parquet") for name in INPUT_TABLES}
        return cls(frames["game_listings"], frames["feed_files"], frames["platform_codes"],
                   frames["publisher_groups"], loaded_at or dt.datetime.now(dt.timezone.utc))

    @property
    def load_time(self):
        return load_time(self.loaded_at)

    @cached_property
    def bronze(self) -> DataFrame:
        return bronze_from_listings(self.listings, self.manifest, self.load_time)

    @cached_property
    def cleansed(self) -> DataFrame:
        return cleanse_listings(self.bronze)

    @cached_property
    def platforms(self) -> DataFrame:
        return platform_lookup(self.platform_codes)

    @cached_property
    def silver(self) -> DataFrame:
        return build_silver(self.cleansed, self.platforms, self.publisher_groups)

    @cached_property
    def flat(self) -> DataFrame:
        return gold.flat_from_silver(self.silver)

    def with_listings(self, listings: DataFrame) -> SalesMart:
        return SalesMart(listings, self.manifest, self.platform_codes, self.publisher_groups, self.loaded_at)


def refresh_silver(mart: SalesMart, warehouse: Warehouse, bronze: DataFrame | None = None,
                   table: str = "listings") -> dict[str, DataFrame]:
    """Write the platform lookup and silver, then their reconciliation and NULL profile.

    ``bronze`` defaults to the mart's bronze rows; pass the bronze table to
    build silver from what was loaded.
    """
    platforms = warehouse.overwrite(mart.platforms, "silver", "platform_map")
    source = bronze if bronze is not None else mart.bronze
    silver_rows = build_silver(cleanse_listings(source), platforms, mart.publisher_groups)
    silver = warehouse.overwrite(silver_rows, "silver", table)
    reconciliation = warehouse.overwrite(quality.layer_reconciliation(source, silver), "reports",
                                         "layer_reconciliation")
    profile = warehouse.overwrite(quality.silver_null_profile(silver), "reports", "silver_null_profile")
    return {"platform_map": platforms, "silver": silver, "layer_reconciliation": reconciliation,
            "silver_null_profile": profile}


def refresh_gold(silver: DataFrame, warehouse: Warehouse) -> dict[str, DataFrame]:
    """Write the five dimensions and the fact, publish the flat view, report row counts and the fact's storage."""
    tables: dict[str, DataFrame] = {}
    for name, dim in gold.build_dimensions(silver).items():
        tables[name] = warehouse.overwrite(dim, "gold", name)
    tables["fact_sales"] = warehouse.overwrite(gold.build_fact(silver), "gold", "fact_sales")
    names = {name: warehouse.table_name("gold", name) for name in GOLD_TABLES}
    tables["sales_flat"] = warehouse.publish_view(
        "gold", "sales_flat", gold.flat_view_sql(names["fact_sales"], names)
    )
    tables["census"] = warehouse.overwrite(gold.gold_census(tables), "reports", "gold_table_census")
    warehouse.overwrite(fact_storage_detail(warehouse), "reports", "fact_storage_detail")
    return tables


def fact_storage_detail(warehouse: Warehouse) -> DataFrame:
    return table_detail(warehouse.spark, warehouse.table_name("gold", "fact_sales"))


def full_refresh(spark: SparkSession, export_paths: str | Sequence[str], mart: SalesMart,
                 warehouse: Warehouse) -> DataFrame:
    """Bronze from the export files, then silver, then gold; returns the gold census.

    Each layer replaces its tables and the next layer reads them back, so
    rerunning after a stop at any point ends with the same tables as one
    clean run (with the same ``loaded_at``).
    """
    bronze = ingest_bronze(spark, export_paths, mart.manifest, warehouse, loaded_at=mart.loaded_at)
    silver = refresh_silver(mart, warehouse, bronze=bronze)["silver"]
    tables = refresh_gold(silver, warehouse)
    check_row_counts(silver, tables)
    return tables["census"].orderBy("table_name")


def check_row_counts(silver: DataFrame, tables: dict[str, DataFrame]) -> None:
    """Fail unless silver, the fact and the flat view have the same number of rows."""
    counts = {"silver": silver.count(), **{n: tables[n].count() for n in ("fact_sales", "sales_flat")}}
    if len(set(counts.values())) > 1:
        raise ValueError(f"row counts differ after the refresh: {counts}")
