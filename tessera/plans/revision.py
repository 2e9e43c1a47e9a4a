"""Passing a revised platform mapping on to a stored mart, without reading the feed again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import exact_sum, round_half_away
from tessera.plans import gold
from tessera.plans.schema import FALLBACK_FAMILY
from tessera.plans.silver import platform_lookup
from tessera.sources.tables import Warehouse

NAMES = ("platform", "platform_family")


def moved_codes(dimension: DataFrame, lookup: DataFrame) -> DataFrame:
    """Codes of the platform dimension that ``lookup`` names otherwise: ``(platform_code, old_..., new_...)``."""
    new = lookup.select("platform_code", *[F.col(n).alias(f"_{n}") for n in NAMES])
    both = dimension.where("platform_code is not null").join(new, "platform_code", "left").select(
        "platform_code", *[F.col(n).alias(f"old_{n}") for n in NAMES],
        F.coalesce("_platform", "platform_code").alias("new_platform"),
        F.coalesce("_platform_family", F.lit(FALLBACK_FAMILY)).alias("new_platform_family"))
    return both.where(~(F.col("old_platform").eqNullSafe(F.col("new_platform"))
                        & F.col("old_platform_family").eqNullSafe(F.col("new_platform_family"))))


def revise_platforms(warehouse: Warehouse, platform_codes: DataFrame) -> DataFrame:
    """Replace the platform lookup and rename the platforms of stored silver and of the platform dimension.

    Returns one row per platform code that changed its platform or family, with its listings and
    their sales.  A mapping with a repeated code is refused before anything is changed.  Keys stay,
    as they come from the code; so the fact is not touched, and the flat view shows the new names by
    itself.  The dimension is replaced last: a revision that was stopped finds the same codes when it
    is run again, and a finished one finds none.
    """
    lookup = platform_lookup(platform_codes).checkpoint()
    silver = warehouse.read("silver", "listings")
    moved = moved_codes(warehouse.read("gold", "dim_platform"), lookup).checkpoint()
    report = silver.join(moved, "platform_code").groupBy("platform_code", "old_platform", "new_platform", "old_platform_family", "new_platform_family").agg(
        F.count(F.lit(1)).alias("listings"), round_half_away(exact_sum("total_sales"), 2).alias("sales")).withColumnsRenamed(
        {"old_platform_family": "old_family", "new_platform_family": "new_family"}).checkpoint()

    stored = warehouse.read("silver", "platform_map")
    if not (lookup.exceptAll(stored).isEmpty() and stored.exceptAll(lookup).isEmpty()):
        warehouse.switch(lookup, "silver", "platform_map")
    if not moved.isEmpty():
        names = moved.select("platform_code", F.lit(True).alias("_moved"), *[f"new_{n}" for n in NAMES])
        renamed = silver.join(names, "platform_code", "left").withColumns(
            {n: F.when(F.col("_moved"), F.col(f"new_{n}")).otherwise(F.col(n)) for n in NAMES}).select(*silver.columns)
        silver = warehouse.switch(renamed, "silver", "listings")
        warehouse.switch(gold.dim_platform(silver), "gold", "dim_platform")
    return report
