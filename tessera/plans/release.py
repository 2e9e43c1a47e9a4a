"""Publishing a mart only after it passed its checks, and all of it at once.

Every build of the gold tables is written beside the others, as a partition of the same
tables.  Readers use views that show the build named by the last row of one small table, so
one written row switches all tables and the flat view together, and a build that was refused,
or is still being written, is never seen.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.measures import exact_sum
from tessera.operators.star import orphan_counts
from tessera.plans import gold
from tessera.plans.schema import GOLD_TABLES
from tessera.sources.tables import Warehouse

RELEASES, CHECKS, FLAT = "releases", "release_checks", "sales_flat"
FOREIGN_KEYS = {"title_id": "dim_title", "platform_id": "dim_platform", "genre_id": "dim_genre",
                "publisher_id": "dim_publisher", "year_id": "dim_year"}


def _builds(name: str) -> str:
    return f"{name}_builds"


def write_build(tables: Mapping[str, DataFrame], warehouse: Warehouse, build: str) -> None:
    """Write the gold tables as the build ``build``, which replaces a former one of that name, unseen by readers."""
    for name in GOLD_TABLES:
        warehouse.replace_partitions(tables[name].withColumn("_build", F.lit(build)), "gold", _builds(name), "_build", [build])


def read_build(warehouse: Warehouse, build: str) -> dict[str, DataFrame]:
    """The build's tables and, as ``sales_flat``, its flat view."""
    tables = {n: warehouse.read("gold", _builds(n)).where(F.col("_build") == build).drop("_build") for n in GOLD_TABLES}
    dims = {n: t for n, t in tables.items() if n != "fact_sales"}
    return tables | {FLAT: gold.flatten_star(tables["fact_sales"], dims)}


def check_build(silver: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """``(check_name, expected, found, passed)``: rows of fact and view, dangling keys, and total sales against silver."""
    def measure(df: DataFrame, name: str):
        sales = F.coalesce(exact_sum("total_sales"), F.lit(0))
        return df.agg(F.count(F.lit(1)).alias(f"{name}_rows"), sales.alias(f"{name}_sales"))

    orphans = None
    for key, dimension in FOREIGN_KEYS.items():
        found = orphan_counts(tables["fact_sales"], key, tables[dimension], key)
        orphans = found if orphans is None else orphans.unionByName(found)
    # Four aggregates of one row each.
    row = (measure(silver, "silver").crossJoin(measure(tables["fact_sales"], "fact")).crossJoin(measure(tables[FLAT], "view"))
           .crossJoin(orphans.agg(F.sum("orphan_rows").alias("orphans"))))
    pairs = {"fact_rows": ("silver_rows", "fact_rows"), "view_rows": ("fact_rows", "view_rows"),
             "orphan_keys": (F.lit(0), "orphans"), "sales_total": ("silver_sales", "view_sales")}
    checks = [F.struct(F.lit(name).alias("check_name"), *[(F.col(c) if isinstance(c, str) else c).cast("decimal(38,6)").alias(side)
                                                          for side, c in zip(("expected", "found"), pair, strict=True)]) for name, pair in pairs.items()]
    return row.select(F.explode(F.array(*checks)).alias("c")).select(
        "c.check_name", F.col("c.expected").cast("double").alias("expected"), F.col("c.found").cast("double").alias("found"), (F.col("c.expected") == F.col("c.found")).alias("passed"))


def publish(warehouse: Warehouse, build: str) -> None:
    """Show readers the build: one row appended to the releases, in a single file, switches everything."""
    spark, releases = warehouse.spark, warehouse.stored("gold", RELEASES)
    number = 1 if releases is None else releases.agg(F.max("release")).first()[0] + 1
    row = spark.createDataFrame([(number, build, dt.datetime.now(dt.timezone.utc))], "release bigint, build string, published_at timestamp")
    row.coalesce(1).write.mode("append").format(warehouse.format).save(warehouse.location("gold", RELEASES))
    warehouse.register("gold", RELEASES)
    if releases is None:
        current = f"(SELECT max_by(build, release) FROM {warehouse.table_name('gold', RELEASES)})"
        names = {}
        for name in GOLD_TABLES:
            columns = ", ".join(c for c in warehouse.read("gold", _builds(name)).columns if c != "_build")
            warehouse.publish_view("gold", name, f"SELECT {columns} FROM {warehouse.table_name('gold', _builds(name))} WHERE _build = {current}")
            names[name] = warehouse.table_name("gold", name)
        warehouse.publish_view("gold", FLAT, gold.flat_view_sql(names["fact_sales"], names))


def release(silver: DataFrame, tables: Mapping[str, DataFrame], warehouse: Warehouse, build: str) -> bool:
    """Write the build, check it against silver, record the checks, and publish it only if all passed."""
    write_build(tables, warehouse, build)
    checks = check_build(silver, read_build(warehouse, build)).withColumn("candidate", F.lit(build))
    stored = warehouse.replace_partitions(checks.checkpoint(), "reports", CHECKS, "candidate", [build])
    passed = stored.where((F.col("candidate") == build) & ~F.col("passed")).isEmpty()
    if passed:
        publish(warehouse, build)
    return passed


def release_checks(warehouse: Warehouse) -> DataFrame:
    """The results of all checks, of published and of refused builds."""
    return warehouse.read("reports", CHECKS).select("candidate", "check_name", "expected", "found", "passed")
