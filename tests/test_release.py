"""A build is shown to readers only after its checks passed, with all its tables at once."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.plans import gold, release
from tessera.sources.tables import Warehouse
from tests_support import silver_row


def _tables(silver):
    return gold.build_dimensions(silver) | {"fact_sales": gold.build_fact(silver)}


def test_only_a_build_that_agrees_with_silver_is_published(spark, scratch):
    warehouse = Warehouse(spark, os.path.join(scratch, "release"), {k: f"release_{k}" for k in ("bronze", "silver", "gold", "reports")})

    def silver(*sales):
        return spark.createDataFrame([silver_row(title=f"Game {i}", total_sales=s) for i, s in enumerate(sales)], silver_row.schema)

    def shown():
        flat = warehouse.read("gold", "sales_flat")
        return (flat.agg(F.sum("total_sales")).first()[0], flat.count(), warehouse.read("gold", "dim_title").count())

    first, second = silver(1.5, None), silver(1.5, 2.0, 4.0)
    assert release.release(first, _tables(first), warehouse, "first") and shown() == (1.5, 2, 2)
    good = _tables(second)
    broken = {"repeated": good | {"dim_platform": good["dim_platform"].unionAll(good["dim_platform"])},
              "orphans": good | {"dim_title": good["dim_title"].where("title <> 'Game 1'")},
              "short": good | {"fact_sales": good["fact_sales"].where("total_sales < 4")}}
    for name, tables in broken.items():
        assert not release.release(second, tables, warehouse, name) and shown() == (1.5, 2, 2)
    assert release.release(second, good, warehouse, "second") and shown() == (7.5, 3, 3)
    failed = {(r["candidate"], r["check_name"]) for r in release.release_checks(warehouse).where("not passed").collect()}
    assert failed == {("repeated", "view_rows"), ("repeated", "sales_total"), ("orphans", "orphan_keys"), ("short", "fact_rows"), ("short", "sales_total")}
    plan = warehouse.read("gold", "fact_sales")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(_build" in plan  # readers open the files of one build only
