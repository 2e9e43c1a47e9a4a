"""Physical plan checks: no Python in the hot path, pushed filters, broadcast lookups, partial aggregation."""

from __future__ import annotations

from tessera.plans import reports
from tessera.plans.pipeline import SalesMart
from tessera.sources.tables import Warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_silver_plan_stays_in_the_jvm_with_broadcast_lookups(spark, small):
    plan = _plan(SalesMart.from_folder(spark, small).silver)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "BroadcastHashJoin" in plan
    assert "partial_min" in plan


def test_report_filters_reach_the_parquet_scan(spark, small, scratch):
    mart = SalesMart.from_folder(spark, small)
    wh = Warehouse(spark, scratch, {k: f"plan_{k}" for k in ("bronze", "silver", "gold", "reports")})
    silver = wh.overwrite(mart.silver, "silver", "listings")
    plan = _plan(reports.quality_flags_by_year(silver.where("release_year >= 2000")))
    assert "PushedFilters: [IsNotNull(release_year), GreaterThanOrEqual(release_year,2000)]" in plan
    assert "ReadSchema: struct<publisher:string,has_sales:boolean" in plan
