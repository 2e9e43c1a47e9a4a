"""What a refresh leaves beside its tables: profile, row counts and storage detail."""

from __future__ import annotations

import os

import pytest

from tessera.plans import pipeline
from tessera.plans.bronze import ingest_bronze
from tessera.plans.schema import RAW_COLUMNS
from tessera.sources.tables import Warehouse


@pytest.fixture()
def warehouse(spark, scratch):
    return Warehouse(spark, os.path.join(scratch, "refresh"), {k: f"refresh_{k}" for k in ("bronze", "silver", "gold", "reports")})


def test_load_writes_the_profile_of_bronze(spark, small, scratch, warehouse):
    landing = os.path.join(scratch, "exports")
    os.makedirs(landing)
    with open(os.path.join(landing, "a.csv"), "w", encoding="utf-8") as out:
        out.write(",".join(RAW_COLUMNS) + "\n")
        for title in ("A", "A", "B"):
            out.write(f"/c.jpg,{title},PC,Action,,Dev,,1.0,,,,,,\n")
    ingest_bronze(spark, landing, pipeline.SalesMart.from_folder(spark, small).manifest, warehouse)
    profile = warehouse.read_files("reports", "raw_sales_profile").first().asDict()
    assert profile == {"total_rows": 3, "distinct_titles": 2, "distinct_consoles": 1, "distinct_genres": 1,
                       "distinct_publishers": 0}


def test_refresh_reports_counts_and_storage_and_notices_lost_rows(spark, small, warehouse):
    silver = warehouse.overwrite(pipeline.SalesMart.from_folder(spark, small).silver, "silver", "listings")
    tables = pipeline.refresh_gold(silver, warehouse)
    assert warehouse.read_files("reports", "gold_table_census").count() == tables["census"].count() > 0
    assert warehouse.read_files("reports", "fact_storage_detail").count() == 1
    pipeline.check_row_counts(silver, tables)
    with pytest.raises(ValueError, match="row counts differ"):
        pipeline.check_row_counts(silver, {**tables, "fact_sales": tables["fact_sales"].limit(1)})
