"""Star-schema laws: unique keys, resolvable foreign keys, agreeing totals and row counts."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.plans import gold
from tessera.plans.pipeline import SalesMart, refresh_gold, refresh_silver
from tessera.plans.schema import FACT_COLUMNS, FLAT_COLUMNS, SALES_MEASURES
from tessera.sources.tables import Warehouse


def test_gold_laws(spark, small, scratch):
    mart = SalesMart.from_folder(spark, small)
    wh = Warehouse(spark, scratch, {k: f"t_{k}" for k in ("bronze", "silver", "gold", "reports")})
    silver = refresh_silver(mart, wh)["silver"]
    tables = refresh_gold(silver, wh)
    fact = tables["fact_sales"]
    assert fact.columns == list(FACT_COLUMNS)
    assert tables["sales_flat"].columns == list(FLAT_COLUMNS)
    n = silver.count()
    assert fact.count() == n == tables["sales_flat"].count()
    assert fact.select("sale_id").distinct().count() == n
    for name, key in [("dim_title", "title_id"), ("dim_platform", "platform_id"), ("dim_genre", "genre_id"),
                      ("dim_publisher", "publisher_id"), ("dim_year", "year_id")]:
        dim = tables[name]
        assert dim.select(key).distinct().count() == dim.count()
        dangling = fact.where(F.col(key).isNotNull()).join(dim.select(key), key, "left_anti").count()
        assert dangling == 0, name
    for m in SALES_MEASURES:
        s1 = silver.agg(F.sum(F.col(m).cast("decimal(24,6)"))).first()[0]
        s2 = fact.agg(F.sum(F.col(m).cast("decimal(24,6)"))).first()[0]
        assert s1 == s2
    assert gold.referential_integrity(fact, tables).where("orphan_rows > 0").count() == 0


def test_flat_from_silver_matches_the_published_view(spark, small, scratch):
    mart = SalesMart.from_folder(spark, small)
    wh = Warehouse(spark, scratch, {k: f"u_{k}" for k in ("bronze", "silver", "gold", "reports")})
    silver = refresh_silver(mart, wh)["silver"]
    view = refresh_gold(silver, wh)["sales_flat"]
    derived = gold.flat_from_silver(silver)
    assert view.exceptAll(derived).count() == 0 and derived.exceptAll(view).count() == 0


def test_null_publisher_and_date_keep_the_row(spark):
    from tests_support import silver_row

    silver = spark.createDataFrame([silver_row(publisher=None, release_date=None, release_year=None)], silver_row.schema)
    fact = gold.build_fact(silver).first()
    assert fact["publisher_id"] is None and fact["year_id"] is None and fact["sale_id"] is not None


def test_title_dimension_takes_smallest_developer(spark):
    from tests_support import silver_row

    silver = spark.createDataFrame([silver_row(developer="B", platform_code="a"),
                                    silver_row(developer="A", platform_code="b"),
                                    silver_row(developer=None, platform_code="c")], silver_row.schema)
    assert gold.dim_title(silver).first()["developer"] == "A"


def test_year_dimension_decades_and_window(spark):
    from tests_support import silver_row
    import datetime as dt

    rows = [silver_row(release_year=y, platform_code=str(y), release_date=dt.date(y, 5, 5))
            for y in (1979, 1980, 2024, 2025)]
    got = {r["year_id"]: (r["decade"], r["in_sales_window"])
           for r in gold.dim_year(spark.createDataFrame(rows, silver_row.schema)).collect()}
    assert got == {1979: ("1970", False), 1980: ("1980", True), 2024: ("2020", True), 2025: ("2020", False)}


def test_flatten_star_joins_only_what_is_asked(spark, small):
    mart = SalesMart.from_folder(spark, small)
    silver = mart.silver
    dims = gold.build_dimensions(silver)
    fact = gold.build_fact(silver)
    full = gold.flatten_star(fact, dims)
    assert full.columns == list(FLAT_COLUMNS)
    assert full.exceptAll(gold.flat_from_silver(silver)).count() == 0
    partial = gold.flatten_star(fact, dims, include=("dim_year",))
    assert "decade" in partial.columns and "title" not in partial.columns
