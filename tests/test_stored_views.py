"""Work over stored tables: silver kept between reports, the report book, and a revised platform mapping."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import book
from tessera.plans.gold import dim_platform
from tessera.plans.pipeline import INPUT_TABLES, SalesMart, refresh_gold, refresh_silver
from tessera.plans.revision import revise_platforms
from tessera.plans.stored import StoredMart
from tessera.sources.tables import Warehouse


def same(left, right, drop=("loaded_at",)):
    columns = [c for c in left.columns if c not in drop]
    left, right = left.select(columns), right.select(columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def warehouse(spark, root):
    tag = root.rsplit("-", 1)[-1].lower()
    return Warehouse(spark, root, {layer: f"{layer}_{tag}" for layer in ("bronze", "silver", "gold", "reports")})


def test_silver_is_built_once_until_an_input_changes(spark, small, scratch):
    folder = f"{scratch}/inputs"
    for name in INPUT_TABLES:
        spark.read.parquet(f"{small}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    wh = warehouse(spark, scratch)
    first = StoredMart.over(spark, folder, wh).silver
    files = sorted(first.inputFiles())
    assert same(first, SalesMart.from_folder(spark, folder).silver)
    assert sorted(StoredMart.over(spark, folder, wh).silver.inputFiles()) == files

    spark.read.parquet(f"{small}/game_listings.parquet").limit(1).withColumn("title", F.lit("A new game")).write.mode("append").parquet(f"{folder}/game_listings.parquet")
    assert StoredMart.over(spark, folder, wh).silver.where("title = 'A new game'").count() == 1


def test_book_follows_the_view_and_reads_in_order(spark, small, scratch):
    wh, silver = warehouse(spark, scratch), SalesMart.from_folder(spark, small).silver.checkpoint()
    refresh_gold(silver, wh)
    printed = book.report_book(wh)
    files, lines = printed.inputFiles(), printed.collect()
    assert book.report_book(wh).inputFiles() == files
    stored = [(r["report_name"], r["position"]) for r in wh.read("reports", book.BOOK).collect()]
    assert stored == sorted(stored) and len(stored) == len(lines)

    refresh_gold(silver.withColumn("total_sales", F.col("total_sales") * 2), wh)
    again = book.report_book(wh)
    assert again.inputFiles() != files
    top = {r["report_name"]: r["value"] for r in lines if r["position"] == 1}
    assert again.where("report_name = 'acclaimed_best_sellers' and position = 1").first()["value"] == pytest.approx(2 * top["acclaimed_best_sellers"], abs=0.02)


def test_revised_mapping_equals_a_rebuild(spark, small, scratch):
    mart, wh = SalesMart.from_folder(spark, small), warehouse(spark, scratch)
    silver = refresh_silver(mart, wh)["silver"]
    old_fact = refresh_gold(silver, wh)["fact_sales"].inputFiles()
    mapped = silver.where("platform <> platform_code").first()["platform_code"]
    unmapped = silver.join(mart.platform_codes, "platform_code", "left_anti").where("platform_code is not null").first()["platform_code"]
    codes = mart.platform_codes.select("platform_code", "platform", "platform_family").where(F.col("platform_code") != mapped).unionByName(
        spark.createDataFrame([(unmapped, "Found", "Family")], "platform_code string, platform string, platform_family string"))

    with pytest.raises(Exception, match="repeats"):
        revise_platforms(wh, codes.unionByName(codes.limit(1)))
    assert same(wh.read("silver", "listings"), silver)

    report = {r["platform_code"]: r for r in revise_platforms(wh, codes).collect()}
    assert set(report) == {mapped, unmapped}
    assert report[mapped]["new_platform"] == mapped and report[unmapped]["new_family"] == "Family"
    rebuilt = SalesMart(mart.listings, mart.manifest, codes, mart.publisher_groups, mart.loaded_at)
    assert same(wh.read("silver", "listings"), rebuilt.silver)
    assert same(wh.read("silver", "platform_map"), rebuilt.platforms)
    assert same(wh.read("gold", "dim_platform"), dim_platform(rebuilt.silver))
    assert same(wh.read("gold", "sales_flat"), rebuilt.flat.select(*wh.read("gold", "sales_flat").columns))
    assert wh.read("gold", "fact_sales").inputFiles() == old_fact

    files = wh.read("silver", "listings").inputFiles()
    assert revise_platforms(wh, codes).isEmpty() and wh.read("silver", "listings").inputFiles() == files
    # A refresh after a revision puts the tables back into their own folders.
    assert same(refresh_silver(mart, wh)["silver"], mart.silver)
