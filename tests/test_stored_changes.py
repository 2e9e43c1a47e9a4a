"""Silver as base and deltas, and loads that check each file's bytes first."""

from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans import verified
from tessera.plans.deltas import DeltaSilver
from tessera.plans.pipeline import SalesMart
from tessera.plans.schema import RAW_COLUMNS
from tessera.plans.silver import best_listings, best_listings_of_files, cleanse_listings
from tessera.sources.tables import Warehouse


@pytest.fixture()
def warehouse(spark, scratch):
    name = os.path.basename(scratch).replace("-", "_")
    return Warehouse(spark, os.path.join(scratch, "wh"), {k: f"{name}_{k}" for k in ("bronze", "silver", "gold", "reports")})


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_deltas_hold_changes_only_and_read_like_a_rebuild(spark, small, warehouse):
    mart = SalesMart.from_folder(spark, small)
    silver = DeltaSilver(warehouse, mart.platforms, mart.publisher_groups)
    files = [r[0] for r in mart.listings.select("file_id").distinct().orderBy(F.desc("file_id")).collect()]
    for number, file_id in enumerate(files):
        rows = mart.bronze.where(F.col("file_id") == file_id)
        silver.load(rows.unionAll(rows.limit(50)), file_id)  # repeated rows add nothing
        if number == 1:
            silver.compact()
    assert same(silver.read(), mart.silver)
    report = {r["file_id"]: r for r in silver.report().collect()}
    stored = warehouse.stored("silver", "listings_delta_changes").groupBy("load_number").count().collect()
    assert {r["load_number"]: r["count"] for r in stored} == {r["load_number"]: r["new_keys"] + r["replaced_keys"] for r in report.values()}
    assert max(r["silver_rows"] for r in report.values()) == sum(r["new_keys"] for r in report.values()) == mart.silver.count()
    silver.load(mart.bronze.where(F.col("file_id") == files[0]), files[0])
    silver.compact()
    assert same(silver.read(), mart.silver) and silver.report().count() == len(files)


def test_files_loaded_together_store_the_same_as_one_by_one(spark, small, warehouse):
    mart = SalesMart.from_folder(spark, small)
    files = [r[0] for r in mart.listings.select("file_id").distinct().orderBy("file_id").collect()]
    single, joint = (DeltaSilver(warehouse, mart.platforms, mart.publisher_groups, name) for name in ("single", "joint"))
    for file_id in files:
        single.load(mart.bronze.where(F.col("file_id") == file_id), file_id)
    for _ in range(2):  # the second time stores nothing
        joint.load_files(mart.bronze, files)
    assert same(joint.report(), single.report()) and same(joint.read(), single.read())


def test_damaged_files_wait_until_they_are_delivered_intact(spark, scratch, warehouse):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)

    def write(name, titles):
        text = ",".join(RAW_COLUMNS) + "\n" + "".join(f"/c.jpg,{t},PC,Action,,Dev,,1.0,,,,,,\n" for t in titles)
        with open(os.path.join(landing, name), "w", encoding="utf-8") as out:
            out.write(text)
        return hashlib.sha256(text.encode()).hexdigest()

    declared = {"good.csv": write("good.csv", "AB").upper(), "cut.csv": write("cut.csv", "CDE"), "plain.csv": None}
    write("plain.csv", "F")
    write("unlisted.csv", "G")
    write("cut.csv", "CD")
    manifest = spark.createDataFrame(
        [(i, name, "src", "url", None, "export", "csv", sha) for i, (name, sha) in enumerate(declared.items())],
        "file_id bigint, file_name string, source_name string, source_url string, license string, collection_method string, "
        "source_format string, declared_sha256 string")

    def load():
        rows = verified.load_verified_files(spark, landing, manifest, warehouse).collect()
        held = warehouse.stored("bronze", verified.QUARANTINE).select("file_name", "declared_sha256").collect()
        return sorted((r["title"], r["checksum_status"]) for r in rows), [tuple(r) for r in held]

    first = [("A", "verified"), ("B", "verified"), ("F", "unverified")]
    assert load() == (first, [("cut.csv", declared["cut.csv"])])
    assert load() == (first, [("cut.csv", declared["cut.csv"])])
    write("cut.csv", "CDE")
    for _ in range(2):
        assert load() == (sorted([*first, *((t, "verified") for t in "CDE")]), [("cut.csv", declared["cut.csv"])])


def test_lineage_texts_join_after_the_best_rows_are_found(spark, small):
    bronze = SalesMart.from_folder(spark, small).bronze
    unlisted = bronze.limit(40).withColumns({"file_id": F.lit(None).cast("bigint"), "source_file": F.lit("b.csv"), "license": F.lit(None).cast("string")})
    cleansed = cleanse_listings(bronze.unionByName(unlisted).unionByName(unlisted.withColumn("source_file", F.lit("a.csv"))))
    assert same(best_listings_of_files(cleansed), best_listings(cleansed))
