"""CSV loading, header checks, checksums and table storage details on files the tests write."""

from __future__ import annotations

import gzip
import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tessera.plans.bronze import ingest_bronze, read_export_files
from tessera.plans.layouts import load_by_name
from tessera.plans.pipeline import check_row_counts
from tessera.plans.schema import RAW_COLUMNS
from tessera.sources.tables import Warehouse, table_detail

HEADER = ",".join(RAW_COLUMNS)


def write(folder, name, lines):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def manifest(spark, names):
    rows = [(i + 1, n, "src", "url", None, "export", "csv", None, None, None, None) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, source_name string, source_url string, "
                                       "license string, collection_method string, source_format string, "
                                       "declared_sha256 string, declared_rows bigint, snapshot_date date, "
                                       "received_at timestamp")


def test_all_text_load_keeps_values_exactly(spark, scratch):
    # made-up listing lines for the test
    write(scratch, "a.csv", [HEADER, '/x.jpg,  Game  A ,PC,Misc,Unknown,Dev,7.5,1e3,,"1,5", 2.5,,31-02-2001,',
                             "/y.jpg,Short,PC"])
    rows = read_export_files(spark, scratch, manifest(spark, ["a.csv"]), F.current_timestamp()).orderBy("img").collect()
    assert rows[0]["title"] == "  Game  A " and rows[0]["total_sales"] == "1e3" and rows[0]["na_sales"] is None
    assert rows[0]["jp_sales"] == "1,5" and rows[0]["pal_sales"] == " 2.5" and rows[0]["file_id"] == 1
    assert rows[1]["genre"] is None and rows[1]["source_file"] == "a.csv"


def test_ingest_replaces_bronze(spark, scratch):
    data = os.path.join(scratch, "in")
    os.makedirs(data)
    write(data, "f.csv", [HEADER, ",".join(["v"] * 14), ",".join(["v"] * 14)])
    wh = Warehouse(spark, os.path.join(scratch, "wh"), {k: f"src_{k}" for k in ("bronze", "silver", "gold", "reports")})
    m = manifest(spark, ["f.csv"])
    assert ingest_bronze(spark, data, m, wh).count() == 2
    assert ingest_bronze(spark, data, m, wh).count() == 2
    detail = table_detail(spark, wh.table_name("bronze", "raw_sales")).first()
    assert detail["format"] == "parquet" and detail["row_count"] == 2 and detail["file_count"] >= 1


def test_file_names_with_blanks_keep_their_lineage(spark, scratch):
    name = "Sales (1980-2024) + more %41.csv"
    path = write(scratch, name, [HEADER, ",".join(["x"] * len(RAW_COLUMNS))])
    row = read_export_files(spark, path, manifest(spark, [name]), F.current_timestamp()).first()
    assert (row["source_file"], row["file_id"], row["source_name"]) == (name, 1, "src")


def test_only_missing_data_counts_as_no_table(spark, scratch):
    wh = Warehouse(spark, scratch)
    assert wh.stored("silver", "absent") is None
    with pytest.raises(Exception):
        Warehouse(spark, "nosuchstore://bucket").has_files("silver", "absent")


def test_refresh_fails_when_row_counts_differ(spark):
    rows = spark.range(3)
    check_row_counts(rows, {"fact_sales": rows, "sales_flat": rows})
    with pytest.raises(ValueError, match="row counts differ"):
        check_row_counts(rows, {"fact_sales": rows.limit(2), "sales_flat": rows})


def test_values_follow_their_column_names(spark, scratch):
    landing = os.path.join(scratch, "in")
    os.makedirs(landing)
    # made-up listing lines for the test
    write(landing, "old.csv", [HEADER, ",".join(RAW_COLUMNS)])
    kept = [c for c in reversed(RAW_COLUMNS) if c != "genre"]
    write(landing, "new.csv", [",".join(f" {c.upper()} " for c in kept) + ",Age_Rating,checksum,", ",".join(kept) + ",T,own,more"])
    write(landing, "twice.csv", ["title,img,TITLE", "a,b,c"])
    write(landing, "unlisted.csv", ["title", "a"])
    wh = Warehouse(spark, os.path.join(scratch, "wh"), {k: f"layout_{k}" for k in ("bronze", "silver", "gold", "reports")})
    rows = {r["source_file"]: r for r in load_by_name(spark, landing, manifest(spark, ["old.csv", "new.csv", "twice.csv"]), wh).collect()}
    assert set(rows) == {"old.csv", "new.csv"}
    assert all(rows["old.csv"][c] == c for c in RAW_COLUMNS) and rows["old.csv"]["age_rating"] is None
    assert all(rows["new.csv"][c] == (c if c != "genre" else None) for c in RAW_COLUMNS)
    assert [rows["new.csv"][c] for c in ("age_rating", "file_checksum", "checksum", "column_16", "file_id")] == ["T", "own", None, "more", 2]
    report = {r["file_name"]: r for r in wh.read("reports", "file_layouts").collect()}
    assert report["new.csv"]["missing"] == ["genre"] and report["new.csv"]["added"] == ["age_rating", "column_16", "file_checksum"]
    assert not report["twice.csv"]["loaded"] and report["twice.csv"]["repeated"] == ["title"]
