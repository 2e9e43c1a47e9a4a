"""File-by-file loads surviving stops, upserts equal to full rebuilds, as-of and history."""

from __future__ import annotations

import datetime as dt
import os
from tessera.plans.bronze import load_time
from tessera.plans.pipeline import SalesMart
from tessera.plans.schema import RAW_COLUMNS

UTC = dt.timezone.utc


def _write(folder, name, rows):
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(",".join(RAW_COLUMNS) + "\n")
        for r in rows:
            fh.write(",".join(r) + "\n")


def _listing(title, console, sales, update="01-01-2024"):
    return ["/c.jpg", title, console, "Action", "Pub", "Dev", "7.0", sales, "", "", "", "", "05-05-2005", update]


def _manifest(spark, names_times):
    rows = [(i + 1, n, "src", "url", None, "export", "csv", None, None, t.date(), t)
            for i, (n, t) in enumerate(names_times)]
    return spark.createDataFrame(rows, "file_id bigint, file_name string, source_name string, source_url string, "
                                       "license string, collection_method string, source_format string, "
                                       "declared_sha256 string, declared_rows bigint, snapshot_date date, "
                                       "received_at timestamp")


def test_load_time_is_one_instant(spark):
    moment = dt.datetime(2026, 1, 2, 3, 4, 5, tzinfo=UTC)
    got = spark.range(3).select(load_time(moment).alias("t")).distinct().collect()
    assert len(got) == 1
