"""Loading export files whose columns were reordered, dropped or added since the layout was agreed.

Values are assigned by header name.  All files are read in one scan with columns known by position
only; each file's header then says which position holds which column.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.bronze import load_time, stamp_lineage
from tessera.plans.schema import BRONZE_COLUMNS, LINEAGE_COLUMNS, RAW_COLUMNS
from tessera.sources.delimited import inspect_csv, source_file_name, text_schema
from tessera.sources.tables import Warehouse

TABLE, REPORT = "raw_sales_by_name", "file_layouts"


def file_layouts(headers: DataFrame, expected: Sequence[str] = RAW_COLUMNS) -> DataFrame:
    """One row per file: its columns' ``positions`` by name, and which are ``missing``, ``added`` or ``repeated``.

    Names are compared without case and surrounding blanks.  A column without a name is called after
    its position, and one named like a lineage column gets ``file_`` before its name.
    """
    plain = F.lower(F.trim("column_name"))
    name = (F.when(plain == "", F.concat(F.lit("column_"), F.col("position")))
            .when(plain.isin(*LINEAGE_COLUMNS), F.concat(F.lit("file_"), plain)).otherwise(plain))
    names = headers.select("file_name", name.alias("name"), "position").groupBy("file_name", "name").agg(
        F.min("position").alias("position"), F.count(F.lit(1)).alias("times"))
    wanted = F.array(*[F.lit(c) for c in expected])
    held = names.groupBy("file_name").agg(
        F.map_from_entries(F.collect_list(F.struct("name", "position"))).alias("positions"),
        F.sort_array(F.collect_list(F.when(F.col("times") > 1, F.col("name")))).alias("repeated"))
    return held.select("file_name", "positions", F.array_except(wanted, F.map_keys("positions")).alias("missing"),
                       F.sort_array(F.array_except(F.map_keys("positions"), wanted)).alias("added"), "repeated")


def load_by_name(spark: SparkSession, paths: str | Sequence[str], manifest: DataFrame, warehouse: Warehouse,
                 loaded_at: dt.datetime | None = None) -> DataFrame:
    """Load the files that the manifest lists into a bronze table, by column name; return the table.

    It has the bronze columns, NULL where a file lacks one, and every new column under its lower-case
    name.  A file that repeats a column name is refused and the others are loaded.  The report table
    says for each file whether it was loaded and which columns were missing, new or repeated.
    """
    headers = inspect_csv(spark, paths).join(manifest.select("file_name"), "file_name", "left_semi").checkpoint()
    layouts = file_layouts(headers).withColumn("loaded", F.size("repeated") == 0).checkpoint()
    warehouse.overwrite(layouts.select("file_name", "loaded", "missing", "added", "repeated"), "reports", REPORT)

    good = layouts.where("loaded").select(F.col("file_name").alias("source_file"), "positions")
    added = [r[0] for r in layouts.where("loaded").select(F.explode("added").alias("name")).distinct().orderBy("name").collect()]
    width = max(headers.agg(F.max("position")).first()[0] or 0, len(RAW_COLUMNS))
    fields = [f"field_{i}" for i in range(1, width + 1)]
    # Names are not enforced, so each file's header line is skipped and its fields keep their order.
    lines = (spark.read.schema(text_schema(fields)).options(header="true", enforceSchema="true", escape='"', mode="PERMISSIVE")
             .csv([paths] if isinstance(paths, str) else list(paths))
             .select(F.array(*fields).alias("fields"), source_file_name().alias("source_file")))
    named = lines.join(good, "source_file").select("source_file", *[
        F.get("fields", F.col("positions")[c] - 1).alias(c) for c in (*RAW_COLUMNS, *added)])
    rows = stamp_lineage(named, manifest, load_time(loaded_at), on="source_file", extra=added)
    return warehouse.overwrite(rows.select(*BRONZE_COLUMNS, *added), "bronze", TABLE)
