"""How far each delivery's mix of values departs from everything received before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.measures import round_ratio
from tessera.operators.intervals import best_covering

MIX_COLUMNS = ("platform_code", "genre", "publisher")


def arrival_places(file_rows: DataFrame) -> DataFrame:
    """Files with their ``place`` in order of arrival, from 0, and the ``earlier`` rows of all files before them.

    ``file_rows`` has ``file_id``, ``received_at`` and ``rows``.  Files are ordered within each day and
    days by their totals, so no task has to hold all files.  Files without a time come first.
    """
    days = file_rows.withColumn("day", F.coalesce(F.to_date("received_at"), F.lit("0001-01-01").cast("date")))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    totals = (days.groupBy("day").agg(F.count(F.lit(1)).alias("files"), F.sum("rows").alias("total"))
              .select("day", F.coalesce(F.sum("files").over(before), F.lit(0)).alias("files_before"),
                      F.coalesce(F.sum("total").over(before), F.lit(0)).alias("rows_before")))
    within = Window.partitionBy("day").orderBy("received_at", "file_id")
    return days.join(totals, "day").select(
        "file_id", "rows", (F.col("files_before") + F.row_number().over(within.rowsBetween(Window.unboundedPreceding, 0)) - 1).alias("place"),
        (F.col("rows_before") + F.sum("rows").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("rows")).alias("earlier"))


def delivery_mix_drift(cleansed: DataFrame, manifest: DataFrame) -> DataFrame:
    """Per file but the first and per column of ``MIX_COLUMNS``, the distance between its shares and those of all earlier rows.

    The distance is the sum of the gains of values whose share grew, which only needs values that the
    file holds.  The value that moved most can also be one that the file lacks: such a value's earlier
    count stays the same from one of its files to the next, so the largest is found among intervals.
    Shares are compared over their common denominator, in whole numbers.  NULL is a value, and files
    that the manifest doesn't list are left out.
    """
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in MIX_COLUMNS]))
    counts = cleansed.select("file_id", values).groupBy("file_id", "column_name", "value").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    sizes = counts.where(F.col("column_name") == MIX_COLUMNS[0]).groupBy("file_id").agg(F.sum("n").alias("rows"))
    files = arrival_places(sizes.join(manifest.select("file_id", "received_at"), "file_id")).checkpoint()

    by_place = Window.partitionBy("column_name", "value").orderBy("place")
    seen = counts.join(files, "file_id").select(
        "column_name", "value", "place", "n", "rows", "earlier",
        F.coalesce(F.sum("n").over(by_place.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("n_before"),
        F.lead("place").over(by_place).alias("next_place"))

    def whole(name: str):
        return F.col(name).cast("decimal(18,0)")

    moved = whole("n") * whole("earlier") - whole("n_before") * whole("rows")
    order = (F.col("value").isNull().alias("no_value"), F.col("value").alias("value"))
    present = seen.where("place > 0").groupBy("column_name", "place").agg(
        F.sum(F.greatest(moved, F.lit(0).cast("decimal(37,0)"))).alias("gained"),
        F.min(F.struct((-F.abs(moved)).alias("moved"), *order, F.col("n").alias("n"), F.col("n_before").alias("n_before"))).alias("held"))

    last_place = files.agg(F.max("place").alias("last_place"))
    gaps = seen.crossJoin(F.broadcast(last_place)).select(  # one row
        "column_name", (F.col("place") + 1).alias("first"), (F.coalesce("next_place", F.col("last_place") + 1) - 1).alias("last"),
        F.struct((-(F.col("n_before") + F.col("n"))).alias("count"), *order).alias("absent"))
    columns = present.select("column_name", "place")
    absent = best_covering(gaps, columns, ["column_name"], "first", "last", "place", "absent")

    lacking = F.when(F.col("absent").isNotNull(), F.struct(
        (F.col("absent.count").cast("decimal(18,0)") * whole("rows")).cast("decimal(38,0)").alias("moved"), F.col("absent.no_value").alias("no_value"),
        F.col("absent.value").alias("value"), F.lit(0).cast("bigint").alias("n"), (-F.col("absent.count")).alias("n_before")))
    holding = F.struct(F.col("held.moved").cast("decimal(38,0)").alias("moved"), *[F.col(f"held.{c}").alias(c) for c in ("no_value", "value", "n", "n_before")])
    top = present.join(absent, ["column_name", "place"], "left").join(files, "place").withColumn(
        "top", F.array_min(F.array_compact(F.array(holding, lacking))))
    return top.select(
        "file_id", "column_name", round_ratio("gained", (whole("rows") * whole("earlier")), 2).alias("drift_pct"),
        F.col("top.value").alias("moved_value"), round_ratio(whole("top.n"), whole("rows"), 2).alias("file_pct"),
        round_ratio(whole("top.n_before"), whole("earlier"), 2).alias("earlier_pct"))
