"""The market reports as one book in reading order, printed from the published flat view."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.labels import DECADE_PERIODS
from tessera.plans import reports
from tessera.plans.schema import GOLD_TABLES
from tessera.sources.tables import Warehouse, files_stamp

BOOK = "market_report_book"

# Report -> how it is built, the columns of a line's label, its value, and the order of its lines.
CHAPTERS = {
    "platform_decade_leaders": (lambda flat: reports.platform_leaders(flat, 5, "kept"), ("decade", "platform"), "sales",
                                (F.asc, "decade"), (F.desc, "sales"), (F.asc_nulls_last, "platform")),
    "decade_regional_sales": (reports.regional_sales, ("decade",), "total_sales", (F.asc, "decade")),
    "genre_publisher_top10": (reports.genre_publisher_top, ("genre", "publisher"), "sales", (F.asc, "rank")),
    "publisher_period_share": (lambda flat: reports.publisher_share(flat, DECADE_PERIODS, 5, "publisher", ranked=True), ("period", "publisher"),
                               "share_pct", (F.asc, "period"), (F.asc, "rank")),
    "publisher_concentration": (reports.publisher_concentration, ("period",), "top5_share_pct", (F.asc, "period")),
    "score_band_sales": (reports.sales_by_score_band, ("band",), "avg_sales", (F.asc, "min_score")),
    "acclaimed_best_sellers": (reports.acclaimed_best_sellers, ("title", "platform"), "sales", (F.asc, "rank")),
}


def book_lines(flat: DataFrame) -> DataFrame:
    """``(report_name, position, label, value)`` of every report over the flat view's rows; NULL in a label is ''."""
    book = None
    for name, (build, label, value, *order) in CHAPTERS.items():
        place = F.row_number().over(Window.partitionBy("report_name").orderBy(*[direction(c) for direction, c in order]))
        lines = build(flat).withColumn("report_name", F.lit(name)).select(
            "report_name", place.alias("position"), F.concat_ws(" | ", *[F.coalesce(c, F.lit("")) for c in label]).alias("label"), F.col(value).alias("value"))
        book = lines if book is None else book.unionByName(lines)
    return book


def report_book(warehouse: Warehouse) -> DataFrame:
    """The stored book if the tables behind the flat view are still the ones it was printed from, else a new one.

    The reports keep a few lines per decade or period, so the book is one sorted file.  It holds the
    stamp of the tables as taken before printing: a view refreshed meanwhile gives a new book next time.
    """
    stamp = files_stamp(warehouse.spark, [warehouse.current_location("gold", name) for name in GOLD_TABLES])
    stored = warehouse.stored("reports", BOOK)
    if stored is None or stored.where(F.col("view_stamp") == stamp).isEmpty():
        lines = book_lines(warehouse.read("gold", "sales_flat")).withColumn("view_stamp", F.lit(stamp))
        stored = warehouse.overwrite(lines.coalesce(1).sortWithinPartitions("report_name", "position"), "reports", BOOK)
    return stored.drop("view_stamp").orderBy("report_name", "position")
