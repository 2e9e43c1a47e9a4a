"""Silver kept current at a cost that follows each load's changes.

A load stores only the listings that silver lacked or for which it has a better row, as a
small delta beside the base table.  Files that wait together are loaded together, with the
same deltas as one after the other.  Readers merge both by the silver ranking, which gives
one current row per listing.  Compaction writes the merged rows as the next base and then
appends one row saying which base and which deltas count, so readers switch at once.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.dedup import best_row_struct, keep_best
from tessera.plans.schema import CLEAN_COLUMNS, LISTING_KEY
from tessera.plans.silver import best_listings, cleanse_listings, enrich_listings, silver_ranking
from tessera.sources.tables import Warehouse

LOG_COLUMNS = ("load_number", "file_id", "new_keys", "replaced_keys", "silver_rows")


@dataclass
class DeltaSilver:
    """Silver as a base table and the deltas stored since; ``name`` tells several such tables apart."""

    warehouse: Warehouse
    platforms: DataFrame
    publisher_groups: DataFrame
    name: str = "listings_delta"

    def _append(self, rows: DataFrame, part: str) -> None:
        rows.write.mode("append").format(self.warehouse.format).save(self.warehouse.location("silver", f"{self.name}_{part}"))

    def _stored(self, part: str) -> DataFrame | None:
        return self.warehouse.stored("silver", f"{self.name}_{part}")

    def _base(self) -> tuple[int, int]:
        """Number of the current base table, 0 for none, and the last load that it holds."""
        states = self._stored("state")
        return (0, 0) if states is None else tuple(states.orderBy(F.desc("base")).select("base", "last_load").first())

    def _rows(self) -> DataFrame | None:
        """Base rows and later deltas: several rows for a listing that was improved."""
        base, last_load = self._base()
        deltas = self._stored("changes")
        parts = [self._stored(f"base_{base}").select(*CLEAN_COLUMNS)] if base else []
        parts += [deltas.where(F.col("load_number") > last_load).select(*CLEAN_COLUMNS)] if deltas is not None else []
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None

    def load(self, bronze_rows: DataFrame, file_id: int) -> None:
        """Store what a file adds to silver; loading it again stores nothing."""
        self.load_files(bronze_rows, [file_id])

    def load_files(self, bronze_rows: DataFrame, file_ids: Sequence[int]) -> None:
        """Store what each of the files adds to silver and to the files before it; ``bronze_rows`` holds the rows of all."""
        spark, log = self.warehouse.spark, self.report()
        known = set() if log is None else {r[0] for r in log.where(F.col("file_id").isin(list(file_ids))).select("file_id").collect()}
        new_files = [f for f in dict.fromkeys(file_ids) if f not in known]
        if not new_files:
            return
        last, rows = log.agg(F.max("load_number"), F.max("silver_rows")).first() if log is not None else (0, 0)
        numbers = spark.createDataFrame(list(enumerate(new_files, last + 1)), "load_number int, file_id bigint")
        batch = keep_best(cleanse_listings(bronze_rows), [*LISTING_KEY, "file_id"], silver_ranking(), columns=CLEAN_COLUMNS)
        batch = batch.join(numbers, "file_id").select(*CLEAN_COLUMNS, "load_number")
        current = self._rows()
        if current is not None:
            same = [current[k].eqNullSafe(batch[k]) for k in LISTING_KEY]
            batch = batch.unionByName(current.join(batch, same, "left_semi").withColumn("load_number", F.lit(0)))
        # A row is stored when it ranks before all rows of its listing that were there when its file came.
        earlier = Window.partitionBy(*LISTING_KEY).orderBy("load_number").rangeBetween(Window.unboundedPreceding, -1)
        ranked = batch.withColumn("_rank", best_row_struct(batch, silver_ranking(), [])).withColumn("_before", F.min("_rank").over(earlier))
        better = ranked.where((F.col("load_number") > 0) & (F.col("_before").isNull() | (F.col("_rank") < F.col("_before"))))
        self._append(better.select(*CLEAN_COLUMNS, F.col("_before").isNotNull().alias("known"), "load_number"), "changes")
        # Counted as stored, so that a load stopped before this line is reported in full when it is run again.
        stored = self._stored("changes").where(F.col("load_number") > last).groupBy("load_number").agg(F.count_if(~F.col("known")), F.count_if("known"))
        counts = {number: (new, replaced) for number, new, replaced in stored.collect()}
        entries = []
        for number, file_id in enumerate(new_files, last + 1):
            new, replaced = counts.get(number, (0, 0))
            rows += new
            entries.append((number, file_id, new, replaced, rows, dt.datetime.now(dt.timezone.utc)))
        self._append(spark.createDataFrame(
            entries, "load_number int, file_id bigint, new_keys bigint, replaced_keys bigint, silver_rows bigint, loaded_at timestamp").coalesce(1), "log")

    def compact(self) -> None:
        """Merge the deltas into a new base; what readers see stays the same."""
        base, _ = self._base()
        last_load = self.report().agg(F.max("load_number")).first()[0]
        best_listings(self._rows()).write.mode("overwrite").format(self.warehouse.format).save(
            self.warehouse.location("silver", f"{self.name}_base_{base + 1}"))
        self._append(self.warehouse.spark.createDataFrame([(base + 1, last_load)], "base int, last_load int").coalesce(1), "state")

    def read(self) -> DataFrame:
        """Silver as it stands: one current row per listing."""
        return enrich_listings(best_listings(self._rows()), self.platforms, self.publisher_groups)

    def report(self) -> DataFrame | None:
        """One row per loaded file: what it stored, and silver's rows after it."""
        log = self._stored("log")
        return None if log is None else log.select(*LOG_COLUMNS)
