"""Layered table storage: bronze, silver, gold and report tables.

A ``Warehouse`` keeps each table as Parquet (or another file format) at
``<root>/<layer>/<name>`` and registers it in the session catalog as an
external table of the layer's database, so SQL users can query it by name.
Writes replace a table whole; a rerun never appends.

Plain Parquet overwrite is not atomic and keeps no table id: a job stopped in
the middle of a write leaves that table partial until the job is rerun, which
then replaces it whole.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Error conditions of a read that finds no data, as opposed to storage that fails.
NO_DATA = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")
DEFAULT_DATABASES = {"bronze": "bronze", "silver": "silver", "gold": "gold", "reports": "reports"}


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass
class Warehouse:
    """Named, layered tables under one storage root."""

    spark: SparkSession
    root: str
    databases: dict[str, str] = field(default_factory=lambda: dict(DEFAULT_DATABASES))
    format: str = "parquet"

    def location(self, layer: str, name: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{name}"

    def table_name(self, layer: str, name: str) -> str:
        return f"{_quote(self.databases[layer])}.{_quote(name)}"

    def ensure_database(self, layer: str) -> None:
        db = self.databases[layer]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {_quote(db)} "
            f"LOCATION '{self.root.rstrip('/')}/_catalog/{db}.db'"
        )

    def overwrite(self, df: DataFrame, layer: str, name: str,
                  partition_by: Sequence[str] | None = None) -> DataFrame:
        """Replace the table whole with ``df`` and return it read back from storage."""
        self.ensure_database(layer)
        writer = df.write.format(self.format).mode("overwrite").option(
            "path", self.location(layer, name)
        )
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.saveAsTable(self.table_name(layer, name))
        return self.read(layer, name)

    def register(self, layer: str, name: str) -> DataFrame:
        """Register files already written at the table's location and return the table.

        Partition folders (``key=value``) are discovered from storage.  An entry
        that already names this location is refreshed in place, so the table is
        never missing from the catalog meanwhile.
        """
        self.ensure_database(layer)
        qualified = f"{self.databases[layer]}.{name}"
        if self.exists(layer, name) and not self._is_here(layer, name):
            self.spark.sql(f"DROP TABLE {self.table_name(layer, name)}")
        if self.exists(layer, name):
            self.spark.catalog.refreshTable(qualified)
        else:
            self.spark.catalog.createTable(qualified, path=self.location(layer, name), source=self.format)
        if any(c.isPartition for c in self.spark.catalog.listColumns(qualified)):
            self.spark.sql(f"ALTER TABLE {self.table_name(layer, name)} RECOVER PARTITIONS")
        return self.read(layer, name)

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` to a staging folder and read it back, cutting its lineage.

        Used before a table is rewritten from data that includes the table
        itself; the staged files live on the warehouse's shared storage.
        """
        path = f"{self.root.rstrip('/')}/_staging/{name}"
        df.write.format(self.format).mode("overwrite").save(path)
        return self.spark.read.format(self.format).load(path)

    def write_partitions(self, df: DataFrame, layer: str, name: str, column: str) -> None:
        """Write ``df`` over the partitions it has rows of, each gathered first so that it is stored in few files."""
        (df.hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column)
         .format(self.format).save(self.location(layer, name)))

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str, values: Sequence) -> DataFrame:
        """Replace the partitions ``values`` of a table by the rows of ``df``; those without rows end up empty.

        ``df`` holds rows of these partitions only and does not read the table itself.
        """
        self.ensure_database(layer)
        self.write_partitions(df, layer, name, column)
        table = self.register(layer, name)
        filled = {r[0] for r in df.select(column).distinct().collect()}
        empty = self.spark.createDataFrame([], table.drop(column).schema)
        for value in set(values) - filled:
            self.spark.sql(f"INSERT OVERWRITE {self.table_name(layer, name)} PARTITION ({_quote(column)} = {{value}}) SELECT * FROM {{rows}}".replace(
                "{value}", str(value) if isinstance(value, int) else "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"), rows=empty)
        return self.register(layer, name)

    def read(self, layer: str, name: str) -> DataFrame:
        return self.spark.table(self.table_name(layer, name))

    def read_files(self, layer: str, name: str) -> DataFrame:
        """Read the table's files directly, without the catalog."""
        return self.spark.read.format(self.format).load(self.location(layer, name))

    def has_files(self, layer: str, name: str) -> bool:
        """True when data has been written at the table's location; storage errors are raised."""
        return self.stored(layer, name) is not None

    def stored(self, layer: str, name: str) -> DataFrame | None:
        """The table as its files have it, or None when there are none.

        What to merge with is decided by the data: a catalog can be new or have
        lost an entry while the table is still there.
        """
        try:
            return self.read_files(layer, name)
        except AnalysisException as error:
            if error.getCondition() in NO_DATA:
                return None
            raise

    def current_location(self, layer: str, name: str) -> str:
        """The folder the catalog entry reads, which ``switch`` may have moved."""
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.table_name(layer, name)}").where("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else ""

    def switch(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Replace a table by ``df``, which may read the table itself, in one step.

        The rows are written to a new folder and the catalog entry is pointed at it, so readers see
        the old table or the new one and a stopped write changes nothing.  The old folder stays.
        """
        folder = f"{self.location(layer, name)}@{uuid.uuid4().hex[:12]}"
        df.write.format(self.format).save(folder)
        self.spark.sql(f"ALTER TABLE {self.table_name(layer, name)} SET LOCATION '{folder}'")
        self.spark.catalog.refreshTable(f"{self.databases[layer]}.{name}")
        return self.read(layer, name)

    def _is_here(self, layer: str, name: str) -> bool:
        """Whether the catalog entry names this warehouse's location."""
        plain = [re.sub("^file:/+", "/", p.rstrip("/")) for p in (self.current_location(layer, name), self.location(layer, name))]
        return plain[0] == plain[1]

    def exists(self, layer: str, name: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.databases[layer]}.{name}")

    def publish_view(self, layer: str, name: str, select_sql: str) -> DataFrame:
        """Create or replace a persistent view of the layer's database."""
        self.ensure_database(layer)
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.table_name(layer, name)} AS {select_sql}")
        return self.read(layer, name)


def files_stamp(spark: SparkSession, paths: Sequence[str]) -> str:
    """A text that changes when a file under ``paths`` is added, removed or rewritten.

    Names, sizes and times are taken from a file listing spread over tasks; no content is read.
    """
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(list(paths))
              .select(F.xxhash64("path", "modificationTime", "length").alias("h"), "length"))
    row = listed.agg(F.count("h"), F.coalesce(F.sum("length"), F.lit(0)), F.coalesce(F.bit_xor("h"), F.lit(0))).first()
    return "-".join(str(v) for v in row)


def table_detail(spark: SparkSession, table: str) -> DataFrame:
    """One row describing a file-based table's storage: format, location, files, bytes, rows.

    Format and location come from the catalog; the data files are listed by a
    distributed ``binaryFile`` scan that reads no file content, so the count
    and byte total scale with the number of files, not their size.
    """
    info = {
        r["col_name"]: r["data_type"]
        for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()
        if r["col_name"] in ("Provider", "Location")
    }
    fmt = (info.get("Provider") or "").lower()
    location = info.get("Location")
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", f"*.{fmt}" if fmt in ("parquet", "orc", "csv", "json") else "*")
        .load(location)
        .select("path", "length")
        .agg(F.count("*").alias("file_count"), F.coalesce(F.sum("length"), F.lit(0)).alias("size_bytes"))
        .first()
    )
    rows = spark.table(table).count()
    return spark.createDataFrame(
        [(table, fmt, location, int(files["file_count"]), int(files["size_bytes"]), int(rows))],
        "table_name string, format string, location string, file_count bigint, "
        "size_bytes bigint, row_count bigint",
    )
