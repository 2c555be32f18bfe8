"""The store's tables as one bundle, and their current-version views.

A :class:`Store` reads each table lazily, checks it against its declared
schema once, and hands out the views every analysis starts from:

- ``invoices()``: one invoice per ``invoice_id``, the latest ``loaded_at``
  (a corrected re-send replaces the earlier version; re-deliveries collapse).
- ``lines()``: one line per ``invoice_line_id`` (repeats are exact copies).
- ``shoppers()``: one customer row per ``customer_id``, the latest ``updated_at``.
- ``payments()``: one payment per ``payment_id``, the latest ``paid_at``.
- ``tracks()``: one track per ``track_id``; of a re-priced track the whole
  row with the higher price is kept.

The views are DataFrame objects, not cached data: an analysis that reads a
view twice lets Spark reuse the exchange instead of scanning twice.
"""

from __future__ import annotations

import math
import os
import threading
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.dedup import latest_per_key, one_per_key, one_per_key_max
from cadenza.session import work_dir
from cadenza.sources.schemas import SCHEMAS, check_schema


#: Rows of a table that one task gets when sales are dealt out by invoice.
ROWS_PER_TASK = 250_000


class Store:
    """A music store's raw tables: genre, artist, album, track, playlist,
    shopper, invoice and invoice_line, and where the store has them
    media_type, album_release, shopper_profile and payment."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None,
                 path: str | None = None, database: str | None = None):
        self.spark = spark
        self.path = path
        self.database = database
        self._raw: dict[str, DataFrame] = dict(tables or {})
        self._views: dict[str, DataFrame] = {}
        self._tasks = 0
        self._lock = threading.RLock()  # analyses that run at once build a view only once
        #: Store the intermediate tables that several analyses use. Worth its cost if more than one will run.
        self.share = False

    @classmethod
    def from_path(cls, spark: SparkSession, path: str) -> Store:
        """Tables stored as ``<path>/<table>.parquet`` (a file or a folder each)."""
        return cls(spark, path=path)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> Store:
        """Tables registered in a catalog database under their own names."""
        return cls(spark, database=database)

    def table_location(self, name: str) -> str:
        if self.path is None:
            raise ValueError("this store is not read from a folder")
        return os.path.join(self.path, f"{name}.parquet")

    def raw(self, name: str) -> DataFrame:
        """The raw table with its declared columns, in declared order.

        Files are read with the declared schema, which spares a schema
        inference job per table; a column stored with an incompatible type
        fails when it is read. ``validated`` checks the stored schema first.
        """
        if name not in SCHEMAS:
            raise KeyError(f"unknown store table {name!r}; tables are {', '.join(SCHEMAS)}")
        if name not in self._raw:
            if self.database is not None:
                df = self.spark.table(f"{self.database}.{name}")
                check_schema(name, df.schema)
            elif self.path is not None:
                df = self.spark.read.schema(SCHEMAS[name]).parquet(self.table_location(name))
            else:
                raise KeyError(f"store has no table {name!r}")
            self._raw[name] = df.select(*SCHEMAS[name].fieldNames())
        return self._raw[name]

    def validated(self, name: str) -> DataFrame:
        """The raw table after checking its stored schema: raises
        :class:`SchemaMismatch` for a missing or mistyped declared column."""
        if self.path is not None and name not in self._raw:
            stored = self.spark.read.parquet(self.table_location(name))
            check_schema(name, stored.schema)
            return stored.select(*SCHEMAS[name].fieldNames())
        df = self.raw(name)
        check_schema(name, df.schema)
        return df

    def _view(self, name: str, build) -> DataFrame:
        with self._lock:
            if name not in self._views:
                self._views[name] = build()
            return self._views[name]

    def stored(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table that ``build`` describes, written at its first use to a new
        folder under the session's shared folder and read from there."""
        def write() -> DataFrame:
            rows, path = build(), work_dir(self.spark, name)
            rows.write.parquet(path)
            return self.spark.read.schema(rows.schema).parquet(path)

        return self._view(name, write)

    def shared(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """``stored`` if several analyses ``share`` this store, else the plain query."""
        return self.stored(name, build) if self.share else build()

    def _has(self, name: str) -> bool:
        return (name in self._raw or self.path is not None
                or self.database is not None and self.spark.catalog.tableExists(f"{self.database}.{name}"))

    def sales_tasks(self) -> int:
        """Number of tasks over which sales are dealt out by invoice.

        It grows with the tables, so that the memory of a task does not. Sales
        rows are small once compressed, so sizing tasks by bytes would put
        millions of them into one task.
        """
        if not self._tasks:
            rows = max([self.raw(name).count() for name in ("invoice", "invoice_line") if self._has(name)], default=0)
            self._tasks = max(math.ceil(rows / ROWS_PER_TASK), self.spark.sparkContext.defaultParallelism)
        return self._tasks

    def invoices(self) -> DataFrame:
        # Dealt out like the lines, so that joins by invoice need no other shuffle.
        return self._view("invoice", lambda: latest_per_key(
            self.raw("invoice").repartition(self.sales_tasks(), "invoice_id"), ["invoice_id"], "loaded_at"))

    def lines(self) -> DataFrame:
        # Repeated line ids are identical rows, so de-duplicating on
        # (invoice_id, invoice_line_id) after hash-partitioning by invoice_id
        # keeps the same rows, and the partitioning is then reused by joins
        # with invoices and by per-basket work: the largest table is
        # shuffled once instead of twice.
        return self._view("invoice_line", lambda: one_per_key(
            self.raw("invoice_line").repartition(self.sales_tasks(), "invoice_id"), ["invoice_id", "invoice_line_id"]))

    def shoppers(self) -> DataFrame:
        return self._view("shopper", lambda: latest_per_key(
            self.raw("shopper"), ["customer_id"], "updated_at"))

    def tracks(self) -> DataFrame:
        return self._view("track", lambda: one_per_key_max(
            self.raw("track"), ["track_id"], "unit_price"))

    def payments(self) -> DataFrame:
        # Compared as whole rows, so a payment without a date keeps its amount.
        row = F.max(F.struct("paid_at", "invoice_id", "amount", "method")).alias("row")
        return self._view("payment", lambda: self.raw("payment").groupBy("payment_id").agg(row)
                          .select("payment_id", "row.*"))

    def genres(self) -> DataFrame:
        return self.raw("genre")

    def albums(self) -> DataFrame:
        return self.raw("album")

    def artists(self) -> DataFrame:
        return self.raw("artist")

    def playlists(self) -> DataFrame:
        return self.raw("playlist")


def as_store(spark: SparkSession, source: str | Store) -> Store:
    """Accept a folder path or an existing :class:`Store`."""
    if isinstance(source, Store):
        return source
    return Store.from_path(spark, source)


def replace_rows(spark: SparkSession, table: str, rows: DataFrame) -> None:
    """Make ``rows`` the content of a catalog table. They are written to a new
    folder first and the table is then pointed at it, so readers and a job that
    fails half-way see either the old rows or the new ones."""
    location = f"{work_dir(spark, 'table_rows')}/rows"
    rows.write.parquet(location)
    if spark.catalog.tableExists(table):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{location}'")


# DuckDB SQL for the current-version views, written in the plain window form;
# the oracle queries of the analyses start with it.
CURRENT_VIEWS_SQL = """
WITH cur_invoice AS (
    SELECT * FROM invoice
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1
), cur_line AS (
    SELECT * FROM invoice_line
    QUALIFY row_number() OVER (PARTITION BY invoice_line_id ORDER BY invoice_line_id) = 1
), cur_shopper AS (
    SELECT * FROM shopper
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), cur_track AS (
    SELECT * FROM track
    QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY unit_price DESC) = 1
)"""
