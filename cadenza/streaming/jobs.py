"""The store's streaming jobs.

Each takes ``(spark, source, work=None, ...)``: ``source`` is a folder of
tables (the job streams its table file) or a :class:`cadenza.Store`, or a
folder where a feed's files land; ``work`` holds the checkpoint and the
output tables (a new folder under the session's checkpoint directory by
default). Each returns its output table as read after the stream stopped.
"""

from __future__ import annotations

import datetime
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators.dedup import latest_per_key
from cadenza.operators.sequences import micros, sessions_by_gap
from cadenza.session import work_dir
from cadenza.sources.changes import ChangeTable
from cadenza.sources.schemas import SCHEMAS
from cadenza.sources.snapshots import SnapshotTable
from cadenza.sources.store import CURRENT_VIEWS_SQL, Store, as_store
from cadenza.streaming.feeds import foreach_batch, read_feed, read_feed_paths, read_files, schema_problem


def _work(spark: SparkSession, work: str | None, name: str) -> str:
    return (work or work_dir(spark, name)).rstrip("/")


def _upsert(table: SnapshotTable, key: list[str]):
    """A foreachBatch handler replacing rows of the stored table by key."""
    def handle(changed: DataFrame, batch_id: int) -> None:
        label = str(batch_id)
        if label in table.committed():
            return
        state = table.current()
        kept = changed if state is None else state.join(changed.select(*key), key, "left_anti").unionByName(changed)
        table.commit(kept, [label])
    return handle


def stream_invoice_dedup(spark: SparkSession, source: str | Store, work: str | None = None,
                         files_per_batch: int | None = None) -> DataFrame:
    """Drop re-delivered invoices (a repeated (invoice_id, loaded_at)) from
    the invoice stream and append the rest to the output table; corrected
    re-sends, with another loaded_at, pass. The de-duplication state lives in
    the checkpoint, so it survives restarts; each micro-batch appends its own
    folder, rewritten if the batch is replayed. Columns: the ten invoice columns."""
    work = _work(spark, work, "invoice_dedup")
    stream = read_feed(spark, source, "invoice", files_per_batch).dropDuplicates(["invoice_id", "loaded_at"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/invoices/batch={batch_id}")

    foreach_batch(stream, handle, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/invoices").drop("batch")


def _changed_groups(invoices: ChangeTable, batch_id: int, group: str, version: str) -> tuple[DataFrame, DataFrame]:
    """The values of ``group`` that a micro-batch of invoices may change, and the invoices that count for them.

    An invoice can have versions in several batches and groups; the one with the
    greatest ``version`` counts. Groups of all its versions are rebuilt, so that
    an invoice that moves leaves its old group."""
    rows = invoices.rows()
    arrived = rows.filter(F.col("batch") == batch_id).select("invoice_id").distinct()
    touched = rows.join(arrived, "invoice_id", "left_semi").select(group).distinct()
    versions = rows.join(rows.join(touched, group, "left_semi").select("invoice_id").distinct(), "invoice_id", "left_semi")
    counted = latest_per_key(versions.drop("batch"), ["invoice_id"], version)
    return touched, counted.join(touched, group, "left_semi")


def stream_customer_last_purchase(spark: SparkSession, source: str | Store, work: str | None = None,
                                  files_per_batch: int | None = None) -> DataFrame:
    """Keep each customer's first and latest purchase and invoice count
    current as invoices stream in, in any order and with late rows.

    Of an invoice's rows with a customer the one loaded last counts, so an
    invoice counts once, and one that moves to another customer revises both.
    After every micro-batch the customers it touched are rebuilt and written;
    a customer left without invoices has no row in the result.
    Columns: customer_id, first_purchase, last_purchase, invoices."""
    work = _work(spark, work, "customer_last_purchase")
    seen = ChangeTable(spark, f"{work}/invoices", "invoice_id bigint, customer_id bigint, "
                                                  "invoice_date timestamp_ntz, loaded_at timestamp_ntz")
    table = ChangeTable(spark, f"{work}/customers", "customer_id bigint, first_purchase timestamp_ntz, "
                                                    "last_purchase timestamp_ntz, invoices bigint")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("customer_id").isNotNull()).select(
            "invoice_id", "customer_id", "invoice_date", "loaded_at")
        seen.append(latest_per_key(rows, ["invoice_id"], "loaded_at"), batch_id)
        touched, invoices = _changed_groups(seen, batch_id, "customer_id", "loaded_at")
        rebuilt = invoices.groupBy("customer_id").agg(
            F.min("invoice_date").alias("first_purchase"), F.max("invoice_date").alias("last_purchase"),
            F.count(F.lit(1)).alias("invoices"))
        table.append(touched.join(rebuilt, "customer_id", "left").fillna({"invoices": 0}), batch_id)

    foreach_batch(read_feed(spark, source, "invoice", files_per_batch), handle, f"{work}/checkpoint")
    return table.current("customer_id").filter("invoices > 0").select(
        "customer_id", "first_purchase", "last_purchase", "invoices")


def stream_genre_revenue(spark: SparkSession, source: str | Store, work: str | None = None,
                         tables: str | Store | None = None, files_per_batch: int | None = None) -> DataFrame:
    """Running lines, units and revenue per genre as invoice lines stream in;
    a repeated invoice_line_id counts once. ``tables`` supplies the static
    track and genre tables (default: ``source``). The result table is updated
    after every micro-batch. Columns: genre_id, genre_name, lines, units, revenue."""
    work = _work(spark, work, "genre_revenue")
    store = as_store(spark, tables if tables is not None else source)
    tracks = store.tracks().select("track_id", "genre_id").filter(F.col("genre_id").isNotNull())
    genres = store.genres().select("genre_id", F.col("name").alias("genre_name"))
    table = SnapshotTable(spark, f"{work}/genres")
    stream = (read_feed(spark, source, "invoice_line", files_per_batch)
              .dropDuplicates(["invoice_line_id"])
              .join(tracks, "track_id").join(genres, "genre_id")
              .groupBy("genre_id", "genre_name")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("quantity").cast("bigint").alias("units"),
                   F.sum((F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)"))
                   .cast("decimal(38,2)").alias("revenue")))
    foreach_batch(stream, _upsert(table, ["genre_id"]), f"{work}/checkpoint", "update")
    current = table.current()
    return current if current is not None else spark.createDataFrame(
        [], "genre_id bigint, genre_name string, lines bigint, units bigint, revenue decimal(38,2)")


def _line_problem() -> F.Column:
    return (F.when(F.col("invoice_id").isNull(), "null_invoice")
            .when(F.col("track_id").isNull(), "null_track")
            .when(F.col("unit_price").isNull(), "null_price")
            .when(F.col("quantity") <= 0, "nonpositive_quantity"))


def stream_ingest_invoice_lines(spark: SparkSession, source: str | Store, work: str | None = None,
                                files_per_batch: int | None = None) -> DataFrame:
    """Ingest the invoice-line feed: reject files that do not match the
    declared schema and list them with the reason in a table, ingest each
    invoice_line_id once, write invalid lines with their reason to a
    quarantine table and append valid ones to the lines table. A file that
    can't be read fails its micro-batch, which the next run repeats. Each
    micro-batch writes its own folders, overwritten if the batch is replayed,
    so a restart neither loses nor repeats lines.
    Columns: invoice_line_id, invoice_id, track_id, unit_price, quantity."""
    work = _work(spark, work, "ingest_lines")
    schema = SCHEMAS["invoice_line"]

    def append(rows: DataFrame, table: str, batch_id: int) -> None:
        # Copies of a line are identical, so all of them go to the same table.
        fresh = rows.dropDuplicates(["invoice_line_id"])
        if batch_id:
            stored = (spark.read.schema("invoice_line_id bigint, batch bigint").parquet(f"{work}/{table}")
                      .filter(F.col("batch") < batch_id))
            fresh = fresh.join(stored, "invoice_line_id", "left_anti")
        fresh.write.mode("overwrite").parquet(f"{work}/{table}/batch={batch_id}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        paths = [row["path"] for row in batch.collect()]
        with ThreadPoolExecutor(16) as pool:
            problems = list(pool.map(lambda path: schema_problem(spark, path, schema), paths))
        rejected = [(path, problem) for path, problem in zip(paths, problems) if problem]
        spark.createDataFrame(rejected, "path string, reason string").write.mode("overwrite").parquet(
            f"{work}/rejected/batch={batch_id}")
        lines = read_files(spark, [path for path, problem in zip(paths, problems) if not problem], schema)
        flagged = lines.withColumn("reason", _line_problem())
        append(flagged.filter(F.col("reason").isNull()).drop("reason"), "lines", batch_id)
        append(flagged.filter(F.col("reason").isNotNull()), "quarantine", batch_id)

    foreach_batch(read_feed_paths(spark, source, "invoice_line", files_per_batch), handle, f"{work}/checkpoint")
    return spark.read.parquet(f"{work}/lines").drop("batch")


def stream_daily_revenue(spark: SparkSession, source: str | Store, work: str | None = None,
                         lateness: datetime.timedelta = datetime.timedelta(days=2),
                         files_per_batch: int | None = None) -> DataFrame:
    """Daily invoice revenue by invoice_date from the invoice stream.

    A row is on time when loaded_at - invoice_date <= ``lateness``; late rows
    go to a side table and never change a day. Per invoice_id only its
    earliest-loaded on-time row counts. After every micro-batch the days it
    changed are written with their result so far. The feed arrives in loaded_at
    order, so a day can no longer change once the stream has passed its end plus
    ``lateness``; it is then marked as final in the stored table ``days``.
    Reading a feed in several runs gives the same days as one run.
    Columns: day, invoices, revenue.
    """
    work = _work(spark, work, "daily_revenue")
    seen = ChangeTable(spark, f"{work}/invoices", "invoice_id bigint, day timestamp_ntz, total decimal(10,2), earliest bigint")
    days = ChangeTable(spark, f"{work}/days", "day timestamp_ntz, invoices bigint, revenue decimal(38,2), "
                                              "is_final boolean, seen_until timestamp_ntz")
    on_time = (F.col("loaded_at") - F.col("invoice_date")) <= F.lit(lateness)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.filter(~on_time).write.mode("overwrite").parquet(f"{work}/late/batch={batch_id}")
        rows = batch.filter(on_time).select(
            "invoice_id", F.date_trunc("day", "invoice_date").cast("timestamp_ntz").alias("day"), "total",
            F.negative(micros("loaded_at")).alias("earliest"))
        seen.append(latest_per_key(rows, ["invoice_id"], "earliest"), batch_id)
        touched, invoices = _changed_groups(seen, batch_id, "day", "earliest")
        rebuilt = touched.join(invoices.groupBy("day").agg(
            F.count(F.lit(1)).alias("invoices"), F.sum("total").cast("decimal(38,2)").alias("revenue")), "day", "left")
        earlier = days.current("day", batch_id)
        until = [x for x in (batch.agg(F.max("loaded_at")).first()[0], earlier.agg(F.max("seen_until")).first()[0]) if x]
        passed = F.lit(max(until, default=None)).cast("timestamp_ntz")
        is_final = F.coalesce(F.col("day") + F.expr("INTERVAL 1 DAY") + F.lit(lateness) < passed, F.lit(False))
        closing = earlier.filter(~F.col("is_final") & is_final).join(touched, "day", "left_anti")
        changed = rebuilt.fillna({"invoices": 0}).unionByName(closing.select("day", "invoices", "revenue"))
        days.append(changed.select("*", is_final.alias("is_final"), passed.alias("seen_until")), batch_id)

    foreach_batch(read_feed(spark, source, "invoice", files_per_batch), handle, f"{work}/checkpoint")
    return days.current("day").filter("invoices > 0").select("day", "invoices", "revenue")


def sessions(invoices: DataFrame, gap: datetime.timedelta) -> DataFrame:
    """Buying sessions per customer: a session ends when the next invoice
    comes more than ``gap`` after the previous one. Invoices are cut into
    sessions over range-partitioned, sorted data, so one very large account
    is spread over many tasks.
    Columns: customer_id, session_start, session_end, invoices, revenue."""
    gap_us = int(gap / datetime.timedelta(microseconds=1))
    cut = sessions_by_gap(invoices.withColumn("_cents", (F.col("total") * 100).cast("long")),
                          "customer_id", "invoice_date", "_cents", gap_us)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return cut.select(
        "customer_id",
        F.timestamp_add("MICROSECOND", F.col("first"), epoch).alias("session_start"),
        F.timestamp_add("MICROSECOND", F.col("last"), epoch).alias("session_end"),
        F.col("n").alias("invoices"),
        (F.col("cents").cast("decimal(38,0)") / 100).cast("decimal(38,2)").alias("revenue"))


def stream_purchase_sessions(spark: SparkSession, source: str | Store, work: str | None = None,
                             gap: datetime.timedelta = datetime.timedelta(days=30),
                             files_per_batch: int | None = None) -> DataFrame:
    """Group each customer's purchases into sessions separated by more than
    ``gap`` from the invoice stream, late rows included: per invoice_id its
    earliest-loaded row counts. After every micro-batch the sessions of the
    customers it touched are rebuilt and written. Columns: customer_id, session_start, session_end, invoices, revenue."""
    work = _work(spark, work, "purchase_sessions")
    seen = ChangeTable(spark, f"{work}/invoices", "invoice_id bigint, customer_id bigint, invoice_date timestamp_ntz, "
                                                  "total decimal(10,2), earliest bigint")
    table = ChangeTable(spark, f"{work}/sessions", "customer_id bigint, session_start timestamp_ntz, "
                                                   "session_end timestamp_ntz, invoices bigint, revenue decimal(38,2)")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("customer_id").isNotNull()).select(
            "invoice_id", "customer_id", "invoice_date", "total", F.negative(micros("loaded_at")).alias("earliest"))
        seen.append(latest_per_key(rows, ["invoice_id"], "earliest"), batch_id)
        touched, invoices = _changed_groups(seen, batch_id, "customer_id", "earliest")
        table.append(touched.join(sessions(invoices, gap), "customer_id", "left").fillna({"invoices": 0}), batch_id)

    foreach_batch(read_feed(spark, source, "invoice", files_per_batch), handle, f"{work}/checkpoint")
    return table.current("customer_id").filter("invoices > 0").select(
        "customer_id", "session_start", "session_end", "invoices", "revenue")


STREAM_INVOICE_DEDUP_SQL = """
SELECT * FROM invoice QUALIFY row_number() OVER (PARTITION BY invoice_id, loaded_at ORDER BY loaded_at) = 1
"""

STREAM_CUSTOMER_LAST_PURCHASE_SQL = """
WITH counted AS (
    SELECT * FROM invoice WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at DESC) = 1
)
SELECT customer_id, MIN(invoice_date) AS first_purchase, MAX(invoice_date) AS last_purchase, COUNT(*) AS invoices
FROM counted GROUP BY customer_id
"""

STREAM_GENRE_REVENUE_SQL = CURRENT_VIEWS_SQL + """
SELECT g.genre_id, g.name AS genre_name, COUNT(*) AS lines, CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
FROM cur_line l JOIN cur_track t ON l.track_id = t.track_id JOIN genre g ON t.genre_id = g.genre_id
GROUP BY g.genre_id, g.name
"""

STREAM_INGEST_INVOICE_LINES_SQL = CURRENT_VIEWS_SQL + """
SELECT * FROM cur_line
WHERE invoice_id IS NOT NULL AND track_id IS NOT NULL AND unit_price IS NOT NULL AND quantity > 0
"""

STREAM_DAILY_REVENUE_SQL = """
WITH on_time AS (
    SELECT * FROM invoice WHERE loaded_at - invoice_date <= INTERVAL 2 DAY
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at) = 1
)
SELECT CAST(date_trunc('day', invoice_date) AS TIMESTAMP) AS day, COUNT(*) AS invoices,
       CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM on_time GROUP BY 1
"""

STREAM_PURCHASE_SESSIONS_SQL = """
WITH firsts AS (
    SELECT * FROM invoice WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY invoice_id ORDER BY loaded_at) = 1
), flagged AS (
    SELECT *, CASE WHEN invoice_date - LAG(invoice_date) OVER w > INTERVAL 30 DAY
                   OR LAG(invoice_date) OVER w IS NULL THEN 1 ELSE 0 END AS s
    FROM firsts WINDOW w AS (PARTITION BY customer_id ORDER BY invoice_date, invoice_id)
), numbered AS (
    SELECT *, SUM(s) OVER (PARTITION BY customer_id ORDER BY invoice_date, invoice_id
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
    FROM flagged
)
SELECT customer_id, MIN(invoice_date) AS session_start, MAX(invoice_date) AS session_end,
       COUNT(*) AS invoices, CAST(SUM(total) AS DECIMAL(38,2)) AS revenue
FROM numbered GROUP BY customer_id, session
"""
