"""The stored sales by month, country and genre, kept right night by night.

A run works out what its new rows change: it takes the affected invoices out of
the sums as they counted before and adds them as they count now. Corrected
invoices and customers who move therefore revise past months, and the rest of
the history is not summed again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import month_start
from cadenza.functions.money import money
from cadenza.operators.dedup import latest_per_key, newer_rows, one_per_key
from cadenza.operators.skew import spread_join
from cadenza.plans.lines import frequent_tracks, line_revenue, sum_units
from cadenza.session import work_dir
from cadenza.sources.runs import RunTables
from cadenza.sources.store import CURRENT_VIEWS_SQL, Store, as_store

_MEASURES = "lines bigint, units bigint, revenue decimal(38,2)"
_TABLES = {
    "invoices": "invoice_id bigint, loaded_at timestamp_ntz, month timestamp_ntz, customer_id bigint",
    "homes": "customer_id bigint, updated_at timestamp_ntz, country string",
    "items": f"invoice_id bigint, genre_id bigint, {_MEASURES}",
    "cube": f"month timestamp_ntz, country string, genre_id bigint, {_MEASURES}",
}
_CELL = ["month", "country", "genre_id"]


def _items(store: Store, invoices: DataFrame) -> DataFrame:
    """Lines, units and revenue per invoice and genre over the lines of ``invoices`` with a known track."""
    lines = one_per_key(store.raw("invoice_line").join(invoices, "invoice_id", "left_semi"),
                        ["invoice_id", "invoice_line_id"])
    tracks = store.tracks().select("track_id", "genre_id")
    return (spread_join(lines, tracks, "track_id", "invoice_line_id", frequent_tracks(store))
            .groupBy("invoice_id", "genre_id")
            .agg(F.count(F.lit(1)).alias("lines"), sum_units(),
                 money(F.sum(F.coalesce(line_revenue(), F.lit(0)))).alias("revenue")))


def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.sum("lines").alias("lines"), F.sum("units").alias("units"),
                                   money(F.sum("revenue")).alias("revenue"))


def refresh_sales_cube(spark: SparkSession, source: str | Store, table_dir: str | None = None) -> DataFrame:
    """Take in new invoices, lines and customer changes, and return the stored
    sales by month, country of the customer and genre.

    ``source`` holds the feeds so far, or only the rows since the last run; rows
    that were taken in before change nothing. An invoice's lines come with its
    first version. ``table_dir`` keeps the tables between runs; by default a new
    folder is used. A run is published as a whole at its end, so a stopped run
    leaves the previous figures in place and the next one takes in its rows.

    Customers without a row or country, and tracks without a genre, are groups
    of their own (NULL). Lines without an invoice or track don't count, and a
    missing price adds nothing to revenue.
    Columns: month, country, genre_id, units, revenue.
    """
    store = as_store(spark, source)
    tables = RunTables(spark, table_dir or work_dir(spark, "sales_cube"), _TABLES)
    seen, known_homes = tables.rows("invoices"), tables.rows("homes")
    feed = store.raw("invoice").select("invoice_id", "loaded_at", month_start("invoice_date").alias("month"), "customer_id")
    fresh = tables.write("invoices", newer_rows(feed, seen, "invoice_id", "loaded_at"))
    homes = tables.write("homes", newer_rows(store.raw("shopper").select("customer_id", "updated_at", "country"),
                                             known_homes, "customer_id", "updated_at"))
    if not (fresh.isEmpty() and homes.isEmpty()):
        first = fresh.join(seen, "invoice_id", "left_anti")
        items = tables.rows("items").unionByName(tables.write("items", _items(store, first)))
        changes = _changes(seen, fresh, known_homes, homes, items)
        cube = _add_up(tables.latest("cube").unionByName(changes), _CELL).filter("lines > 0")
        tables.write("cube", cube)
        tables.publish()
    return tables.latest("cube").select(*_CELL, "units", "revenue")


def _changes(seen: DataFrame, fresh: DataFrame, known_homes: DataFrame, homes: DataFrame,
             items: DataFrame) -> DataFrame:
    """What new versions of invoices (``fresh``) and of customers (``homes``) add to each cell of the cube."""
    # Only customers whose country changed, or who had no row before, can move sales between cells.
    before = latest_per_key(known_homes.join(homes, "customer_id", "left_semi"), ["customer_id"], "updated_at")
    moved = (homes.join(before.select("customer_id", F.col("country").alias("_before")), "customer_id", "left")
             .filter(~F.col("country").eqNullSafe(F.col("_before"))))
    touched = (seen.join(moved, "customer_id", "left_semi").select("invoice_id")
               .union(fresh.select("invoice_id")).distinct())

    def counted(invoices: DataFrame, countries: DataFrame) -> DataFrame:
        current = latest_per_key(invoices.join(touched, "invoice_id", "left_semi"), ["invoice_id"], "loaded_at")
        # Summed per customer first, so that a very large account meets its country in few rows.
        sums = _add_up(current.join(items, "invoice_id"), ["month", "customer_id", "genre_id"])
        country = latest_per_key(countries, ["customer_id"], "updated_at").select("customer_id", "country")
        return sums.join(country, "customer_id", "left").select(*_CELL, "lines", "units", "revenue")

    was = counted(seen, known_homes)
    now = counted(seen.unionByName(fresh), known_homes.unionByName(homes))
    return now.unionByName(was.select(*_CELL, *[(-F.col(c)).alias(c) for c in ("lines", "units", "revenue")]))


REFRESH_SALES_CUBE_SQL = CURRENT_VIEWS_SQL + """
SELECT CAST(date_trunc('month', i.invoice_date) AS TIMESTAMP) AS month, c.country, t.genre_id,
       CAST(SUM(l.quantity) AS BIGINT) AS units,
       CAST(SUM(COALESCE(l.unit_price * l.quantity, 0)) AS DECIMAL(38,2)) AS revenue
FROM cur_line l JOIN cur_invoice i ON l.invoice_id = i.invoice_id
JOIN cur_track t ON l.track_id = t.track_id
LEFT JOIN cur_shopper c ON i.customer_id = c.customer_id
GROUP BY ALL
"""
