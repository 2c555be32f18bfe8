"""Sales-line building blocks shared by the analyses.

Three sales measures exist: units (sum of quantity), line revenue (sum of
unit_price x quantity, NULL prices skipped) and invoice revenue (sum of
invoice totals). The helpers aggregate facts on ids first and attach names
afterwards: the line table is the largest and its popularity is skewed (one
track can sit on a tenth of all lines), and a partial aggregation collapses a
hot key on every map task before anything is shuffled or joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.money import money
from cadenza.operators.skew import frequent_keys
from cadenza.sources.store import Store


def line_revenue() -> Column:
    """unit_price x quantity as ``decimal(21,2)``; NULL when the price is NULL."""
    return (F.col("unit_price") * F.col("quantity")).cast("decimal(21,2)")


def sum_revenue(name: str = "total_sales") -> Column:
    return F.sum(line_revenue()).cast("decimal(38,2)").alias(name)


def sum_units(name: str = "units") -> Column:
    return F.sum("quantity").cast("bigint").alias(name)


def billed_lines(store: Store, country: str) -> DataFrame:
    """Current lines of current invoices billed to ``country`` (exact text)."""
    invoices = store.invoices().filter(F.col("billing_country") == F.lit(country))
    return store.lines().join(invoices.select("invoice_id"), "invoice_id")


def invoice_lines(store: Store, *invoice_cols: str) -> DataFrame:
    """Current lines joined to their current invoice, keeping ``invoice_cols``."""
    invoices = store.invoices().select("invoice_id", *invoice_cols)
    return store.lines().join(invoices, "invoice_id")


def customer_tracks(store: Store) -> DataFrame:
    """What each customer bought: one row per customer and track, however many
    invoices an account has. Customers need not have a shopper row.
    Columns: customer_id, track_id, units, total_sales."""
    def build() -> DataFrame:
        invoices = store.invoices().select("invoice_id", "customer_id").filter(F.col("customer_id").isNotNull())
        return store.lines().join(invoices, "invoice_id").groupBy("customer_id", "track_id").agg(
            sum_units(), sum_revenue())

    return store.shared("customer_tracks", build)


def country_tracks(store: Store, homes: Column | None = None) -> DataFrame:
    """Revenue per home country of the customer and track, over the shoppers
    that ``homes`` selects. Columns: country, track_id, total_sales."""
    shoppers = store.shoppers().select("customer_id", "country")
    if homes is not None:
        shoppers = shoppers.filter(homes)
    return (customer_tracks(store).join(shoppers, "customer_id").groupBy("country", "track_id")
            .agg(money(F.sum("total_sales")).alias("total_sales")))


def frequent_tracks(store: Store) -> DataFrame:
    """Tracks on so many lines that a join by track must spread them."""
    return store.shared("frequent_tracks", lambda: frequent_keys(
        store.raw("invoice_line").select("track_id"), "track_id"))


def track_dims(store: Store) -> DataFrame:
    """Current tracks with their album's artist id (NULL when unmatched)."""
    albums = store.albums().select("album_id", F.col("artist_id"))
    return store.tracks().select("track_id", F.col("name").alias("track_name"),
                                 "album_id", "genre_id").join(albums, "album_id", "left")


def genres(store: Store) -> DataFrame:
    """The genre dimension as (genre_id, genre_name). Spark broadcasts it when
    its measured size is under the broadcast threshold."""
    return store.genres().select("genre_id", F.col("name").alias("genre_name"))
