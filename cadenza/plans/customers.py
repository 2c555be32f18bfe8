"""Customer behaviour: favourite tracks and genres, purchase profiles,
cohorts and RFM-style segmentation.

"Buying customers" are customers with at least one current invoice. Per
customer figures are aggregations keyed on ``customer_id``; Spark combines
them map-side, so one very active account costs no more than any other.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import day_diff, month_start, months_before
from cadenza.functions.money import mean2, percent, percent_sql, ratio_sql, round2
from cadenza.functions.text import full_name
from cadenza.operators.ranking import equal_groups
from cadenza.operators.skew import spread_join
from cadenza.plans.lines import customer_tracks, frequent_tracks, genres
from cadenza.sources.store import CURRENT_VIEWS_SQL, Store, as_store


def as_of(store: Store):
    """The newest invoice_date over all current invoices, as a scalar column.
    "Now" is always the data's newest invoice, never the clock."""
    return store.invoices().select(F.max("invoice_date")).scalar()


def top_track_per_customer(spark: SparkSession, source: str | Store) -> DataFrame:
    """Exactly one most-bought track per buying customer by units; ties by
    track_id ascending. Columns: customer_id, track_name, total_quantity_sold."""
    store = as_store(spark, source)
    units = spread_join(customer_tracks(store), store.tracks().select("track_id", F.col("name").alias("track_name")),
                        "track_id", "customer_id", frequent_tracks(store))
    best = F.max(F.struct(F.col("units"), (-F.col("track_id")).alias("neg_id"), "track_name"))
    return (units.groupBy("customer_id").agg(best.alias("b"))
            .join(store.shoppers().select("customer_id"), "customer_id")
            .select("customer_id", F.col("b.track_name").alias("track_name"),
                    F.col("b.units").alias("total_quantity_sold")))


def purchase_profile(spark: SparkSession, source: str | Store) -> DataFrame:
    """Per buying customer: "first last" name, invoice count, mean and sum of
    invoice totals (2 places). Invoices without lines count.
    Columns: customer_id, customer_name, total_purchases, average_order_value, total_spent."""
    store = as_store(spark, source)
    per_customer = (store.invoices().groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("total_purchases"),
                         mean2("total").alias("average_order_value"),
                         round2(F.sum("total")).alias("total_spent")))
    return (per_customer.join(store.shoppers().select("customer_id", "first_name", "last_name"),
                              "customer_id")
            .select("customer_id", full_name().alias("customer_name"), "total_purchases",
                    "average_order_value", "total_spent"))


def multi_genre_customers(spark: SparkSession, source: str | Store, min_genres: int = 3) -> DataFrame:
    """Customers who bought tracks of at least ``min_genres`` distinct genre
    ids. Columns: customer_id, customer_name, genre_count."""
    store = as_store(spark, source)
    known = store.tracks().select("track_id", "genre_id").join(genres(store).select("genre_id"), "genre_id")
    bought = spread_join(customer_tracks(store), known, "track_id", "customer_id", frequent_tracks(store))
    # A customer's set is no larger than the genre table, and sets are merged before the shuffle.
    counts = (bought.groupBy("customer_id")
              .agg(F.size(F.collect_set("genre_id")).cast("bigint").alias("genre_count"))
              .filter(F.col("genre_count") >= min_genres))
    return (counts.join(store.shoppers().select("customer_id", "first_name", "last_name"),
                        "customer_id")
            .select("customer_id", full_name().alias("customer_name"), "genre_count")
            .orderBy(F.col("genre_count").desc(), "customer_id"))


def _cohort_label(store: Store, months: int) -> DataFrame:
    cutoff = months_before(as_of(store), months)
    first = store.invoices().filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min("invoice_date").alias("first_purchase"))
    return first.select("customer_id", F.when(F.col("first_purchase") >= cutoff, "New Customer")
                        .otherwise("Long-Term Customer").alias("customer_type"))


def _per_invoice(store: Store) -> DataFrame:
    """Current invoices that have lines, with their line counts."""
    lines = (store.lines().groupBy("invoice_id")
             .agg(F.count(F.lit(1)).alias("n_lines"),
                  F.count("track_id").alias("n_tracks")))
    return store.invoices().select("invoice_id", "customer_id", "total").join(lines, "invoice_id")


def _exact2(value: Fraction) -> Decimal:
    """A fraction rounded half away from zero to two places."""
    cents = (200 * abs(value.numerator) + value.denominator) // (2 * value.denominator)
    return Decimal(cents if value >= 0 else -cents).scaleb(-2)


def _cohort_means(per_customer: DataFrame) -> DataFrame:
    """Means over the customers of each cohort. Customers with equally many
    purchases are summed first; the few sums are then added as fractions,
    because a decimal ratio cut to any length can miss a tie."""
    sums = per_customer.groupBy("customer_type", "purchases").agg(
        F.count(F.lit(1)).alias("customers"), F.count("spent").alias("spenders"),
        F.sum("spent").alias("spent"), F.sum("tracks").alias("tracks"))

    def means(rows: pd.DataFrame) -> pd.DataFrame:
        def mean(values, weights) -> Decimal | None:
            n = int(sum(weights))
            return _exact2(sum(values, Fraction(0)) / n) if n else None
        times = [int(p) for p in rows["purchases"]]
        spent = [Fraction(s) if n else Fraction(0) for s, n in zip(rows["spent"], rows["spenders"])]
        return pd.DataFrame([{
            "customer_type": rows["customer_type"].iloc[0],
            "avg_purchases": mean((Fraction(p * int(n)) for p, n in zip(times, rows["customers"])), rows["customers"]),
            "avg_spent": mean(spent, rows["spenders"]),
            "avg_order_value": mean((s / p for s, p in zip(spent, times)), rows["spenders"]),
            "avg_basket_size": mean((Fraction(int(t), p) for t, p in zip(rows["tracks"], times)), rows["customers"])}])

    names = ("avg_purchases", "avg_spent", "avg_order_value", "avg_basket_size")
    return sums.groupBy("customer_type").applyInPandas(
        means, "customer_type string, " + ", ".join(f"{n} decimal(38,2)" for n in names))


def cohort_habits(spark: SparkSession, source: str | Store, months: int = 6) -> DataFrame:
    """New customers (first invoice within ``months`` calendar months of the
    newest invoice) against long-term ones, reproducing the store's
    line-level join: purchases are joined rows, spend sums the invoice total
    once per line, and basket size is lines with a track per joined row.

    Columns: customer_type, avg_purchases, avg_spent, avg_order_value, avg_basket_size.
    """
    store = as_store(spark, source)
    per_customer = (_per_invoice(store).filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.sum("n_lines").alias("purchases"),
                         F.sum(F.col("total") * F.col("n_lines")).cast("decimal(38,2)").alias("spent"),
                         F.sum("n_tracks").alias("tracks"))
                    .join(_cohort_label(store, months), "customer_id"))
    return _cohort_means(per_customer)


def cohort_habits_corrected(spark: SparkSession, source: str | Store, months: int = 6) -> DataFrame:
    """``cohort_habits`` at invoice grain: purchases are invoices with lines,
    spend counts each total once, basket size is lines with a track per
    invoice. Same columns as ``cohort_habits``."""
    store = as_store(spark, source)
    per_customer = (_per_invoice(store).filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("purchases"),
                         F.sum("total").cast("decimal(38,2)").alias("spent"),
                         F.sum("n_tracks").alias("tracks"))
                    .join(_cohort_label(store, months), "customer_id"))
    return _cohort_means(per_customer)


def rfm_measures(store: Store) -> DataFrame:
    """Per buying customer: recency_days (date-part days from the last
    invoice to the newest one), frequency (invoices) and monetary (sum of totals)."""
    per_customer = (store.invoices().filter(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.max("invoice_date").alias("last_purchase"),
                         F.count(F.lit(1)).alias("frequency"),
                         F.sum("total").cast("decimal(38,2)").alias("monetary")))
    return per_customer.select("customer_id",
                               day_diff(as_of(store), "last_purchase").cast("int").alias("recency_days"),
                               "frequency", "monetary")


def customer_rfm_scores(spark: SparkSession, source: str | Store) -> DataFrame:
    """Recency, frequency and monetary scores 1..5 per buying customer: each
    splits customers sorted by its measure (then customer_id) into five
    groups whose sizes differ by at most one; 5 is the most recent, most
    frequent or highest-spending group.
    Columns: customer_id, recency_days, frequency, monetary, r_score, f_score, m_score."""
    store = as_store(spark, source)
    # One row per customer, read by all three scores: computed once.
    measures = rfm_measures(store).checkpoint()
    cid = F.col("customer_id").asc()
    r = equal_groups(measures, [F.col("recency_days").desc(), cid], 5, "r_score")
    f = equal_groups(measures.select("customer_id", "frequency"),
                     [F.col("frequency").asc(), cid], 5, "f_score")
    m = equal_groups(measures.select("customer_id", "monetary"),
                     [F.col("monetary").asc(), cid], 5, "m_score")
    return (r.join(f.select("customer_id", "f_score"), "customer_id")
            .join(m.select("customer_id", "m_score"), "customer_id")
            .select("customer_id", "recency_days", "frequency", "monetary",
                    "r_score", "f_score", "m_score"))


def spend_deciles(spark: SparkSession, source: str | Store) -> DataFrame:
    """Buying customers sorted by total invoice spend (then id) split into
    ten groups whose sizes differ by at most one, described per group.
    Columns: decile, customers, min_spent, max_spent, total_spent."""
    store = as_store(spark, source)
    spent = (store.invoices().filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
             .agg(F.sum("total").cast("decimal(38,2)").alias("spent")))
    grouped = equal_groups(spent, [F.col("spent").asc(), F.col("customer_id").asc()], 10, "decile")
    return (grouped.groupBy("decile")
            .agg(F.count(F.lit(1)).alias("customers"), F.min("spent").alias("min_spent"),
                 F.max("spent").alias("max_spent"),
                 F.sum("spent").cast("decimal(38,2)").alias("total_spent"))
            .orderBy("decile"))


def cohort_retention(spark: SparkSession, source: str | Store) -> DataFrame:
    """Monthly cohort retention: customers grouped by the month of their
    first invoice, and the share of each cohort buying again k months later.
    Columns: cohort_month, months_since, active_customers, cohort_size, retention_percent."""
    store = as_store(spark, source)
    months = (store.invoices().filter(F.col("customer_id").isNotNull())
              .select("customer_id", month_start("invoice_date").alias("month")).distinct())
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    since = ((F.year("month") - F.year("cohort_month")) * 12
             + (F.month("month") - F.month("cohort_month"))).cast("int")
    active = (months.join(cohorts, "customer_id")
              .groupBy("cohort_month", since.alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (active.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "active_customers", "cohort_size",
                    percent(F.col("active_customers"), F.col("cohort_size"))
                    .cast("decimal(5,2)").alias("retention_percent")))


def customer_top_genre(spark: SparkSession, source: str | Store) -> DataFrame:
    """Each buying customer's favourite genre by line revenue (ties by
    genre_id) and its share of the customer's revenue over all genres.
    Columns: customer_id, genre_id, genre_name, revenue, share_percent."""
    store = as_store(spark, source)
    sold = customer_tracks(store).withColumnRenamed("total_sales", "revenue")
    per_genre = (spread_join(sold, store.tracks().select("track_id", "genre_id"), "track_id", "customer_id",
                             frequent_tracks(store))
                 .join(genres(store), "genre_id")
                 .groupBy("customer_id", "genre_id", "genre_name")
                 .agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue")))
    # Highest revenue wins; a NULL revenue sorts below any amount.
    best = F.max(F.struct(F.coalesce(F.col("revenue").isNotNull(), F.lit(False)).alias("has"),
                          F.col("revenue"), (-F.col("genre_id")).alias("neg_id"),
                          F.col("genre_name")))
    per_customer = per_genre.groupBy("customer_id").agg(
        best.alias("b"), F.sum("revenue").alias("all_revenue"))
    return per_customer.select(
        "customer_id", (-F.col("b.neg_id")).alias("genre_id"), F.col("b.genre_name").alias("genre_name"),
        F.col("b.revenue").alias("revenue"),
        percent(F.col("b.revenue"), F.col("all_revenue")).alias("share_percent"))


_PROFILE_LINES_SQL = CURRENT_VIEWS_SQL + """,
sales AS (
    SELECT i.customer_id, l.track_id, l.quantity, l.unit_price * l.quantity AS revenue
    FROM cur_line l JOIN cur_invoice i ON l.invoice_id = i.invoice_id
    JOIN cur_shopper c ON i.customer_id = c.customer_id
)"""

TOP_TRACK_PER_CUSTOMER_SQL = _PROFILE_LINES_SQL + """
SELECT customer_id, track_name, total_quantity_sold FROM (
    SELECT s.customer_id, t.name AS track_name, CAST(SUM(s.quantity) AS BIGINT) AS total_quantity_sold,
           ROW_NUMBER() OVER (PARTITION BY s.customer_id ORDER BY SUM(s.quantity) DESC, s.track_id) AS rn
    FROM sales s JOIN cur_track t ON s.track_id = t.track_id
    GROUP BY s.customer_id, s.track_id, t.name
) WHERE rn = 1
"""

PURCHASE_PROFILE_SQL = CURRENT_VIEWS_SQL + f"""
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       COUNT(i.invoice_id) AS total_purchases,
       {ratio_sql("SUM(i.total)", "COUNT(i.total)")} AS average_order_value,
       CAST(ROUND(SUM(i.total), 2) AS DECIMAL(38,2)) AS total_spent
FROM cur_shopper c JOIN cur_invoice i ON c.customer_id = i.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
"""

MULTI_GENRE_CUSTOMERS_SQL = _PROFILE_LINES_SQL + """
SELECT c.customer_id, c.first_name || ' ' || c.last_name AS customer_name,
       COUNT(DISTINCT g.genre_id) AS genre_count
FROM sales s JOIN cur_track t ON s.track_id = t.track_id
JOIN genre g ON t.genre_id = g.genre_id
JOIN cur_shopper c ON s.customer_id = c.customer_id
GROUP BY c.customer_id, c.first_name, c.last_name
HAVING COUNT(DISTINCT g.genre_id) >= 3
"""

# Each customer's ratio is cut to 12 digits; one unit per customer is added back, so that a tie still rounds up.
_COHORT_SQL = CURRENT_VIEWS_SQL + """,
labels AS (
    SELECT customer_id,
           CASE WHEN MIN(invoice_date) >= (SELECT MAX(invoice_date) FROM cur_invoice) - INTERVAL 6 MONTH
                THEN 'New Customer' ELSE 'Long-Term Customer' END AS customer_type
    FROM cur_invoice WHERE customer_id IS NOT NULL GROUP BY customer_id
), per_customer AS (
    {per_customer}
), scaled AS (
    SELECT customer_type, purchases, spent,
           CAST(spent * 1000000000000 AS HUGEINT) // purchases AS ov12,
           CAST(tracks AS HUGEINT) * 1000000000000 // purchases AS bs12
    FROM per_customer JOIN labels USING (customer_id)
)
SELECT customer_type,
       {avg_purchases} AS avg_purchases,
       {avg_spent} AS avg_spent,
       CAST(CAST((2 * 100 * (SUM(ov12) + COUNT(*)) + COUNT(*) * 1000000000000) // (2 * COUNT(*) * 1000000000000) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS avg_order_value,
       CAST(CAST((2 * 100 * (SUM(bs12) + COUNT(*)) + COUNT(*) * 1000000000000) // (2 * COUNT(*) * 1000000000000) AS DOUBLE) / 100 AS DECIMAL(38,2)) AS avg_basket_size
FROM scaled GROUP BY customer_type
"""

COHORT_HABITS_SQL = _COHORT_SQL.format(
    per_customer="""SELECT i.customer_id, COUNT(*) AS purchases, SUM(i.total) AS spent,
           COUNT(l.track_id) AS tracks
    FROM cur_invoice i JOIN cur_line l ON i.invoice_id = l.invoice_id
    WHERE i.customer_id IS NOT NULL GROUP BY i.customer_id""",
    avg_purchases=ratio_sql("SUM(purchases)", "COUNT(*)"),
    avg_spent=ratio_sql("SUM(spent)", "COUNT(*)"))

COHORT_HABITS_CORRECTED_SQL = _COHORT_SQL.format(
    per_customer="""SELECT customer_id, COUNT(*) AS purchases, SUM(total) AS spent, SUM(tracks) AS tracks
    FROM (SELECT i.invoice_id, i.customer_id, i.total, COUNT(l.track_id) AS tracks
          FROM cur_invoice i JOIN cur_line l ON i.invoice_id = l.invoice_id
          WHERE i.customer_id IS NOT NULL GROUP BY i.invoice_id, i.customer_id, i.total)
    GROUP BY customer_id""",
    avg_purchases=ratio_sql("SUM(purchases)", "COUNT(*)"),
    avg_spent=ratio_sql("SUM(spent)", "COUNT(*)"))

_RFM_SQL = CURRENT_VIEWS_SQL + """,
measures AS (
    SELECT customer_id,
           CAST(date_diff('day', CAST(MAX(invoice_date) AS DATE),
                          CAST((SELECT MAX(invoice_date) FROM cur_invoice) AS DATE)) AS INTEGER) AS recency_days,
           COUNT(*) AS frequency, CAST(SUM(total) AS DECIMAL(38,2)) AS monetary
    FROM cur_invoice WHERE customer_id IS NOT NULL GROUP BY customer_id
)"""

CUSTOMER_RFM_SCORES_SQL = _RFM_SQL + """
SELECT customer_id, recency_days, frequency, monetary,
       CAST(NTILE(5) OVER (ORDER BY recency_days DESC, customer_id) AS INTEGER) AS r_score,
       CAST(NTILE(5) OVER (ORDER BY frequency, customer_id) AS INTEGER) AS f_score,
       CAST(NTILE(5) OVER (ORDER BY monetary, customer_id) AS INTEGER) AS m_score
FROM measures
"""

SPEND_DECILES_SQL = CURRENT_VIEWS_SQL + """
SELECT CAST(decile AS INTEGER) AS decile, COUNT(*) AS customers, MIN(spent) AS min_spent,
       MAX(spent) AS max_spent, CAST(SUM(spent) AS DECIMAL(38,2)) AS total_spent
FROM (
    SELECT customer_id, spent, NTILE(10) OVER (ORDER BY spent, customer_id) AS decile
    FROM (SELECT customer_id, CAST(SUM(total) AS DECIMAL(38,2)) AS spent
          FROM cur_invoice WHERE customer_id IS NOT NULL GROUP BY customer_id)
) GROUP BY decile
"""

COHORT_RETENTION_SQL = CURRENT_VIEWS_SQL + f""",
months AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', invoice_date) AS TIMESTAMP) AS month
    FROM cur_invoice WHERE customer_id IS NOT NULL
), cohorts AS (
    SELECT customer_id, MIN(month) AS cohort_month FROM months GROUP BY customer_id
), sizes AS (
    SELECT cohort_month, COUNT(*) AS cohort_size FROM cohorts GROUP BY cohort_month
)
SELECT c.cohort_month,
       CAST((year(m.month) - year(c.cohort_month)) * 12 + month(m.month) - month(c.cohort_month) AS INTEGER) AS months_since,
       COUNT(*) AS active_customers, s.cohort_size,
       CAST({percent_sql("COUNT(*)", "s.cohort_size")} AS DECIMAL(5,2)) AS retention_percent
FROM months m JOIN cohorts c ON m.customer_id = c.customer_id
JOIN sizes s ON s.cohort_month = c.cohort_month
GROUP BY c.cohort_month, 2, s.cohort_size
"""

CUSTOMER_TOP_GENRE_SQL = CURRENT_VIEWS_SQL + f""",
per_genre AS (
    SELECT i.customer_id, g.genre_id, g.name AS genre_name,
           CAST(SUM(l.unit_price * l.quantity) AS DECIMAL(38,2)) AS revenue
    FROM cur_line l JOIN cur_invoice i ON l.invoice_id = i.invoice_id
    JOIN cur_track t ON l.track_id = t.track_id
    JOIN genre g ON t.genre_id = g.genre_id
    WHERE i.customer_id IS NOT NULL
    GROUP BY i.customer_id, g.genre_id, g.name
), ranked AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY revenue DESC NULLS LAST, genre_id) AS rn,
           SUM(revenue) OVER (PARTITION BY customer_id) AS all_revenue
    FROM per_genre
)
SELECT customer_id, genre_id, genre_name, revenue,
       {percent_sql("revenue", "all_revenue")} AS share_percent
FROM ranked WHERE rn = 1
"""


_DAY_MICROS = 86_400_000_000


def purchase_gaps(spark: SparkSession, source: str | Store) -> DataFrame:
    """Per customer with at least two current invoices: the mean and the
    longest time between consecutive invoices, in fractional days.

    The mean telescopes to (last - first) / (invoices - 1); the longest gap
    is found over range-partitioned, sorted invoices so that a very large
    account is spread over many tasks.
    Columns: customer_id, invoices, avg_gap_days, max_gap_days."""
    from cadenza.operators.sequences import gap_summary
    store = as_store(spark, source)
    invoices = store.invoices().filter(F.col("customer_id").isNotNull())
    summary = gap_summary(invoices, "customer_id", "invoice_date").filter(F.col("n") >= 2)
    return summary.select(
        "customer_id", F.col("n").alias("invoices"),
        ((F.col("last") - F.col("first")) / (F.col("n") - 1) / F.lit(float(_DAY_MICROS))).alias("avg_gap_days"),
        (F.col("max_gap") / F.lit(float(_DAY_MICROS))).alias("max_gap_days"))


PURCHASE_GAPS_SQL = CURRENT_VIEWS_SQL + """,
gaps AS (
    SELECT customer_id,
           epoch_us(invoice_date) - LAG(epoch_us(invoice_date)) OVER (PARTITION BY customer_id ORDER BY invoice_date) AS gap
    FROM cur_invoice WHERE customer_id IS NOT NULL
)
SELECT customer_id, COUNT(*) AS invoices, AVG(gap) / 86400000000.0 AS avg_gap_days,
       MAX(gap) / 86400000000.0 AS max_gap_days
FROM gaps GROUP BY customer_id HAVING COUNT(*) >= 2
"""
