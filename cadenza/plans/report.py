"""Wide customer profile and the run-everything report."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.plans import (affinity, approx, customers, geography, learning, payments, people, quality, retention,
                           sales, segments)
from cadenza.session import work_dir
from cadenza.sources.store import Store, as_store


def customer_profile(spark: SparkSession, source: str | Store, days: int = 180,
                     output: str | None = None) -> DataFrame:
    """One wide row per current customer, buyers or not, for marketing:
    purchase summary, churn status and LTV (``customer_ltv``), favourite
    genre (``customer_top_genre``) and RFM scores (``customer_rfm_scores``),
    NULL where a result has no row. Written to ``output`` and read back.
    Columns: customer_id, country, total_purchases, total_spent,
    last_purchase, churn_status, estimated_ltv, top_genre_id, r_score,
    f_score, m_score."""
    store = as_store(spark, source)
    ltv = retention.customer_ltv(spark, store, days).select(
        "customer_id", "total_purchases", "total_spent", "last_purchase", "churn_status", "estimated_ltv")
    genre = customers.customer_top_genre(spark, store).select(
        "customer_id", F.col("genre_id").alias("top_genre_id"))
    rfm = customers.customer_rfm_scores(spark, store).select("customer_id", "r_score", "f_score", "m_score")
    profile = (store.shoppers().select("customer_id", "country")
               .join(ltv, "customer_id", "left").join(genre, "customer_id", "left")
               .join(rfm, "customer_id", "left"))
    output = output or work_dir(spark, "customer_profile")
    profile.write.mode("errorifexists").parquet(output)
    return spark.read.parquet(output)


#: Every store analysis by name. Jobs that change or maintain tables are not analyses.
ANALYSES: dict[str, Callable[[SparkSession, str | Store], DataFrame]] = {
    fn.__name__: fn for fn in (
        sales.top_tracks,
        sales.top_artist_genres,
        sales.top_tracks_and_artist,
        sales.genre_sales_share,
        sales.top_artists_by_revenue,
        sales.genre_sales_rank,
        sales.top_albums,
        sales.top_genre_per_country,
        sales.top_artist_per_country,
        sales.genre_share_by_country,
        sales.top_tracks_per_country,
        sales.monthly_genre_revenue,
        sales.country_genre_pivot,
        sales.price_realisation,
        geography.customers_by_country,
        geography.revenue_by_geography,
        geography.top_customers_per_country,
        geography.country_spend,
        geography.country_spend_corrected,
        geography.country_concentration,
        geography.revenue_rollup_geography,
        geography.monthly_revenue_by_country,
        geography.billing_vs_home_country,
        customers.top_track_per_customer,
        customers.purchase_profile,
        customers.multi_genre_customers,
        customers.cohort_habits,
        customers.cohort_habits_corrected,
        customers.customer_rfm_scores,
        customers.spend_deciles,
        customers.cohort_retention,
        customers.customer_top_genre,
        retention.churn_rate,
        retention.inactive_customers,
        retention.inactive_customers_corrected,
        retention.churn_risk_profile,
        retention.customer_ltv,
        retention.regional_churn,
        retention.vip_churn,
        retention.ltv_band_churn,
        retention.campaign_targets,
        retention.churned_vs_active,
        retention.churn_rate_by_quarter,
        quality.duplicate_track_ids,
        quality.null_playlist_rows,
        quality.null_artist_rows,
        quality.data_quality_audit,
        quality.duplicate_keys_all_tables,
        quality.orphan_references,
        quality.invoice_total_mismatch,
        quality.invalid_line_values,
        quality.clean_shopper,
        quality.duplicate_customers_by_email,
        quality.late_invoice_report,
        affinity.genre_pairs,
        affinity.artist_pairs,
        affinity.album_pairs,
        affinity.affinity_report,
        affinity.track_pairs,
        affinity.genre_pair_lift,
        affinity.frequent_genre_sets,
        affinity.cross_sell_partner,
        affinity.genre_co_purchase_components,
        affinity.artist_co_purchase_rank,
        affinity.basket_size_distribution,
        customers.purchase_gaps,
        approx.approx_buyers_by_country,
        approx.approx_invoice_total_quantiles,
        approx.heavy_hitter_tracks,
        approx.stratified_invoice_sample,
        learning.customer_segments_kmeans,
        learning.churn_prediction,
        learning.spend_forecast,
        learning.track_recommendations,
        sales.revenue_by_media_type,
        retention.revenue_growth_drivers,
        segments.customer_demographics,
        segments.customer_risk_segments,
        segments.regional_churn_factors,
        sales.country_taste_overlap,
        people.merge_customer_accounts,
        payments.payment_reconciliation,
        payments.payment_method_habits,
        customer_profile,
    )
}


#: Analyses that run at once. Many of their stages have fewer tasks than a cluster has cores.
AT_ONCE = 6


def store_analysis_report(spark: SparkSession, source: str | Store, output: str | None = None) -> DataFrame:
    """Run every store analysis with its default parameters over one
    database, several at once, and write each result to ``<output>/<analysis>``.
    Returns one row per analysis: analysis, path, rows (as written)."""
    store = as_store(spark, source)
    store.share = True
    output = (output or work_dir(spark, "store_report")).rstrip("/")

    def written(name: str) -> DataFrame:
        path = f"{output}/{name}"
        ANALYSES[name](spark, store).write.mode("errorifexists").parquet(path)
        return (spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(name).alias("analysis"), F.lit(path).alias("path"), "rows"))

    with ThreadPoolExecutor(AT_ONCE) as pool:
        parts = list(pool.map(written, ANALYSES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
