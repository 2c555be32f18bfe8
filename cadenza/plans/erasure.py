"""Erasing the personal data of customers who have long been inactive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.functions.dates import months_before
from cadenza.operators.skew import frequent_keys, spread_join
from cadenza.session import work_dir
from cadenza.sources.store import Store, as_store, replace_rows

#: The columns that identify a person, by table. A profile is deleted as a whole.
PERSONAL = {
    "shopper": ["first_name", "last_name", "company", "address", "postal_code", "phone", "email"],
    "invoice": ["billing_address", "billing_postal_code"],
}


def lapsed_customers(store: Store, years: int = 3) -> DataFrame:
    """Customers with neither a purchase nor a change of their record in the
    ``years`` before the newest invoice. Columns: customer_id."""
    bought = store.raw("invoice").select("customer_id", F.col("invoice_date").alias("at"), F.lit(False).alias("known"))
    changed = store.raw("shopper").select("customer_id", F.col("updated_at").alias("at"), F.lit(True).alias("known"))
    as_of = store.raw("invoice").select(F.max("invoice_date")).scalar()
    return (bought.unionByName(changed).filter("customer_id IS NOT NULL")
            .groupBy("customer_id").agg(F.max("at").alias("at"), F.max("known").alias("known"))
            .filter(F.col("known") & (F.col("at") < months_before(as_of, 12 * years))).select("customer_id"))


def erase_lapsed_customers(spark: SparkSession, source: str | Store, years: int = 3) -> DataFrame:
    """Erase the personal data of lapsed customers from the stored shopper,
    invoice and shopper_profile tables, and return the shopper table.

    Names, contacts and addresses become NULL in every version of a customer's
    record and in the invoices, and profiles are deleted. Ids, cities, countries,
    dates and totals stay, so no sales figure changes and no shopper or invoice
    row is lost.

    The tables of a catalog database are changed in place. A store read from
    files stays as it is, and the changed tables go to a new database. A table
    changes all at once. The customers are noted in the table ``erasure_pending``
    first: after a stop, the next run finishes them too, even if they have bought
    again since. A table with nothing to erase is not rewritten.

    The files that a table had before are not deleted, as other readers may use
    them. The table ``erasure_old_files`` lists them; they hold personal data
    until their owner deletes them.
    Columns: the thirteen shopper columns.
    """
    store = as_store(spark, source)
    database = store.database
    if database is None:
        database = f"cadenza_{uuid.uuid4().hex[:12]}"
        spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark, 'erasure')}'")
    pending = f"{database}.erasure_pending"
    lapsed = lapsed_customers(store, years)
    if spark.catalog.tableExists(pending):
        lapsed = lapsed.union(spark.table(pending)).distinct()
    replace_rows(spark, pending, lapsed)
    lapsed = spark.table(pending)

    for name in ("shopper", "invoice", "shopper_profile"):
        table = f"{database}.{name}"
        # A catalog table may have more columns than the store declares; they stay.
        rows = store.raw(name) if store.database is None else spark.table(table)
        personal = PERSONAL.get(name, [])
        left = rows.filter(" OR ".join(f"{c} IS NOT NULL" for c in personal)) if personal else rows
        if store.database is not None:
            if left.join(lapsed, "customer_id", "left_semi").isEmpty():
                continue
            _note_old_files(spark, database, name)
        if personal:
            replace_rows(spark, table, _without_values(rows, lapsed, personal))
        else:
            replace_rows(spark, table, rows.join(lapsed, "customer_id", "left_anti").select(*rows.columns))
    replace_rows(spark, pending, lapsed.limit(0))
    return spark.table(f"{database}.shopper")


def _without_values(rows: DataFrame, customers: DataFrame, columns: list[str]) -> DataFrame:
    """All ``rows``, with NULL in ``columns`` where they belong to one of ``customers``."""
    by = "invoice_id" if "invoice_id" in rows.columns else "updated_at"
    marked = spread_join(rows, customers.withColumn("_erase", F.lit(True)), "customer_id", by,
                         frequent_keys(rows, "customer_id"), "left")
    return marked.select(*[F.when(F.col("_erase").isNull(), F.col(c)).alias(c) if c in columns else F.col(c)
                           for c in rows.columns])


def _note_old_files(spark: SparkSession, database: str, name: str) -> None:
    location = spark.sql(f"DESCRIBE FORMATTED {database}.{name}").filter("col_name = 'Location'").first()["data_type"]
    (spark.createDataFrame([(name, location)], "table_name string, location string")
     .write.mode("append").saveAsTable(f"{database}.erasure_old_files"))


ERASE_LAPSED_CUSTOMERS_SQL = """
WITH activity AS (
    SELECT customer_id, invoice_date AS active_on FROM invoice UNION ALL SELECT customer_id, updated_at FROM shopper
), lapsed AS (
    SELECT customer_id FROM activity GROUP BY customer_id
    HAVING MAX(active_on) < (SELECT MAX(invoice_date) - INTERVAL 3 YEAR FROM invoice)
)
SELECT customer_id, CASE WHEN NOT gone THEN first_name END AS first_name, CASE WHEN NOT gone THEN last_name END AS last_name,
       CASE WHEN NOT gone THEN company END AS company, CASE WHEN NOT gone THEN address END AS address,
       city, state, country, CASE WHEN NOT gone THEN postal_code END AS postal_code,
       CASE WHEN NOT gone THEN phone END AS phone, CASE WHEN NOT gone THEN email END AS email, support_rep_id, updated_at
FROM (SELECT s.*, l.customer_id IS NOT NULL AS gone FROM shopper s LEFT JOIN lapsed l ON s.customer_id = l.customer_id)
"""
