"""Each analysis on the hand fixture, against answers worked out by hand.
The fixture's odd rows (repeats, a superseded customer version, a re-priced
track, an invoice without customer) must not change any of them."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from cadenza.plans import customers

D = Decimal


def _order(row):
    return tuple((v is None, v if v is not None else 0) for v in row)


def rows(df, *cols):
    """The listed columns of every row, sorted with NULLs last."""
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_order)


def test_top_track_per_customer_breaks_ties_by_track_id(spark, hand):
    got = rows(customers.top_track_per_customer(spark, hand), "customer_id", "track_name", "total_quantity_sold")
    assert got == [(1, "t1", 3), (2, "t3", 2), (3, "t1", 1)]


def test_multi_genre_customers_is_inclusive(spark, hand):
    got = rows(customers.multi_genre_customers(spark, hand), "customer_id", "customer_name", "genre_count")
    assert got == [(2, "Bo Kim", 3)]


def test_cohort_habits_reproduces_the_line_join(spark, hand):
    got = rows(customers.cohort_habits(spark, hand), "customer_type", "avg_purchases", "avg_spent",
               "avg_order_value", "avg_basket_size")
    assert got == [("Long-Term Customer", D("4.00"), D("12.00"), D("3.00"), D("1.00")),
                   ("New Customer", D("2.00"), D("4.00"), D("2.00"), D("1.00"))]


def test_cohort_habits_corrected_is_per_invoice(spark, hand):
    got = rows(customers.cohort_habits_corrected(spark, hand), "customer_type", "avg_purchases", "avg_spent",
               "avg_order_value", "avg_basket_size")
    assert got == [("Long-Term Customer", D("2.00"), D("5.00"), D("2.50"), D("2.00")),
                   ("New Customer", D("1.00"), D("2.00"), D("2.00"), D("2.00"))]
