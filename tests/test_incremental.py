"""Restartable jobs: streams fed file by file and resumed, feed merges
stopped half-way and resumed, re-runs that must change nothing."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from cadenza.sources.schemas import SCHEMAS
from cadenza.streaming import jobs


def _write_feed(spark, folder: str, table: str, rows: list[dict], name: str) -> None:
    df = spark.createDataFrame([tuple(r.get(f.name) for f in SCHEMAS[table].fields) for r in rows], SCHEMAS[table])
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/_stage_{name}")
    part = [f for f in os.listdir(f"{folder}/_stage_{name}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/feed", exist_ok=True)
    os.replace(f"{folder}/_stage_{name}/{part}", f"{folder}/feed/{name}.parquet")


def _invoice(i, c, day, total, loaded=None):
    d = dt.datetime.fromisoformat(day)
    return {"invoice_id": i, "customer_id": c, "invoice_date": d, "billing_country": "USA",
            "total": Decimal(total), "loaded_at": loaded or d + dt.timedelta(minutes=5)}


def test_stream_daily_revenue_sets_late_rows_aside_and_resumes(spark, scratch):
    first = [_invoice(1, 1, "2020-01-01 10:00:00", "2.00"), _invoice(2, 2, "2020-01-01 11:00:00", "3.00")]
    second = [_invoice(3, 1, "2020-01-05 10:00:00", "4.00"),
              _invoice(2, 2, "2020-01-01 11:00:00", "9.00", dt.datetime(2020, 1, 1, 12)),  # later re-send, on time
              _invoice(4, 3, "2020-01-01 09:00:00", "7.00", dt.datetime(2020, 1, 6))]  # late: set aside
    work = f"{scratch}/work"
    _write_feed(spark, scratch, "invoice", first, "a")
    early = jobs.stream_daily_revenue(spark, f"{scratch}/feed", work=work, files_per_batch=1)
    assert [tuple(r) for r in early.collect()] == [(dt.datetime(2020, 1, 1), 2, Decimal("5.00"))]
    assert spark.read.parquet(f"{work}/days").filter("is_final").count() == 0  # the day can still change
    _write_feed(spark, scratch, "invoice", second, "b")
    out = jobs.stream_daily_revenue(spark, f"{scratch}/feed", work=work, files_per_batch=1)
    got = sorted((r["day"], r["invoices"], r["revenue"]) for r in out.collect())
    assert got == [(dt.datetime(2020, 1, 1), 2, Decimal("5.00")), (dt.datetime(2020, 1, 5), 1, Decimal("4.00"))]
    assert spark.read.parquet(f"{work}/late").count() == 1
    final = spark.read.parquet(f"{work}/days").filter("is_final").collect()
    assert [(r["day"], r["invoices"]) for r in final] == [(dt.datetime(2020, 1, 1), 2)]
    again = jobs.stream_daily_revenue(spark, f"{scratch}/feed", work=work, files_per_batch=1)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in out.collect())


def test_stream_invoice_dedup_keeps_resends_and_drops_redeliveries(spark, scratch):
    a = _invoice(1, 1, "2020-01-01 10:00:00", "2.00")
    resend = _invoice(1, 1, "2020-01-01 10:00:00", "2.50", dt.datetime(2020, 1, 3))
    _write_feed(spark, scratch, "invoice", [a, a], "a")
    _write_feed(spark, scratch, "invoice", [a, resend], "b")
    out = jobs.stream_invoice_dedup(spark, f"{scratch}/feed", work=f"{scratch}/w", files_per_batch=1)
    assert sorted(r["total"] for r in out.collect()) == [Decimal("2.00"), Decimal("2.50")]


def test_stream_ingest_rejects_mismatched_files_and_quarantines(spark, scratch):
    good = [{"invoice_line_id": 1, "invoice_id": 1, "track_id": 1, "unit_price": Decimal("0.99"), "quantity": 1},
            {"invoice_line_id": 2, "invoice_id": 1, "track_id": None, "unit_price": Decimal("0.99"), "quantity": 1},
            {"invoice_line_id": 3, "invoice_id": 1, "track_id": 2, "unit_price": Decimal("0.99"), "quantity": 0}]
    _write_feed(spark, scratch, "invoice_line", good + [good[0]], "a")
    # A made-up file with the wrong column types, which the ingest must reject.
    bad = spark.createDataFrame([("x", "y")], "invoice_line_id string, quantity string")
    bad.coalesce(1).write.parquet(f"{scratch}/_bad")
    part = [f for f in os.listdir(f"{scratch}/_bad") if f.endswith(".parquet")][0]
    os.replace(f"{scratch}/_bad/{part}", f"{scratch}/feed/z.parquet")
    work = f"{scratch}/w"
    out = jobs.stream_ingest_invoice_lines(spark, f"{scratch}/feed", work=work, files_per_batch=1)
    assert [r["invoice_line_id"] for r in out.collect()] == [1]
    reasons = sorted(r["reason"] for r in spark.read.parquet(f"{work}/quarantine").collect())
    assert reasons == ["nonpositive_quantity", "null_track"]


def test_stream_ingest_lists_rejected_files_and_repeats_failed_reads(spark, scratch):
    lines = [{"invoice_line_id": i, "invoice_id": 1, "track_id": 1, "unit_price": Decimal("0.99"), "quantity": 1}
             for i in range(3)]
    for line, name in zip(lines, "abc"):
        _write_feed(spark, scratch, "invoice_line", [lines[0], line], name)
    feed, work = f"{scratch}/feed", f"{scratch}/w"
    # Made-up files that the ingest must reject: one without prices, one that isn't Parquet.
    spark.createDataFrame([(9, 1, 1, 1)], "invoice_line_id long, invoice_id long, track_id long, quantity int").coalesce(
        1).write.parquet(f"{scratch}/_bad")
    part = [f for f in os.listdir(f"{scratch}/_bad") if f.endswith(".parquet")][0]
    os.replace(f"{scratch}/_bad/{part}", f"{feed}/no[price].parquet")
    with open(f"{feed}/text.parquet", "w") as file:
        file.write("not a table")
    # Data deliberately damaged for the test, as if a read had failed: the footer is sound, the pages are not.
    name = sorted(f for f in os.listdir(feed) if f.startswith("c"))[0]
    with open(f"{feed}/{name}", "rb") as file:
        sound = file.read()
    with open(f"{feed}/{name}", "r+b") as file:
        file.seek(4)
        file.write(b"\xff" * 60)
    with pytest.raises(Exception):
        jobs.stream_ingest_invoice_lines(spark, feed, work=work, files_per_batch=2)
    with open(f"{feed}/{name}", "wb") as file:
        file.write(sound)
    out = jobs.stream_ingest_invoice_lines(spark, feed, work=work, files_per_batch=2)
    assert sorted(r["invoice_line_id"] for r in out.collect()) == [0, 1, 2]
    rejected = {os.path.basename(r["path"]): r["reason"] for r in spark.read.parquet(f"{work}/rejected").collect()}
    assert rejected == {"no[price].parquet": "no unit_price", "text.parquet": "not a Parquet file"}


def test_streams_read_one_table_from_a_uri(spark, scratch):
    _write_feed(spark, scratch, "invoice", [_invoice(1, 1, "2020-03-01", "1.00")], "invoice")
    _write_feed(spark, scratch, "shopper", [{"customer_id": 1}], "shopper")
    for folder in (f"{scratch}/feed", f"file://{scratch}/feed"):
        assert jobs.stream_invoice_dedup(spark, folder).count() == 1


def _deliveries() -> list[list[dict]]:
    """Invoices of six days in three deliveries: late, repeated, corrected and moved ones among them."""
    rows = [_invoice(i, i % 5, f"2020-03-0{1 + i % 6} 10:00:00", f"{i}.00") for i in range(24)]
    moved = dict(rows[7], customer_id=9, total=Decimal("70.00"), loaded_at=dt.datetime(2020, 3, 2, 20))
    away = [dict(r, customer_id=0, loaded_at=dt.datetime(2020, 3, 20)) for r in rows if r["customer_id"] == 4]
    return [rows[::2], [*rows[1::2], rows[4]], [moved, *away, rows[7], dict(rows[3], customer_id=None)]]


@pytest.mark.parametrize("job", [jobs.stream_daily_revenue, jobs.stream_customer_last_purchase,
                                 jobs.stream_purchase_sessions])
def test_a_feed_in_several_runs_equals_one_run(spark, scratch, job):
    deliveries = _deliveries()
    for i, rows in enumerate(deliveries):
        _write_feed(spark, f"{scratch}/parts", "invoice", rows, f"d{i}")
        parts = job(spark, f"{scratch}/parts/feed", work=f"{scratch}/parts-work")
    _write_feed(spark, f"{scratch}/whole", "invoice", [r for rows in deliveries for r in rows], "all")
    whole = job(spark, f"{scratch}/whole/feed", work=f"{scratch}/whole-work")
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, whole.collect()))


def test_a_moved_invoice_counts_for_its_new_customer_only(spark, scratch):
    for i, rows in enumerate(_deliveries()):
        _write_feed(spark, scratch, "invoice", rows, f"d{i}")
        out = jobs.stream_customer_last_purchase(spark, f"{scratch}/feed", work=f"{scratch}/w")
    counts = {r["customer_id"]: r["invoices"] for r in out.collect()}
    assert counts == {0: 9, 1: 5, 2: 4, 3: 5, 9: 1}  # customer 4 has none left


def test_a_micro_batch_writes_no_more_than_it_changes(spark, scratch):
    many = [_invoice(i, i, "2020-03-01 10:00:00", "1.00") for i in range(500)]
    work = f"{scratch}/w"
    for name, rows in (("a", many), ("b", [_invoice(900, 3, "2020-03-01 11:00:00", "1.00")])):
        _write_feed(spark, scratch, "invoice", rows, name)
        jobs.stream_customer_last_purchase(spark, f"{scratch}/feed", work=work)
    for table in ("invoices", "customers"):
        written = spark.read.parquet(f"{work}/{table}").groupBy("batch").count().collect()
        assert {r["batch"]: r["count"] for r in written} == {0: 500, 1: 1}
