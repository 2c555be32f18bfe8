"""The nightly sales cube over several runs, and the erasure of lapsed customers in place."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza.plans import cube, erasure
from cadenza.sources.runs import RunTables
from cadenza.sources.store import Store
from tests.conftest import hand_rows, make_store


def _at(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def _changed_rows() -> dict[str, list[dict]]:
    """The hand fixture with a corrected invoice, a customer who moves and one whose record comes late."""
    rows = hand_rows()
    rows["invoice"].append(dict(rows["invoice"][0], customer_id=3, invoice_date=_at("2020-02-01"),
                                loaded_at=_at("2020-07-02")))
    rows["shopper"].append(dict(rows["shopper"][1], country="Chile", updated_at=_at("2020-07-01")))
    rows["shopper"][2]["updated_at"] = _at("2020-08-01")
    return rows


def _between(rows: dict[str, list[dict]], start: str, end: str) -> dict[str, list[dict]]:
    """What arrives from ``start`` to ``end``; an invoice's lines come with its first version."""
    def came(at: dt.datetime) -> bool:
        return _at(start) <= at < _at(end)

    first: dict[int, dt.datetime] = {}
    for r in rows["invoice"]:
        first[r["invoice_id"]] = min(r["loaded_at"], first.get(r["invoice_id"], r["loaded_at"]))
    return rows | {"invoice": [r for r in rows["invoice"] if came(r["loaded_at"])],
                   "shopper": [r for r in rows["shopper"] if came(r["updated_at"])],
                   "invoice_line": [r for r in rows["invoice_line"] if came(first[r["invoice_id"]])]}


def _cells(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=str)


@pytest.mark.parametrize("from_start", [True, False], ids=["whole feeds", "new rows only"])
def test_the_cube_is_the_same_however_the_feeds_are_split(spark, scratch, from_start):
    rows = _changed_rows()
    want = _cells(cube.refresh_sales_cube(spark, make_store(spark, rows), f"{scratch}/once"))
    assert (_at("2020-02-01"), "Canada", 1, 2, Decimal("2.00")) in want  # the corrected invoice has moved here
    days = ["2018-01-01", "2020-02-15", "2020-06-30 00:01:00", "2020-07-02", "2021-01-01"]
    for start, end in zip(days, days[1:]):
        part = make_store(spark, _between(rows, days[0] if from_start else start, end))
        got = _cells(cube.refresh_sales_cube(spark, part, f"{scratch}/nightly"))
    assert got == want
    assert _cells(cube.refresh_sales_cube(spark, part, f"{scratch}/nightly")) == want
    assert len(RunTables(spark, f"{scratch}/nightly", {}).published) == 4  # the repeated run had nothing to add


def test_a_stopped_run_shows_nothing_and_loses_nothing(spark, scratch, monkeypatch):
    rows = _changed_rows()
    old = make_store(spark, _between(rows, "2018-01-01", "2020-06-01"))
    before = _cells(cube.refresh_sales_cube(spark, old, f"{scratch}/cube"))
    with monkeypatch.context() as patch:
        patch.setattr(RunTables, "publish", lambda self: (_ for _ in ()).throw(RuntimeError("stopped")))
        with pytest.raises(RuntimeError):
            cube.refresh_sales_cube(spark, make_store(spark, rows), f"{scratch}/cube")
    assert _cells(cube.refresh_sales_cube(spark, old, f"{scratch}/cube")) == before
    got = _cells(cube.refresh_sales_cube(spark, make_store(spark, rows), f"{scratch}/cube"))
    assert got == _cells(cube.refresh_sales_cube(spark, make_store(spark, rows), f"{scratch}/once"))


def test_the_cube_of_an_empty_store_is_empty(spark, scratch):
    assert cube.refresh_sales_cube(spark, make_store(spark, {}), scratch).collect() == []


@pytest.fixture()
def shop(spark, scratch):
    """A catalog database with made-up customers: 1 still buys, 2 has lapsed, 3 changed the address lately."""
    person = {"first_name": "Ada", "last_name": "Lee", "address": "1 Road", "city": "Town", "country": "USA",
              "email": "ada@example.org", "updated_at": _at("2015-01-01")}
    bill = {"billing_address": "1 Road", "billing_city": "Town", "billing_postal_code": "123", "total": Decimal("1.00")}
    bills = [(1, 1, "2020-02-29 12:00:00"), (2, 1, "2015-01-01"), (3, 2, "2017-02-28 11:59:59"), (4, 3, "2016-01-01"),
             (5, None, "2016-01-01"), (6, 4, "2017-02-28 12:00:00")]
    store = make_store(spark, {
        "shopper": [dict(person, customer_id=c) for c in (1, 2, 2, 3, 4)] + [
            dict(person, customer_id=2, updated_at=_at("2014-01-01")), dict(person, customer_id=3, updated_at=_at("2019-01-01"))],
        "invoice": [dict(bill, invoice_id=i, customer_id=c, invoice_date=_at(d), loaded_at=_at(d)) for i, c, d in bills],
        "shopper_profile": [{"customer_id": c, "gender": "f"} for c in (1, 2, 9)]})
    database = f"shop_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{scratch}/{database}'")
    for name in ("shopper", "invoice", "shopper_profile"):
        store.raw(name).write.saveAsTable(f"{database}.{name}")
    return database


def _check_erased(spark, shop: str, lapsed: set[int]) -> None:
    shoppers, invoices = spark.table(f"{shop}.shopper"), spark.table(f"{shop}.invoice")
    assert {r[0] for r in shoppers.filter("email IS NULL AND address IS NULL AND last_name IS NULL").collect()} == lapsed
    assert shoppers.count() == 7 and shoppers.filter("city IS NULL OR country IS NULL").count() == 0
    erased = invoices.filter("billing_address IS NULL AND billing_postal_code IS NULL")
    assert {r["customer_id"] for r in erased.collect()} == lapsed
    assert invoices.agg(F.count("billing_city"), F.sum("total")).first()[:] == (6, Decimal("6.00"))
    assert {r[0] for r in spark.table(f"{shop}.shopper_profile").collect()} == {1, 2, 9} - lapsed


def test_only_lapsed_customers_are_erased_and_once(spark, shop):
    erasure.erase_lapsed_customers(spark, Store.from_catalog(spark, shop))
    _check_erased(spark, shop, {2})
    old = spark.table(f"{shop}.erasure_old_files").collect()
    assert sorted(r["table_name"] for r in old) == ["invoice", "shopper", "shopper_profile"]
    assert all(spark.read.parquet(r["location"]).count() for r in old)
    erasure.erase_lapsed_customers(spark, Store.from_catalog(spark, shop))
    _check_erased(spark, shop, {2})
    assert spark.table(f"{shop}.erasure_old_files").count() == 3  # nothing was rewritten


def test_a_stopped_erasure_is_finished_even_if_the_customer_buys_again(spark, shop, monkeypatch):
    replace = erasure.replace_rows

    def stop_at_invoices(spark, table, rows):
        if table.endswith(".invoice"):
            raise RuntimeError("stopped")
        replace(spark, table, rows)

    with monkeypatch.context() as patch:
        patch.setattr(erasure, "replace_rows", stop_at_invoices)
        with pytest.raises(RuntimeError):
            erasure.erase_lapsed_customers(spark, Store.from_catalog(spark, shop))
    moved = spark.table(f"{shop}.invoice").withColumn("invoice_date", F.expr(
        "IF(customer_id = 2, TIMESTAMP_NTZ'2020-01-01 00:00:00', invoice_date)"))
    replace(spark, f"{shop}.invoice", moved)
    erasure.erase_lapsed_customers(spark, Store.from_catalog(spark, shop))
    _check_erased(spark, shop, {2})
