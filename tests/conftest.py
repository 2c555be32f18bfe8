"""Shared fixtures: one local Spark session, the sample folders and a
hand-built store whose answers are worked out by hand."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from cadenza.session import build_session
from cadenza.sources.schemas import SCHEMAS
from cadenza.sources.store import Store


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("local[4]", shuffle_partitions=4,
                            **{"spark.driver.memory": "4g"})
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="cadenza-tests-"))
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="cadenza-test-")


def _row(table: str, values: dict) -> tuple:
    return tuple(values.get(f.name) for f in SCHEMAS[table].fields)


def make_store(spark: SparkSession, rows: dict[str, list[dict]]) -> Store:
    """A store from rows given as dicts; missing columns are NULL."""
    tables = {name: spark.createDataFrame([_row(name, r) for r in rows.get(name, [])], SCHEMAS[name])
              for name in SCHEMAS}
    return Store(spark, tables)


def _ts(day: str) -> dt.datetime:
    return dt.datetime.fromisoformat(day)


def _d(x: str) -> Decimal:
    return Decimal(x)


def hand_rows() -> dict[str, list[dict]]:
    """The hand fixture: made-up catalogue, customers and sales for the tests.
    Odd rows that must not change any answer are marked."""
    genre = [{"genre_id": 1, "name": "Rock"}, {"genre_id": 2, "name": "Metal"}, {"genre_id": 3, "name": "Jazz"}]
    artist = [{"artist_id": 1, "name": "Ash"}, {"artist_id": 2, "name": "Birch"}, {"artist_id": 3, "name": None}]
    album = [{"album_id": 1, "title": "Hits", "artist_id": 1}, {"album_id": 2, "title": "Hits", "artist_id": 2},
             {"album_id": 3, "title": "Live", "artist_id": 1}]
    track_base = {"media_type_id": 1, "milliseconds": 1000, "bytes": 100, "unit_price": _d("1.00")}
    track = [dict(track_base, track_id=i, name=f"t{i}", album_id=a, genre_id=g)
             for i, a, g in [(1, 1, 1), (2, 1, 1), (3, 2, 1), (4, 2, 2), (5, 3, 3)]]
    track.append(dict(track[4], unit_price=_d("0.99")))  # odd: t5 also listed at an older price
    playlist = [{"playlist_id": 1, "name": "Mix"}, {"playlist_id": 2, "name": None},
                {"playlist_id": None, "name": "Lost"}]
    people = [(1, "Ada", "Lee", "USA"), (2, "Bo", "Kim", "USA"), (3, "Cy", None, "Canada"),
              (4, "Di", "Roy", "Canada"), (5, "Ed", "Fox", "Chile")]
    shopper = [{"customer_id": c, "first_name": f, "last_name": last, "country": k, "address": "1 Road",
                "city": "Town", "updated_at": _ts("2019-06-01")} for c, f, last, k in people]
    shopper.append(dict(shopper[0], country="Chile", updated_at=_ts("2018-01-01")))  # odd: superseded version
    bills = [(1, 1, "2020-01-31", "USA", "CA", "Fresno", "4.00"), (2, 1, "2020-12-29", "USA", "CA", "Fresno", "2.00"),
             (3, 2, "2020-01-31", "USA", "NY", "Albany", "1.00"), (4, 2, "2020-02-29", "Canada", None, "Ottawa", "3.00"),
             (5, 3, "2020-06-30", "Canada", None, "Ottawa", "2.00"), (6, 1, "2020-12-30", "USA", "CA", "Fresno", "0.00"),
             (7, None, "2020-03-01", "usa", None, "Lima", "5.00")]  # odd: no customer, lower-case country
    invoice = [{"invoice_id": i, "customer_id": c, "invoice_date": _ts(d), "billing_country": k,
                "billing_state": s, "billing_city": city, "total": _d(t),
                "loaded_at": _ts(d) + dt.timedelta(minutes=1)} for i, c, d, k, s, city, t in bills]
    invoice.append(dict(invoice[2]))  # odd: invoice 3 delivered twice
    lines = [(1, 1), (1, 2), (1, 4), (2, 1), (3, 3), (4, 3), (4, 4), (4, 5), (5, 1), (5, 4), (7, 5)]
    qty = {2: 2, 3: 2}
    invoice_line = [{"invoice_line_id": n + 1, "invoice_id": i, "track_id": t, "unit_price": _d("1.00"),
                     "quantity": qty.get(n, 1)} for n, (i, t) in enumerate(lines)]
    invoice_line.append(dict(invoice_line[0]))  # odd: line 1 delivered twice
    return {"genre": genre, "artist": artist, "album": album, "track": track, "playlist": playlist,
            "shopper": shopper, "invoice": invoice, "invoice_line": invoice_line}


@pytest.fixture()
def hand(spark) -> Store:
    return make_store(spark, hand_rows())
