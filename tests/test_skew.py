"""Frequent keys: spread joins give the same rows, and no task gets all rows of a key."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cadenza.operators.skew import frequent_keys, spread_join, spread_join_by_slice
from cadenza.plans.lines import customer_tracks
from cadenza.sources.store import Store
from tests.conftest import make_store


@pytest.fixture()
def sort_merge(spark):
    """Joins by shuffle only, as between two large tables."""
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false",
                "spark.sql.shuffle.partitions": "16"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def lines_with_a_hit(spark):
    """Half of the 4,000 lines hold track 7; some hold none or an unknown one."""
    track = F.expr("CASE WHEN id % 2 = 0 THEN 7 WHEN id % 97 = 0 THEN NULL ELSE id % 300 END")
    return spark.range(4000).select(F.col("id").alias("line"), track.alias("track_id"))


def test_frequent_keys_are_few_and_cut_into_parts(spark):
    found = {r.track_id: r.parts for r in frequent_keys(lines_with_a_hit(spark), "track_id", 0.05).collect()}
    assert found == {7: 11}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spread_join_equals_a_plain_join_and_spreads_the_hot_key(spark, sort_merge, how):
    lines = lines_with_a_hit(spark)
    tracks = spark.range(250).select(F.col("id").alias("track_id"), (F.col("id") * 2).alias("twice"))
    joined = spread_join(lines, tracks, "track_id", "line", frequent_keys(lines, "track_id", 0.05), how)
    assert Counter(map(tuple, joined.collect())) == Counter(map(tuple, lines.join(tracks, "track_id", how)
                                                                .select(joined.columns).collect()))
    tasks = joined.filter("track_id = 7").groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) >= 5 and max(t["count"] for t in tasks) < 1200
    plain = lines.join(tracks, "track_id", how).filter("track_id = 7")
    assert plain.select(F.spark_partition_id()).distinct().count() == 1


def test_a_join_by_slice_equals_a_plain_join_and_parts_the_slices(spark, sort_merge):
    lines = lines_with_a_hit(spark)
    tracks = spark.range(250).select(F.col("id").alias("track_id"), (F.col("id") * 2).alias("twice"))
    joined = spread_join_by_slice(lines, tracks, "track_id", "line", frequent_keys(lines, "track_id", 0.05),
                                  (F.col("line") % 3).cast("int"), 3, 4)
    assert Counter(map(tuple, joined.select("line", "track_id", "twice").collect())) == Counter(
        map(tuple, lines.join(tracks, "track_id", "left").select("line", "track_id", "twice").collect()))
    tasks = joined.groupBy(F.spark_partition_id()).agg(F.countDistinct(F.col("line") % 3), F.count("*")).collect()
    assert {t[1] for t in tasks} == {1} and len(tasks) == 12 and max(t[2] for t in tasks) < 1000


def test_a_large_account_is_one_row_per_track(spark):
    """One account with 2,000 invoices meets the shoppers with as many rows as it has tracks."""
    invoices = [{"invoice_id": i, "customer_id": 1 if i < 2000 else i,
                 "loaded_at": dt.datetime(2020, 1, 1)} for i in range(2100)]
    lines = [{"invoice_line_id": i, "invoice_id": i, "track_id": i % 3, "quantity": 1} for i in range(2100)]
    store = make_store(spark, {"invoice": invoices, "invoice_line": lines})
    sizes = {r.customer_id: r["count"] for r in customer_tracks(store).groupBy("customer_id").count().collect()}
    assert sizes.pop(1) == 3 and set(sizes.values()) == {1}


def scanned(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def baskets_of_ten(spark) -> Store:
    """40 invoices with ten lines each, every line with a track, album and artist of its own."""
    ids = range(400)
    return make_store(spark, {
        "track": [{"track_id": i, "album_id": i, "unit_price": Decimal(1)} for i in ids],
        "album": [{"album_id": i, "artist_id": i} for i in ids], "artist": [{"artist_id": i} for i in ids],
        "invoice_line": [{"invoice_line_id": i, "invoice_id": i // 10, "track_id": i, "quantity": 1} for i in ids]})
