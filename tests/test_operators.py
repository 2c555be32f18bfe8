"""Operators against brute-force versions computed in plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from cadenza.functions.dates import months_before, whole_months
from cadenza.functions.money import percent, ratio


def _half_up(n: Decimal, d: Decimal) -> Decimal | None:
    if d == 0:
        return None
    q = (abs(n) / abs(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
    return -q if (n < 0) != (d < 0) and q != 0 else q


def test_ratio_rounds_the_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(3)
    pairs = [(Decimal("1.00499995") * 10**8, Decimal(10**8)), (Decimal("0.125"), Decimal(1)),
             (Decimal("-0.125"), Decimal(1)), (Decimal("1"), Decimal(3)), (Decimal("2"), Decimal(3)),
             (Decimal("5"), Decimal(0)), (Decimal("-7"), Decimal(8)), (Decimal("201"), Decimal(40000))]
    pairs += [(Decimal(rng.randint(-10**6, 10**6)) / 100, Decimal(rng.randint(1, 5000))) for _ in range(300)]
    df = spark.createDataFrame([(n, d) for n, d in pairs], "n decimal(20,6), d decimal(20,6)")
    got = [r[0] for r in df.select(ratio(F.col("n"), F.col("d"))).collect()]
    want = [_half_up(n, d) for n, d in pairs]
    assert got == want


def test_percent_is_exact(spark):
    df = spark.createDataFrame([(1, 3), (2, 3), (1, 8), (0, 5), (7, 0)], "a long, b long")
    got = [r[0] for r in df.select(percent(F.col("a"), F.col("b"))).collect()]
    assert got == [Decimal("33.33"), Decimal("66.67"), Decimal("12.50"), Decimal("0.00"), None]


def test_calendar_months(spark):
    cases = [("2020-01-31 00:00:00", "2020-02-29 00:00:00", 0), ("2020-01-31 00:00:00", "2020-12-29 00:00:00", 10),
             ("2020-01-15 10:00:00", "2020-02-15 09:59:59", 0), ("2020-01-15 10:00:00", "2020-02-15 10:00:00", 1),
             ("2019-12-31 23:00:00", "2020-01-01 00:00:00", 0)]
    df = spark.createDataFrame([(dt.datetime.fromisoformat(a), dt.datetime.fromisoformat(b)) for a, b, _ in cases],
                               "a timestamp_ntz, b timestamp_ntz")
    assert [r[0] for r in df.select(whole_months("a", "b")).collect()] == [c[2] for c in cases]
    clamp = spark.createDataFrame([(dt.datetime(2020, 8, 31, 10),)], "t timestamp_ntz")
    assert clamp.select(months_before("t", 6)).first()[0] == dt.datetime(2020, 2, 29, 10)
