"""Keeping one version per key.

Both operators are aggregations, so Spark combines rows map-side before the
shuffle (partial aggregation): a key repeated many times costs one row per
map task, not one row per copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    Each other column is taken with ``max_by(column, version)``, so columns a
    caller never reads are pruned from the scan. Rows tied on ``version`` must
    be identical copies (the feeds promise this); NULL keys form one group.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys and c != version]
    aggs: list[Column] = [F.max(version).alias(version)]
    aggs += [F.max_by(c, version).alias(c) for c in others]
    return df.groupBy(*keys).agg(*aggs).select(*df.columns)


def one_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per ``keys`` where copies of a key are identical rows."""
    return df.dropDuplicates(list(keys))


def one_per_key_max(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """One row per ``keys``: the whole row with the greatest ``column``.
    Rows tied on ``column`` must be identical copies."""
    return latest_per_key(df, keys, column)


def newer_rows(feed: DataFrame, seen: DataFrame, key: str, version: str) -> DataFrame:
    """The latest row per ``key`` of a feed, where ``seen`` has no row of the
    key that is as late. Rows with a NULL key are left out."""
    known = seen.select(F.col(key).alias("_key"), F.col(version).alias("_version"))
    latest = latest_per_key(feed.filter(F.col(key).isNotNull()), [key], version)
    return latest.join(known, (F.col(key) == F.col("_key")) & (F.col("_version") >= F.col(version)), "left_anti")
