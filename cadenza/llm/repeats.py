"""Remove passages that occur more than once anywhere in a corpus.

A passage is a string of ``size`` bytes, and every position where one starts is
a suffix whose first bytes are compared by hash. Comparing all suffixes would
move many times the corpus, so they are compared in sets. A set holds the
neighbouring suffixes whose passages share their smallest hash of ``k`` bytes
(taken from prefix polynomials); this core depends on nothing but the passage,
so equal passages always have equal cores. Then

- a core that occurs once means that no suffix of its set is repeated;
- a set that occurs again as a whole, from its first byte to its last, is
  repeated as a whole;
- only sets that share a core and are not equal remain. For these, the steps are
  taken again with longer cores, until the core is the passage itself.

A whole set is compared by a second, independent hash of its bytes, which guards
against collisions of the first. Rows are counted and joined by hash, so a
passage that most documents share is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table
from cadenza.session import checkpoint_root, work_dir

_CHUNK = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors, dtype=np.uint64)


class _Tables:
    """Powers of the polynomial's base and of its inverse, made once per Python process."""

    up = down = np.empty(0, np.uint64)

    @classmethod
    def of(cls, count: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < count:
            cls.up, cls.down = _powers(_BASE, count), _powers(pow(_BASE, -1, 1 << 64), count)
        return cls.up[:count], cls.down[:count]


def _core_hashes(data: np.ndarray, k: int) -> np.ndarray:
    """Hash of the k bytes from each position on, by differences of prefix polynomials."""
    up, down = _Tables.of(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up, dtype=np.uint64, out=sums[1:])
    found = (sums[k:] - sums[:-k]) * down[:len(data) - k + 1]
    found ^= found >> np.uint64(31)
    found *= np.uint64(0xD6E8FEB86659FD93)
    found ^= found >> np.uint64(32)
    return found


def suffix_sets(data: bytes | memoryview, size: int, k: int) -> tuple[np.ndarray, ...]:
    """Sets of neighbouring suffixes of ``data``: core hash, hash of all bytes, first and last position."""
    parts = []
    for at in range(0, len(data) - size + 1, _CHUNK):
        chunk = data[at:at + _CHUNK + size - 1]
        hashes = _core_hashes(np.frombuffer(chunk, np.uint8), k)
        count, width = len(chunk) - size + 1, size - k + 1
        # The smallest hash in each stretch of `width` hashes, the leftmost of equal ones: upper bits hash, lower position.
        ranked = hashes >> np.uint64(20) << np.uint64(20) | np.arange(len(hashes), dtype=np.uint64)
        rows = np.pad(ranked, (0, -len(ranked) % width), constant_values=2 ** 64 - 1).reshape(-1, width)
        ahead = np.minimum.accumulate(rows, axis=1).ravel()[width - 1:width - 1 + count]
        behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:count]
        core = (np.minimum(ahead, behind) & np.uint64((1 << 20) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(core, prepend=-1))
        last = np.append(first[1:], count) - 1
        digest = xxhash.xxh64_intdigest
        whole = np.array([digest(chunk[a:b]) for a, b in zip(first.tolist(), (last + size).tolist())], np.uint64)
        parts.append((hashes[core[first]], whole, first + at, last + at))
    return tuple(np.concatenate(x) for x in zip(*parts))


def _joined(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ranges in ascending order with touching ones joined."""
    if not len(first):
        return first, last
    order = np.argsort(first, kind="stable")
    first, last = first[order], np.maximum.accumulate(last[order])
    new = np.flatnonzero(np.append(True, first[1:] > last[:-1] + 1))
    return first[new], last[np.append(new[1:], len(first)) - 1]


_SETS = "core long, whole long, key long, first int, last int, twice boolean"


def _sets_of(size: int, k: int):
    """Sets of all pieces (key, start, data). Sets that repeat within a piece are told once (``twice``); the ranges
    they cover are given with a null core."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for key, start, value in zip(batch["key"].to_pylist(), batch["start"].to_pylist(), batch["data"]):
                data = memoryview(value.as_buffer())  # no copy of the batch
                if len(data) < size:
                    continue
                core, whole, first, last = suffix_sets(data, size, k)
                _, once, of, counts = np.unique(core ^ whole, return_index=True, return_inverse=True, return_counts=True)
                again = counts[of] > 1
                a, b = _joined(first[again], last[again])
                none = np.zeros(len(a), np.uint64)
                found.append((np.append(core[once], none), np.append(whole[once], none),
                              np.full(len(once) + len(a), key), np.append(first[once], a) + start,
                              np.append(last[once], b) + start, np.append(counts > 1, none > 0),
                              np.arange(len(once) + len(a)) >= len(once)))
            if found:
                core, whole, keys, first, last, twice, null = (np.concatenate(x) for x in zip(*found))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(core.view(np.int64), mask=null), pa.array(whole.view(np.int64)), pa.array(keys),
                     pa.array(first.astype(np.int32)), pa.array(last.astype(np.int32)), pa.array(twice)],
                    ["core", "whole", "key", "first", "last", "twice"])
    return find


def _cut(size: int):
    """Pieces (key, start, data) that hold the suffixes in ``ranges`` and the bytes of their passages."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, start, value, ranges in zip(batch["key"].to_pylist(), batch["start"].to_pylist(), batch["data"],
                                                 batch["ranges"].to_pylist()):
                data = memoryview(value.as_buffer())
                first, last = np.array([(r["first"], r["last"]) for r in ranges], np.int64).T
                inside = (first >= start) & (last + size <= start + len(data))
                rows += [(key, a, bytes(data[a - start:b + size - start]))
                         for a, b in zip(*(x.tolist() for x in _joined(first[inside], last[inside])))]
            keys, starts, pieces = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.int64()), pa.array(starts, pa.int32()),
                                              pa.array(pieces, pa.binary())], ["key", "start", "data"])
    return cut


def _by_key(ranges: DataFrame) -> DataFrame:
    """One row per key with its ranges in an array, which is no longer than the text."""
    return ranges.groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("ranges"))


def repeated_suffixes(texts: DataFrame, size: int = 200, cores: tuple[int, ...] = (40, 170)) -> DataFrame:
    """Ranges of positions at which a repeated passage starts, as (key, ranges of first and last).

    ``texts`` has a long ``key`` and binary ``data``. ``cores`` are the lengths
    of the cores before the last step, in ascending order. Intermediate tables are
    written to the session's shared folder. Positions fit 32 bits, as Spark's
    strings do.
    """
    spark, folder = texts.sparkSession, work_dir(texts.sparkSession, "repeats")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    pieces, settled = texts.select("key", F.lit(0).alias("start"), "data"), []
    for step, k in enumerate([*[k for k in cores if k < size], size]):
        sets = stored(pieces.mapInArrow(_sets_of(size, k), _SETS), f"all-{step}")  # read twice
        shared = stored(sets.filter("core is not null").groupBy("core").agg(
            F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n"), F.min("whole").alias("low"),
            F.max("whole").alias("high")).filter("n > 1").select("core", (F.col("low") != F.col("high")).alias("unlike")),
            f"cores-{step}")
        found = stored(sets.join(shared, "core", "left").filter("unlike is not null or core is null"), f"sets-{step}")
        settled.append(found.filter("core is null or not unlike").select("key", "first", "last"))
        unlike = found.filter("unlike")
        counts = unlike.groupBy("core", "whole").agg(
            F.sum(F.when(F.col("twice"), 2).otherwise(1)).alias("n"),
            *[F.first(c).alias(c) for c in ("key", "first", "last")])
        settled.append(unlike.join(counts.filter("n > 1").select("core", "whole"), ["core", "whole"])
                       .select("key", "first", "last"))
        if k < size:
            pieces = stored(pieces.join(_by_key(counts), "key").select("key", "start", "data", "ranges")
                            .mapInArrow(_cut(size), "key long, start int, data binary"), f"pieces-{step}")
    ranges = settled[0]
    for more in settled[1:]:
        ranges = ranges.union(more)
    return _by_key(ranges)


def _covered(ranges: list | None, size: int) -> tuple[list[int], list[int]]:
    """Starts and ends of the maximal runs of bytes that the passages in ``ranges`` cover."""
    if ranges is None or not len(ranges):
        return [], []
    first, last = np.array([(r["first"], r["last"]) for r in ranges], np.int64).T
    first, last = _joined(first, last + size - 1)
    return first.tolist(), (last + 1).tolist()


def with_repeats(documents: DataFrame, size: int = 200) -> DataFrame:
    """Add ``repeats``: the starts and ends of the runs of UTF-8 bytes covered by repeated passages.

    A passage of ``size`` bytes is repeated if it also starts anywhere else, in
    the same document or another, repeated rows included. Null texts count as
    empty and have no runs. An existing column ``repeats`` is replaced.
    """
    checkpoint_root(documents.sparkSession)
    key = F.xxhash64("doc_id", "text")
    data = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    ranges = repeated_suffixes(documents.select(key.alias("key"), data.alias("data"))
                               .filter(F.octet_length("data") >= size), size)

    def covered(rows: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_covered(r, size) for r in rows], columns=["starts", "ends"])

    spans = ranges.select("key", F.pandas_udf(covered, "starts array<int>, ends array<int>")("ranges").alias("_spans"))
    return (documents.select(F.struct("*").alias("_row"), key.alias("key")).join(spans, "key", "left")
            .select("_row.*", "_spans").withColumn("repeats", F.col("_spans")).drop("_spans"))


def _kept(data: bytes, repeats: dict | None) -> bytes:
    """``data`` without the runs in ``repeats``."""
    if repeats is None:
        return data
    return b"".join(data[a:b] for a, b in zip([0, *repeats["ends"]], [*repeats["starts"], len(data)]))


def without_repeats(documents: DataFrame, size: int = 200) -> DataFrame:
    """Documents whose texts lack all repeated passages; every other column and row stays.

    A character of which a run covers only some bytes is removed whole. Texts
    that consist of repeats become empty; null texts stay null.
    """
    def kept(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([None if text is None else text if spans is None else
                          _kept(text.encode(), spans).decode("utf-8", "ignore")
                          for text, spans in zip(rows["text"], rows["repeats"])], dtype=object)

    found = with_repeats(documents, size)
    text = F.pandas_udf(kept, "string")(F.struct("text", "repeats"))
    return found.withColumn("text", text).select(*documents.columns)


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated passages of 200 bytes leaves of every document."""
    def digest(rows: pd.DataFrame) -> pd.Series:
        return pd.Series([hashlib.sha256(_kept((text or "").encode(), spans)).hexdigest()
                          for text, spans in zip(rows["text"], rows["repeats"])], dtype=object)

    found = with_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    starts, ends = F.col("repeats.starts"), F.col("repeats.ends")

    def total(values: Column) -> Column:
        return F.coalesce(F.aggregate(values, F.lit(0).cast("long"), lambda sum_, x: sum_ + x), F.lit(0))

    return found.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        (total(ends) - total(starts)).alias("n_removed"),
                        F.greatest(F.coalesce(F.size(starts), F.lit(0)), F.lit(0)).cast("long").alias("n_spans"),
                        F.pandas_udf(digest, "string")(F.struct("text", "repeats")).alias("kept_sha256"))
