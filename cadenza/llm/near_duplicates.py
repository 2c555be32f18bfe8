"""Near-duplicate documents by SimHash and tables of distances to pivots.

A fingerprint's 64 bits are cut into quarters, and its Hamming distances to many
reference fingerprints (pivots) are computed, in whole and per quarter. Two
fingerprints that differ in at most two bits are equal in at least two quarters,
so they have the same distances there; pairs are only looked for among
fingerprints that share such distances. Their distances to a pivot can differ by
no more than their own distance: pairs with a larger difference at any pivot are
discarded, and the exact distance decides on the rest.

Copies share a fingerprint and count as one. Very large sets of fingerprints
with equal distances in two quarters are linked without comparing pairs: two
fingerprints differ in at most two bits exactly if some bit pattern is within
one bit of both.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.links import linked_groups
from cadenza.llm.tables import read_table
from cadenza.session import checkpoint_root

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_QUARTERS = [np.uint64(0xFFFF << 16 * i) for i in range(4)]
PIVOTS = np.random.default_rng(64).integers(0, 2 ** 64, 32, np.uint64)


def simhash(text: str | None, shingle: int = 3) -> int:
    """Fingerprint of a text as a signed 64-bit number.

    A to Z are lower-cased. Each run of ``shingle`` words, joined by spaces, is
    hashed by XXH64 (seed 42), repeats included; a shorter text is one such run.
    A bit is set if it is set in more than half of the hashes. Without words the
    fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "replace").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])[:max(1, len(words) - shingle + 1)].tolist()
    ends = ends[min(shingle, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def with_simhash(documents: DataFrame, shingle: int = 3, into: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of each whole text; an existing column ``into`` is replaced."""
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(text, shingle) for text in texts], dtype="int64")

    return documents.withColumn(into, F.pandas_udf(hashed, "long")(F.col("text")))


def _quarter_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row (key, fingerprint) for each choice of two quarters: their distances to six pivots, in five bits each."""
    for batch in batches:
        prints = batch["fingerprint"].to_numpy().view(np.uint64)
        tables = []
        for quarter in _QUARTERS:
            near = np.bitwise_count((prints[:, None] ^ PIVOTS[None, :6]) & quarter).astype(np.uint64)
            tables.append((near << (np.uint64(5) * np.arange(6, dtype=np.uint64))).sum(axis=1, dtype=np.uint64))
        for i, (a, b) in enumerate(combinations(tables, 2)):
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(prints), i, np.int32)),
                                              pa.array((a | b << np.uint64(30)).view(np.int64)),
                                              pa.array(prints.view(np.int64))], ["choice", "key", "fingerprint"])


def _near_pairs(choice: np.ndarray, key: np.ndarray, prints: np.ndarray, radius: int) -> np.ndarray:
    """Positions of linked pairs among rows sorted by (choice, key)."""
    found = []
    at = np.arange(len(prints))
    for step in range(1, len(prints)):
        at = at[at + step < len(prints)]
        at = at[(key[at] == key[at + step]) & (choice[at] == choice[at + step])]
        if not len(at):
            break
        for part in np.array_split(at, 1 + len(at) // 100_000):
            one, other = prints[part], prints[part + step]
            apart = (np.bitwise_count(one[:, None] ^ PIVOTS).astype(np.int8)
                     - np.bitwise_count(other[:, None] ^ PIVOTS).astype(np.int8))
            part = part[np.abs(apart).max(axis=1) <= radius]
            part = part[np.bitwise_count(prints[part] ^ prints[part + step]) <= radius]
            found.append(np.stack([part, part + step], axis=1))
    return np.concatenate(found) if found else np.empty((0, 2), np.int64)


def fingerprint_links(fingerprints: DataFrame, radius: int = 2, most_compared: int = 200) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``radius`` bits (0, 1 or 2) of each other.

    Up to ``most_compared`` fingerprints with equal distances in two quarters
    are compared in pairs. Larger sets are linked through shared patterns: for
    two bits the patterns within one bit of a fingerprint, for one bit the
    fingerprint without one of its bits.
    """
    if radius not in (0, 1, 2):
        raise ValueError("radius must be 0, 1 or 2")
    distinct = fingerprints.select("fingerprint").filter("fingerprint is not null").distinct()
    if radius == 0:
        return distinct.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed = distinct.mapInArrow(_quarter_keys, "choice int, key long, fingerprint long")
    sizes = keyed.groupBy("choice", "key").count().filter("count > 1")
    shared = keyed.join(sizes, ["choice", "key"]).checkpoint()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links(rows: np.ndarray) -> pa.RecordBatch:
            pairs = rows[2][_near_pairs(rows[0], rows[1], rows[2].view(np.uint64), radius)]
            return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        rest = np.empty((3, 0), np.int64)
        for batch in batches:
            read = [batch[name].to_numpy().astype(np.int64) for name in ("choice", "key", "fingerprint")]
            rows = np.hstack([rest, np.stack(read)])
            if rows.shape[1]:  # the last set may go on in the next batch
                whole = int(np.argmax((rows[:2] == rows[:2, -1:]).all(axis=0)))
                rest = rows[:, whole:].copy()
                yield links(rows[:, :whole].copy())
        yield links(rest)

    compared = (shared.filter(F.col("count") <= most_compared).select("choice", "key", "fingerprint")
                .repartition("choice", "key").sortWithinPartitions("choice", "key")
                .mapInArrow(compare, "a long, b long"))
    large = shared.filter(F.col("count") > most_compared).select("fingerprint").distinct()
    bits = [(1 << i) - (1 << 64 if i == 63 else 0) for i in range(64)]
    print_ = F.col("fingerprint")
    if radius == 2:
        patterns = [(0, print_), *[(0, print_.bitwiseXOR(F.lit(bit))) for bit in bits]]
    else:
        patterns = [(i, print_.bitwiseAND(F.lit(~bit))) for i, bit in enumerate(bits)]
    same = Window.partitionBy("i", "pattern")
    through = (large.select("fingerprint", F.inline(F.array(*[
        F.struct(F.lit(i).alias("i"), pattern.alias("pattern")) for i, pattern in patterns])))
        .select(F.col("fingerprint").alias("a"), F.min("fingerprint").over(same).alias("b")).filter("a <> b"))
    return compared.union(through).distinct()


def near_duplicate_groups(fingerprints: DataFrame, radius: int = 2) -> DataFrame:
    """Each distinct fingerprint with its group, from rows (doc_id, fingerprint).

    Returns fingerprint, root (the smallest fingerprint reachable over links)
    and component_id (the smallest doc_id reachable, null if all ids are null).
    ``fingerprints`` is read several times, so it should be stored.
    """
    smallest = fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id"))
    roots = linked_groups(fingerprint_links(fingerprints, radius)).withColumnRenamed("id", "fingerprint")
    rooted = smallest.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return rooted.select("fingerprint", "root").join(lowest, "root").select("fingerprint", "root", "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, radius: int = 2) -> DataFrame:
    """Keep one document of each group of near-duplicates, with all its columns.

    The one with the smallest ``doc_id`` stays; ids come before null. Of several
    rows with this id in the group, or of repeated rows, one stays.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    key = [F.coalesce("doc_id", F.lit(0)).alias("_id"), F.col("doc_id").isNull().alias("_null"),
           F.coalesce(F.xxhash64("text"), F.lit(0)).alias("_hash")]
    prints = with_simhash(documents.select("doc_id", "text", *key), shingle).drop("text").checkpoint()
    groups = near_duplicate_groups(prints, radius)
    chosen = (prints.join(groups, "fingerprint").filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
              .groupBy("_id", "_null", "root").agg(F.min("_hash").alias("_hash")).drop("root").distinct())
    rows = documents.select(F.struct("*").alias("_row"), *key)
    first = F.row_number().over(Window.partitionBy("_id", "_null", "_hash").orderBy("_hash"))
    return (rows.join(chosen, ["_id", "_null", "_hash"], "left_semi").withColumn("_place", first)
            .filter("_place = 1").select("_row.*"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document: three-word shingles, at most two differing bits."""
    checkpoint_root(spark)
    prints = with_simhash(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text").checkpoint()
    groups = near_duplicate_groups(prints)
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
