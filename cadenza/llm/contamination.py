"""Passages of benchmark items in documents, by a prefix-filtered set join.

An item is contained in a document where ``size`` consecutive words of it (all
of them, if it has fewer) occur. Such a window is a set of shingles, and a
document that holds it must hold all of them, so one shingle per window is
enough to find candidates. Shingles are ordered by how often they occur in all
documents, and each window is joined through its rarest one. The shingle's
place in the window bounds where the window can start and end in the document;
what remains is compared word by word.

Documents are read twice, to count shingles and to find candidates. Both times a
filter of fixed size, made from the hashes of the benchmark's shingles, keeps
nearly all others from leaving their task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table
from cadenza.llm.terms import terms
from cadenza.session import work_dir

SHINGLE = 5
#: Copies of each benchmark window in the join, over which documents with a frequent shingle are spread.
SPREAD = 16
_FILTER_BITS = 23
_PAGE = 1 << 15


def shingle_hashes(words: list[bytes], length: int) -> np.ndarray:
    """Hash of the ``length`` words from each position on."""
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - length + 1)
    found = np.full(count, length, np.uint64)
    for i in range(length):
        found = found * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + count]
        found ^= found >> np.uint64(29)
    return found


def _hash_filter(hashes: DataFrame) -> bytes:
    """Bitmap of 2 ** _FILTER_BITS bits (1 MB) in which the upper bits of each ``shingle`` are set."""
    slot = F.shiftrightunsigned("shingle", 64 - _FILTER_BITS)
    pages = (hashes.select((slot / _PAGE).cast("int").alias("page"), (slot % _PAGE).alias("bit"))
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bitmap = bytearray(1 << _FILTER_BITS - 3)
    for page, bits in pages:
        bitmap[page * _PAGE // 8:page * _PAGE // 8 + len(bits)] = bits
    return bytes(bitmap)


def _passing(hashes: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Positions of the hashes whose bit is set."""
    slot = (hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)
    return np.flatnonzero(np.frombuffer(bitmap, np.uint8)[slot >> 3] >> (slot & 7).astype(np.uint8) & 1)


def _texts(batch: pa.RecordBatch) -> list[bytes | None]:
    return batch["text"].cast(pa.binary()).to_pylist()


def _windows(size: int):
    """For each shingle of each window of an item: the item, the window, the shingle and its place in the window."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for item, text in zip(batch["item"].to_pylist(), _texts(batch)):
                words = terms(text)
                if not words:
                    continue
                width = min(size, len(words))
                length = min(SHINGLE, width)
                hashes = shingle_hashes(words, length).view(np.int64).tolist()
                for start in range(len(words) - width + 1):
                    window = b" ".join(words[start:start + width]).decode()
                    rows += [(item, window, width, length, at, hashes[start + at]) for at in range(width - length + 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(values, kind) for values, kind in zip(
                    zip(*rows) if rows else [()] * 6,
                    (pa.string(), pa.string(), pa.int32(), pa.int32(), pa.int32(), pa.int64()))],
                ["item", "window", "width", "length", "at", "shingle"])
    return find


def _counted(lengths: list[int], bitmap: bytes):
    """How often each shingle that passes the filter occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for text in _texts(batch):
                words = terms(text)
                for length in lengths:
                    hashes = shingle_hashes(words, length)
                    found.append(hashes[_passing(hashes, bitmap)])
            hashes, counts = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts.astype(np.int64))],
                                             ["shingle", "n"])
    return count


_CANDIDATES = pa.list_(pa.struct([("shingle", pa.int64()), ("start", pa.int32()), ("lead", pa.int32()),
                                  ("words", pa.list_(pa.string()))]))


def _candidates(lengths: list[int], bitmap: bytes, size: int):
    """Number of words of each document, and the places of the shingles that pass the filter with the words around."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found = [], []
            for text in _texts(batch):
                words, rows = terms(text), []
                for length in lengths:
                    hashes = shingle_hashes(words, length)
                    places = _passing(hashes, bitmap)
                    for at, shingle in zip(places.tolist(), hashes[places].view(np.int64).tolist()):
                        first = max(0, at - size + 1)
                        around = [word.decode() for word in words[first:at + size]]
                        rows.append({"shingle": shingle, "start": first, "lead": at - first, "words": around})
                counts.append(len(words))
                found.append(rows)
            yield pa.RecordBatch.from_arrays([batch["key"], pa.array(counts, pa.int64()), pa.array(found, _CANDIDATES)],
                                             ["key", "n_words", "found"])
    return find


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Add what each document shares with the items of ``benchmark`` (item_id, text).

    New columns, which replace existing ones of the same name: ``n_words``;
    ``hits``, the windows of items that occur in the text, as (start, end) in
    words, sorted and possibly overlapping; ``items``, the sorted distinct ids of
    these items as strings. Both arrays are empty for clean, empty and null
    texts. Items without words are in no document; the words of items without an
    id are hit, but nothing names them in ``items``. Repeated rows stay.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "contamination")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    windows = stored(benchmark.select(F.col("item_id").cast("string").alias("item"), "text").mapInArrow(
        _windows(size), "item string, window string, width int, length int, at int, shingle long"), "windows")
    lengths = [r.length for r in windows.select("length").distinct().collect()]  # SHINGLE at most
    key = F.xxhash64("doc_id", "text")
    texts = documents.select(key.alias("key"), "text")

    counts = (texts.mapInArrow(_counted(lengths, _hash_filter(windows)), "shingle long, n long")
              .groupBy("shingle").agg(F.sum("n").alias("n")))
    rarest = F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "at", "width"))
    prefixes = stored(windows.join(counts, "shingle", "left").groupBy("window").agg(
        rarest.alias("first"), F.collect_set("item").alias("items"))
        .filter("first.n > 0").select("window", "items", "first.*"), "prefixes")

    found = stored(texts.mapInArrow(
        _candidates(lengths, _hash_filter(prefixes), size),
        "key long, n_words long, found array<struct<shingle:long,start:int,lead:int,words:array<string>>>"), "found")
    spread = prefixes.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))))
    first = F.col("lead") - F.col("at")  # where the window would start within `words`
    hits = (found.select("key", F.inline("found")).withColumn("part", F.pmod("key", F.lit(SPREAD)).cast("int"))
            .join(spread, ["shingle", "part"])
            .filter((first >= 0) & (first + F.col("width") <= F.size("words")))
            .filter(F.array_join(F.slice("words", F.greatest(first, F.lit(0)) + 1, F.col("width")), " ") == F.col("window"))
            .select("key", "items", (F.col("start") + first).alias("start"), "width")
            .groupBy("key").agg(
                F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("width")).alias("end")))).alias("hits"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    per_text = (found.groupBy("key").agg(F.first("n_words").alias("n_words")).join(hits, "key", "left").select(
        "key", F.struct("n_words", F.coalesce("hits", F.array().cast("array<struct<start:int,end:int>>")).alias("hits"),
                        F.coalesce("items", F.array().cast("array<string>")).alias("items")).alias("_found")))
    kept = [F.col("_row")[c].alias(c) for c in documents.columns if c not in ("n_words", "hits", "items")]
    return (documents.select(F.struct("*").alias("_row"), key.alias("key")).join(per_text, "key")
            .select(*kept, "_found.*"))


def covered(hits: Column) -> Column:
    """Number of words inside any of the sorted ranges ``hits``."""
    none = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(hits, none, lambda seen, hit: F.struct(
        (seen["words"] + F.greatest(hit["end"] - F.greatest(hit["start"], seen["end"]), F.lit(0))).alias("words"),
        F.greatest(hit["end"], seen["end"]).alias("end")), lambda seen: seen["words"])


def without_benchmark_passages(documents: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Only the documents that share no window with any item; their columns stay as they are."""
    kept = documents.select("*", F.struct("*").alias("_document"))
    return with_benchmark_hits(kept, benchmark, size).filter(F.size("hits") == 0).select("_document.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that lie in a passage of ten words of a benchmark item, and the digest of these items."""
    found = with_benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"),
                                read_table(spark, folder, "benchmark"))
    n_hit = covered(F.col("hits"))
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (n_hit > 0).alias("contaminated"))
