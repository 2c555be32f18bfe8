"""Ranked lexical search for many items at once, sharing the work between them.

Items are queries made of terms, and a document's score is the sum of what each
term of the item adds. Many items hold the same groups of terms. These are mined
first: the terms of an item are put in order of how many items use them, and
neighbours that occur in more than one item become a shared sum, again and again,
so that sums are built from sums. For a set of documents each of these partial
sums is worked out once, level by level, and every item then adds up the few that
are left to it.

Items are taken in blocks of bounded size. For each block the documents are read
twice: to count in how many each term occurs, and to score. A task keeps the best
documents of each item only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table
from cadenza.llm.terms import terms

#: Bytes of item texts that are searched for together.
BLOCK_BYTES = 1 << 20
_CELLS = 1 << 22
_LAST_ID = np.iinfo(np.int64).max


@dataclass
class SharedSums:
    """Sums that items have in common. Values 0 .. terms - 1 are terms; each level adds sums of two earlier values."""

    values: int
    levels: list[np.ndarray]
    items: list[np.ndarray]

    @classmethod
    def of(cls, items: list[list[int]], values: int) -> SharedSums:
        """Mine the shared sums of items, given as lists of term numbers with repeats."""
        users = Counter(term for item in items for term in set(item))
        rows, levels = [sorted(item, key=lambda term: (-users[term], term)) for item in items], []
        while True:
            pairs = Counter(pair for row in rows for pair in set(zip(row, row[1:])))
            shared: dict[tuple[int, int], int] = {}
            merged = []
            for row in rows:
                kept, i = [], 0
                while i < len(row):
                    pair = tuple(row[i:i + 2])
                    if pairs.get(pair, 0) > 1:
                        kept.append(shared.setdefault(pair, values + len(shared)))
                        i += 2
                    else:
                        kept.append(row[i])
                        i += 1
                merged.append(kept)
            if not shared:
                return cls(values, levels, [np.array(row, np.int64) for row in rows])
            levels.append(np.array(list(shared), np.int64))
            values, rows = values + len(shared), merged

    def scores(self, table: np.ndarray, terms: int) -> np.ndarray:
        """Score of each item (row) in each document (column). ``table`` has ``values`` rows, the first are filled."""
        at = terms
        for level in self.levels:
            np.add(table[level[:, 0]], table[level[:, 1]], out=table[at:at + len(level)])
            at += len(level)
        return np.stack([table[row].sum(axis=0) for row in self.items])


def _statistics(known: dict[bytes, int]):
    """Documents that hold each known term; under -1 the documents with any term, and their terms with repeats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        holding, documents, length = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for text in batch["text"].cast(pa.binary()).to_pylist():
                words = terms(text)
                documents, length = documents + bool(words), length + len(words)
                holding[[known[word] for word in known.keys() & set(words)]] += 1
        used = np.flatnonzero(holding)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(used, -1)), pa.array(np.append(holding[used], documents)),
                                          pa.array(np.append(0 * used, length))], ["term", "documents", "length"])
    return count


def _best(item: np.ndarray, doc: np.ndarray, score: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The ``k`` highest scores of each item, equal ones by document."""
    order = np.lexsort((doc, -score, item))
    item, doc, score = item[order], doc[order], score[order]
    first = np.searchsorted(item, item)
    kept = np.arange(len(item)) - first < k
    return item[kept], doc[kept], score[kept]


def _scored(known: dict[bytes, int], weights: np.ndarray, sums: SharedSums, documents: int, length: int, k: int):
    """The ``k`` best documents of each item in a partition, as (item, doc_id, score)."""
    width = max(1, _CELLS // max(1, sums.values))

    def score(rows: list[tuple[int, bytes | None]]) -> tuple[np.ndarray, np.ndarray]:
        places, columns, counts, norms = [], [], [], []
        for column, (_, text) in enumerate(rows):
            words = terms(text)
            found = Counter(filter(known.__contains__, words))
            norm = 75 + 25 * len(words) * documents // length
            places += map(known.__getitem__, found)
            counts += found.values()
            columns += [column] * len(found)
            norms += [norm] * len(found)
        table = np.zeros((sums.values, len(rows)), np.int64)
        often = np.array(counts, np.int64)
        table[places, columns] = weights[places] * (1_000_000_000 * often // (1000 * often + 12 * np.array(norms, np.int64)))
        return np.array([doc for doc, _ in rows], np.int64), sums.scores(table, len(known))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = tuple(np.empty(0, np.int64) for _ in range(3))
        least = np.ones(len(sums.items), np.int64)  # what a document must reach to be among the best
        for batch in batches:
            ids = batch["doc_id"].fill_null(_LAST_ID).to_pylist()
            texts = batch["text"].cast(pa.binary()).to_pylist()
            for start in range(0, len(ids), width):
                docs, scores = score(list(zip(ids[start:start + width], texts[start:start + width])))
                item, column = np.nonzero(scores >= least[:, None])
                best = _best(*(np.concatenate(x) for x in zip(best, (item, docs[column], scores[item, column]))), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(best[0].astype(np.int32)), pa.array(best[1], mask=best[1] == _LAST_ID),
                                          pa.array(best[2])], ["item", "doc_id", "score"])
    return search


def _search_block(texts: DataFrame, items: list, k: int) -> DataFrame:
    """Best documents of the ``items`` (item_id, text) of one block."""
    spark = texts.sparkSession
    words = [terms(None if item.text is None else item.text.encode()) for item in items]
    known = {word: i for i, word in enumerate(dict.fromkeys(word for row in words for word in row))}
    counted = (texts.mapInArrow(_statistics(known), "term long, documents long, length long")
               .groupBy("term").agg(F.sum("documents").alias("documents"), F.sum("length").alias("length")).collect())
    holding = {row.term: row.documents for row in counted}
    documents, length = next(((r.documents, r.length) for r in counted if r.term == -1), (0, 0))
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * holding.get(i, 0) + 1)))
                        for i in range(len(known))], np.int64)
    sums = SharedSums.of([[known[word] for word in row] for row in words], len(known))
    names = spark.createDataFrame([(i, item.item_id) for i, item in enumerate(items)], "item int, item_id string")
    best = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    return (texts.mapInArrow(_scored(known, weights, sums, documents, max(1, length), k),
                             "item int, doc_id long, score long")
            .withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .join(names, "item").select("item_id", "rank", "doc_id", "score"))


def search(documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (doc_id, text) with the highest scores for every item (item_id, text).

    Returns item_id, rank (from 1), doc_id and score (above 0); equal scores are
    ranked by ascending doc_id, null ids last. A term's weight falls with the
    number of documents that hold it, and what it adds grows with its occurrences
    in the document, less so in long ones. Null and empty texts hold no terms.
    Every row of ``items`` is an item of its own, also a repeated one; items
    without terms find nothing.
    """
    spark, kind = documents.sparkSession, items.schema["item_id"].dataType
    items = items.select(F.col("item_id").cast("string"), "text").filter("text is not null")
    blocks = -(-(items.select(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = [_search_block(texts, items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect(), k)
             for block in range(blocks)]
    none = spark.createDataFrame([], "item_id string, rank int, doc_id long, score long")
    return reduce(DataFrame.union, found, none).withColumn("item_id", F.col("item_id").cast(kind))


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
