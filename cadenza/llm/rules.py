"""Quality rules: compare a document's make-up with that of its language.

For every language two histograms over the whole corpus are taken as its
reference: one of character classes and one of the language's most common
words. A document is judged by the Jensen-Shannon distance of its own
histograms to those of the language that it is closest to. Very short texts say
too little for this, so each comparison asks for a least number of words.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table

SYMBOLS = "#*$%&|<>"
_SPACE = b" \t\n\x0b\x0c\r"


def _byte_classes() -> np.ndarray:
    """Class of each byte of UTF-8: 0 lower case, 1 upper case, 2 digit, 3 sentence mark, 4 other ASCII sign,
    5 start of an accented Latin letter, 6 start of another character; -1 for white space and later bytes."""
    of = np.full(256, 4)
    of[list(range(97, 123))] = 0
    of[list(range(65, 91))] = 1
    of[list(range(48, 58))] = 2
    of[list(b".,;:!?'\"-()")] = 3
    of[list(_SPACE)] = -1
    of[128:192] = -1
    of[192:] = 6
    of[194:202] = 5
    return of


_CLASSES = _byte_classes()


def character_histogram(data: bytes) -> np.ndarray:
    """Number of characters in each of the seven classes."""
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    return np.bincount(_CLASSES[_CLASSES >= 0], counts[_CLASSES >= 0], minlength=7)


def repeated_words(words: list[bytes], width: int = 5) -> int:
    """Words inside windows of ``width`` words that occur twice or more in the text."""
    if len(words) <= width:
        return 0
    ids: dict[bytes, int] = defaultdict()
    ids.default_factory = ids.__len__
    numbers = np.fromiter((ids[w] for w in words), np.int64, len(words))
    windows = numbers[:len(words) - width + 1]
    for i in range(1, width):  # pairs are renumbered at each step, so that equal numbers mean equal windows
        pairs = windows * len(words) + numbers[i:i + len(windows)]
        windows = np.unique(pairs, return_inverse=True)[1]
    repeated = np.flatnonzero(np.bincount(windows)[windows] > 1)
    covered = np.zeros(len(words) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + width, -1)
    return int((np.cumsum(covered) > 0).sum())


def repeated_lines(data: bytes) -> int:
    """Lines that hold a word and are equal to an earlier line."""
    lines = [line for line in data.split(b"\n") if line.strip(_SPACE)]
    return len(lines) - len(set(lines))


def distance(counts: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2, 0 to 1) of one histogram to each row of ``references``."""
    p = counts / max(counts.sum(), 1)
    q = references / np.maximum(references.sum(axis=1, keepdims=True), 1)
    m = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        total = (np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)).sum(axis=1)
    return np.sqrt(np.clip(total / 2, 0, 1))


def language_references(documents: DataFrame, common: int = 50) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Histograms of each language over all documents.

    Returns the character classes (a row per language), the words that are
    among the ``common`` most frequent of any language, and the counts of these
    words with a last column for all others. Documents without a language or a
    text take no part. Only these histograms reach the driver.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words: dict[str, Counter] = defaultdict(Counter)
            classes: dict[str, np.ndarray] = defaultdict(lambda: np.zeros(7))
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                data = text.encode("utf-8", "replace")
                words[lang].update(data.lower().split())
                classes[lang] += character_histogram(data)
            for lang in words:
                rows = [(None, i, int(n)) for i, n in enumerate(classes[lang])]
                rows.append((None, len(rows), words[lang].total()))  # the number of words follows the classes
                rows += [(w.decode("utf-8", "replace"), None, n) for w, n in words[lang].items()]
                w, c, n = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(rows)), pa.array(w, pa.string()),
                                                  pa.array(c, pa.int32()), pa.array(n, pa.int64())],
                                                 ["lang", "word", "class", "n"])

    counts = (documents.filter("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(count, "lang string, word string, class int, n long")
              .groupBy("lang", "word", "class").agg(F.sum("n").alias("n")))
    # Only a rank is asked of the window, so each task cuts a language's words to the first ones before they meet.
    by_count = Window.partitionBy("lang", F.col("word").isNull()).orderBy(F.desc("n"), "word")
    rows = (counts.withColumn("place", F.row_number().over(by_count)).filter(F.col("place") <= max(common, 8))
            .filter(F.col("word").isNull() | (F.col("place") <= common)).collect())
    langs = sorted({r["lang"] for r in rows})
    vocabulary = sorted({r["word"] for r in rows if r["word"] is not None})
    classes, words = np.zeros((len(langs), 7)), np.zeros((len(langs), len(vocabulary) + 1))
    for r in rows:
        i = langs.index(r["lang"])
        if r["word"] is not None:
            words[i, vocabulary.index(r["word"])] = r["n"]
        elif r["class"] < 7:
            classes[i, r["class"]] = r["n"]
        else:
            words[i, -1] = r["n"]
    words[:, -1] -= words[:, :-1].sum(axis=1)
    return classes, vocabulary, words


def judge_documents(documents: DataFrame, references: tuple[np.ndarray, list[str], np.ndarray],
                    most_characters: float = 0.25, most_words: float = 0.42, least_words: int = 20,
                    least_for_words: int = 50) -> DataFrame:
    """Add ``quality``, a struct of base figures, distances and the verdict ``alike``.

    ``characters`` and ``common_words`` are the distances to the language with
    the smallest sum of both. A text is alike if they are at most
    ``most_characters`` and ``most_words``; with fewer than ``least_words`` or
    ``least_for_words`` words a distance is null and is not asked for. Null
    texts count as empty. An existing column ``quality`` is replaced.
    """
    classes, vocabulary, common = references
    place = {w.encode(): i for i, w in enumerate(vocabulary)}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "characters", "common_words"]

    def judge(text: str | None) -> tuple:
        data = (text or "").encode("utf-8", "replace")
        words = data.split()
        figures = (len(words), len(text or "") - sum(map(data.count, (bytes([b]) for b in _SPACE))),
                   sum(map(data.count, SYMBOLS.encode())), repeated_lines(data), repeated_words(words))
        if len(words) < least_words or not len(classes):
            return (*figures, None, None)
        near = distance(character_histogram(data), classes)
        if len(words) < least_for_words:
            return (*figures, float(near.min()), None)
        found = Counter(map(place.get, data.lower().split()))
        counts = np.zeros(len(vocabulary) + 1)
        for i, n in found.items():
            counts[-1 if i is None else i] += n
        near_words = distance(counts, common)
        best = int(np.argmin(near + near_words))
        return (*figures, float(near[best]), float(near_words[best]))

    @F.pandas_udf(", ".join(f"{n} {'double' if n in names[5:] else 'long'}" for n in names))
    def judged(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([judge(t) for t in texts], columns=names).astype({n: "float64" for n in names[5:]})

    def within(name: str, most: float):
        value = F.nanvl(F.col(f"quality.{name}"), F.lit(None).cast("double"))
        return F.coalesce(value <= most, F.lit(True))

    alike = within("characters", most_characters) & within("common_words", most_words)
    return (documents.withColumn("quality", judged(F.col("text")))
            .withColumn("quality", F.col("quality").withField("alike", alike)))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Figures and verdict of the quality rules for every document.

    A document fails outright with fewer than ten words, or if more than a
    fifth of its words are in repeated windows of five words.
    """
    documents = read_table(spark, folder, "documents")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (judge_documents(documents, language_references(documents))
            .select("doc_id", "quality.*").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & F.col("alike"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    "kept", "characters", "common_words"))
