"""Quality scores learned from pairs of documents (Bradley-Terry).

Of two documents, the better one wins with the logistic probability of the
difference of their scores. A score is a weighted sum of simple figures about
the text, so the weights follow from a logistic regression on the differences of
these figures. A document is called good if its score lies above the quantile
that the share of bad documents marks among the labelled ones.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.rules import character_histogram, repeated_lines, repeated_words
from cadenza.llm.tables import fold_of, read_table

_SIGNS = string.punctuation.encode()


def figures(text: str | None) -> list[float]:
    """Figures about one text; null counts as empty.

    Number of words and their mean length, shares of the seven character
    classes, of exclamation marks and of unlike words, of the most frequent
    word, of words equal to the one before, of words without letters or digits,
    in repeated windows and ending in a sign, and of repeated lines.
    """
    data = (text or "").encode("utf-8", "replace")
    words = data.split()
    n = max(len(words), 1)
    unlike, counts = np.unique(np.fromiter(map(hash, words), np.int64, len(words)), return_counts=True)
    classes = character_histogram(data)
    same = sum(map(bytes.__eq__, words, words[1:]))
    bare = sum(1 for w in words if not w.strip(_SIGNS))
    return [np.log1p(len(words)), sum(map(len, words)) / n, *(classes / max(classes.sum(), 1)),
            data.count(b"!") / n, len(unlike) / n, counts.max(initial=0) / n, same / n, bare / n,
            repeated_words(words) / n, sum(1 for w in words if w[-1:] in b"#$%&*|<>") / n,
            repeated_lines(data) / max(data.count(b"\n") + 1, 1)]


@dataclass
class RankingModel:
    """``edges``: cuts that part each figure into steps; ``weights``: one per step; ``threshold``: on the score."""

    edges: list[np.ndarray]
    weights: np.ndarray
    threshold: float

    def steps(self, rows: np.ndarray) -> np.ndarray:
        """One column per step of each figure, 1 where the figure has passed the cut."""
        none = np.empty((len(rows), 0), bool)
        return np.hstack([none, *[rows[:, [i]] > cut for i, cut in enumerate(self.edges)]]).astype(np.float32)

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """Logistic distance to the threshold, 0.5 at it."""
        return 1 / (1 + np.exp(-np.clip(self.steps(rows) @ self.weights - self.threshold, -30, 30)))

    def score(self, documents: DataFrame, into: str = "quality") -> DataFrame:
        """Add the score (0 to 1) of each whole text; an existing column ``into`` is replaced."""
        def scored(rows: pd.Series) -> pd.Series:
            return pd.Series(self.probability(_matrix(rows)) if len(rows) else [], dtype=float)

        return with_figures(documents).withColumn(into, F.pandas_udf(scored, "double")(F.col("figures"))).drop(
            *{"figures"} - {*documents.columns})


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.array(rows.tolist(), float)


def with_figures(documents: DataFrame) -> DataFrame:
    """Add the column ``figures`` of each whole text, unless it is there."""
    def figured(texts: pd.Series) -> pd.Series:
        return texts.map(figures, na_action=None)

    if "figures" in documents.columns:
        return documents
    return documents.withColumn("figures", F.pandas_udf(figured, "array<double>")(F.col("text")))


def _numbered(rows: DataFrame, number: str, into: str) -> DataFrame:
    """Number the rows from 0 in the order of their hashes."""
    indexed = rows.orderBy(F.xxhash64("doc_id"), "doc_id", "figures").rdd.zipWithIndex()
    return indexed.map(lambda x: (x[1], x[0]["figures"])).toDF(f"{number} long, {into} array<double>")


def _paired(rows: DataFrame, good: int, bad: int, least: int) -> DataFrame:
    """Pairs of a good and a bad row, at least ``least`` of them, with every row in one pair or more."""
    longer = max(good, bad)
    i = F.col("id")
    pairs = rows.sparkSession.range(longer * math.ceil(least / longer)).select(
        (i % good).alias("g"), ((i + F.floor(i / longer)) % bad).alias("b"))
    return (pairs.join(_numbered(rows.filter("good"), "g", "better"), "g")
            .join(_numbered(rows.filter("NOT good"), "b", "worse"), "b").select("better", "worse"))


def fit_ranking(rows: DataFrame, pairs: int = 40_000) -> RankingModel:
    """Fit the weights to all ``rows`` (doc_id, good, figures).

    Every row is compared with one of the other kind, and few rows with several,
    so that there are ``pairs`` pairs or more. Newton steps minimise the logistic
    loss of the differences with a small ridge; each sums over all pairs. If
    either kind is missing there are no pairs, and every row gets 0.5.
    """
    n = len(figures(""))
    cuts = np.linspace(0.02, 0.98, 13).tolist()
    good, bad, *found = rows.agg(F.count_if("good"), F.count_if(~F.col("good")), *[
        F.percentile_approx(F.col("figures")[i], cuts, 10_000) for i in range(n)]).first()
    edges = [np.unique(column) for column in found] if good + bad else []
    model = RankingModel(edges, np.zeros(sum(map(len, edges)), np.float32), 0.0)
    if not good or not bad:
        return model
    compared, size = _paired(rows, good, bad, pairs).checkpoint(), len(model.weights)
    weights = np.zeros(size)
    for _ in range(12):
        def sums(batches: Iterator[pd.DataFrame], weights: np.ndarray = weights) -> Iterator[pd.DataFrame]:
            total = np.zeros((size + 1, size))
            for batch in batches:
                gap = model.steps(_matrix(batch["better"])) - model.steps(_matrix(batch["worse"]))
                lost = 1 / (1 + np.exp(np.clip(gap @ weights, -30, 30)))
                total[0] += gap.T @ lost
                total[1:] += (gap * (lost * (1 - lost))[:, None]).T @ gap
            yield pd.DataFrame({"sums": [total.tobytes()]})

        total = (compared.mapInPandas(sums, "sums binary").rdd.map(lambda row: np.frombuffer(row["sums"]))
                 .treeReduce(np.add).reshape(size + 1, size))
        weights = weights + np.linalg.solve(total[1:] + 20 * np.eye(size), total[0] - 20 * weights)
    model.weights = weights

    def weighed(found: pd.Series) -> pd.Series:
        return pd.Series(model.steps(_matrix(found)) @ weights if len(found) else [], dtype=float)

    # The threshold lies between the two neighbours that the number of bad rows parts.
    scores = rows.select(F.pandas_udf(weighed, "double")("figures").alias("score")).orderBy("score").rdd.zipWithIndex()
    model.threshold = scores.filter(lambda x: bad - 1 <= x[1] <= bad).map(lambda x: x[0]["score"]).sum() / 2
    return model


def train_ranking(documents: DataFrame, labels: DataFrame) -> RankingModel:
    """Learn from all labelled documents (``labels``: doc_id, quality). Rows without an id or a label
    are ignored; of several labels for one document the largest counts."""
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg((F.max("quality") > 0).alias("good")))
    return fit_ranking(with_figures(documents).join(known, "doc_id").select("doc_id", "good", "figures").checkpoint())


def document_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; labels of fold 1 of 3 are held out of training."""
    held_out = fold_of(F.col("doc_id"), 3) == 1
    # Figures are taken once, for learning and for scoring.
    documents = with_figures(read_table(spark, folder, "documents")).select("doc_id", "figures").checkpoint()
    model = train_ranking(documents, read_table(spark, folder, "labels").filter(~held_out))
    return (model.score(documents, "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))
