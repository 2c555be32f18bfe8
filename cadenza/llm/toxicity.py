"""Toxicity scores from gradient-boosted trees over a few dense features.

The features are densities of insults from two lexicons, insults close to an
address in the second person, capitals, exclamation marks, and spellings that
hide a word (digits or signs among letters). One lexicon is a plain list; the
other is learned and holds words and beginnings of words that labelled toxic
texts have and others lack, which covers languages and slang that the list
misses. Trees learn from further labelled documents, and an isotonic regression
on yet others turns their margin into a share of toxic texts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.tables import fold_of, labelled_sample, read_table

#: Common insults in English, German, French and Spanish.
INSULTS = """
    arsehole asshole bastard bitch brainless clown coward cretin creep degenerate dimwit disgusting dumb dumbass fool
    freak garbage idiot idiotic idiots imbecile jerk liar loser losers lowlife moron moronic morons parasite pathetic
    pig rat ridiculous scum scumbag shit slut stupid subhuman swine trash ugly vermin vile whore worthless
    abschaum arschloch bastard depp dreck dumm hurensohn idiotisch miststück schlampe trottel versager widerlich wertlos
    abruti connard connasse crétin débile idiote imbécile merde minable ordure pathétique salaud salope stupide
    basura cabrón cerdo escoria estúpido idiota imbécil inútil mierda patético pendejo perdedor puta tonto
""".split()
#: Words that address the reader.
ADDRESS = "you your yours yourself u ur du dich dir dein deine ihr euch tu toi te ton ta vous votre usted ti tus eres".split()
FEATURES = ["insults", "insult_share", "learned", "learned_share", "addressed", "hidden", "hidden_share", "capitals", "exclamations", "marks",
            "words"]

_INSULTS = frozenset(w.encode() for w in INSULTS)
_ADDRESS = frozenset(w.encode() for w in ADDRESS)
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")
_PLAIN = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).translate(_LOWER)
#: Signs that stand for letters: 0 o, 1 i, 3 e, 4 a, 5 s, 7 t, @ a, $ s. Other signs part words, save * - . _ within.
_SIGNS = bytes(dict(zip(b"013457@$", b"oieastas")).get(b, _PLAIN[b]) for b in range(256))
_FILLERS = b"*-._"


def _terms(word: bytes) -> tuple[bytes, ...]:
    """The word and its beginnings of four to six bytes."""
    return (word, word[:4], word[:5], word[:6]) if len(word) > 4 else (word,)


def features(text: str | None, lexicon: frozenset[bytes] = frozenset()) -> list[float]:
    """The values of ``FEATURES`` for one text; null counts as empty. ``lexicon`` is the learned one."""
    data = (text or "").encode("utf-8", "replace")
    words = data.translate(_PLAIN).split()
    n = max(len(words), 1)
    found = [i for i, w in enumerate(words) if w in _INSULTS]
    addressed = sum(1 for i in found if not _ADDRESS.isdisjoint(words[max(0, i - 4):i + 4]))
    written = data.translate(_SIGNS, _FILLERS).split()
    hidden = max(0, sum(map(_INSULTS.__contains__, written)) - len(found))
    learned = sum(1 for w in words if not lexicon.isdisjoint(_terms(w)))
    letters = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    upper, lower = letters[65:91].sum(), letters[97:123].sum()
    return [float(len(found)), 100.0 * len(found) / n, float(learned), 100.0 * learned / n, float(addressed), float(hidden), 100.0 * hidden / n,
            float(upper) / max(upper + lower, 1), 100.0 * letters[33] / n,
            100.0 * letters[[35, 36, 37, 38, 42, 63, 64]].sum() / n, float(np.log1p(len(words)))]


def _with_features(rows: DataFrame, lexicon: frozenset[bytes]) -> DataFrame:
    def values(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: features(text, lexicon))

    return rows.withColumn("features", array_to_vector(F.pandas_udf(values, "array<double>")(F.col("text"))))


def learn_lexicon(sample: DataFrame, most: int = 500, least_texts: int = 5, least_odds: float = 20.0) -> frozenset[bytes]:
    """Up to ``most`` words and beginnings of words that mark toxic texts in ``sample`` (text, label).

    Each is in ``least_texts`` toxic texts or more, and its share among toxic
    texts is at least ``least_odds`` times its share among others. Those in the
    most toxic texts are kept.
    """
    def terms(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: list({t for w in set((text or "").encode("utf-8", "replace").translate(_PLAIN)
                                                              .split()) for t in _terms(w)}))

    size = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = size.get(1.0, 0), size.get(0.0, 0)
    found = (sample.select("label", F.explode(F.pandas_udf(terms, "array<binary>")(F.col("text"))).alias("term"))
             .groupBy("term").agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
             .filter((F.col("toxic") >= least_texts)
                     & (F.col("toxic") * (clean + 1) >= least_odds * (toxic + 1) * (F.col("clean") + 0.5)))
             .orderBy(F.desc("toxic"), "clean", "term").limit(most).collect())
    return frozenset(bytes(r["term"]) for r in found)


@dataclass
class ToxicityModel:
    """Learned lexicon, trees and calibration; without trees every text gets ``share``."""

    lexicon: frozenset[bytes]
    trees: GBTClassificationModel | None
    calibration: IsotonicRegressionModel | None
    share: float

    def score(self, documents: DataFrame, into: str = "toxicity") -> DataFrame:
        """Add the calibrated score (0 to 1) of each whole text; an existing column ``into`` is replaced."""
        if self.trees is None:
            return documents.withColumn(into, F.lit(self.share))
        rows = _with_features(documents.select(F.struct("*").alias("_row"), "text"), self.lexicon)
        judged = self.trees.transform(rows).select("_row", vector_to_array("rawPrediction")[1].alias("margin"))
        return (self.calibration.setFeaturesCol("margin").setPredictionCol("_score").transform(judged)
                .select("_row.*", "_score").withColumn(into, F.col("_score")).drop("_score"))


def train_toxicity(documents: DataFrame, labels: DataFrame, rows: int = 20_000, seed: int = 7) -> ToxicityModel:
    """Learn from up to ``rows`` labelled documents (``labels``: doc_id, toxic).

    Half of them teach the lexicon, three tenths the trees and the rest the
    calibration; where such a part has only one kind of label, all rows are
    used for it. If the labels are all alike or missing there is nothing to
    learn, and the model gives their mean (0 without labels).
    """
    sample = (labelled_sample(documents, labels, "toxic", rows).withColumn("label", (F.col("label") > 0).cast("double"))
              .withColumn("part", F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(10))).persist())
    parts = {"lexicon": F.col("part") < 5, "trees": F.col("part").between(5, 7), "calibration": F.col("part") > 7}
    found = sample.agg(F.avg("label").alias("mean"), *[
        (F.min(F.when(part, F.col("label"))) < F.max(F.when(part, F.col("label")))).alias(name)
        for name, part in {**parts, "all": F.lit(True)}.items()]).first()
    if not found["all"]:
        sample.unpersist()
        return ToxicityModel(frozenset(), None, None, float(found["mean"] or 0.0))
    chosen = {name: sample.filter(part) if found[name] else sample for name, part in parts.items()}
    lexicon = learn_lexicon(chosen["lexicon"])
    trees = GBTClassifier(maxIter=15, maxDepth=3, stepSize=0.3, minInstancesPerNode=5, seed=seed).fit(
        _with_features(chosen["trees"], lexicon).select("features", "label").coalesce(4))
    margins = (trees.transform(_with_features(chosen["calibration"], lexicon))
               .select(vector_to_array("rawPrediction")[1].alias("margin"), "label"))
    calibration = IsotonicRegression(featuresCol="margin", labelCol="label").fit(margins.coalesce(1))
    sample.unpersist()
    return ToxicityModel(lexicon, trees, calibration, float(found["mean"]))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; labels of fold 2 of 4 are held out of training."""
    documents, held_out = read_table(spark, folder, "documents"), fold_of(F.col("doc_id"), 4) == 2
    model = train_toxicity(documents, read_table(spark, folder, "labels").filter(~held_out))
    return (model.score(documents.select("doc_id", "text"), "score")
            .select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))
