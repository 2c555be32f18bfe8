"""Mix the documents of several sources in given proportions.

Every source gets a target number of words. Within a source each document is
expected ``target / source size`` times. Systematic sampling turns these
expectations into whole copies: along a fixed order of the source's documents
the expected copies are summed up, one random offset is added, and a document
is taken once for every whole number that the sum crosses at it. The order goes
by size, so that the copies taken are spread over short and long documents
alike and the words taken come close to the target.
"""

from __future__ import annotations

import random
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import read_table, word_count

_CELL = ["_named", "_source", "_class", "_slot"]


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Target size per source, as (_named, _source, source_size, target).

    ``sizes`` has one row per source with its ``source_size``. Sources in code
    point order, null last, get the weights in turn. Together they get
    ``share`` times the size of all; no source gets more than ``most`` times
    its own size, and what exceeds that is shared by weight among the rest.
    The level at which all weights are served is found by going through the
    sources from the one that reaches its limit first.
    """
    by_name = Window.orderBy(F.col("_named").desc(), "_source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit_first = Window.orderBy("_reach", F.col("_named").desc(), "_source")
    before = limit_first.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    return (sizes
            .withColumn("_weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn.cast("int") + 1))
            .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
            .withColumn("_reach", F.col("_limit") / F.col("_weight"))
            .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
            .withColumn("_full", F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
            .withColumn("_open", F.sum("_weight").over(everything)
                        - F.coalesce(F.sum("_weight").over(before), F.lit(0.0)))
            .withColumn("_capped", F.col("_full") + F.col("_reach") * F.col("_open") <= F.col("_budget"))
            .withColumn("_level", (F.col("_budget") - F.sum(F.when(F.col("_capped"), F.col("_limit")).otherwise(0.0))
                                   .over(everything))
                        / F.sum(F.when(~F.col("_capped"), F.col("_weight"))).over(everything))
            .select("_named", "_source", "source_size",
                    F.when(F.col("_capped"), F.col("_limit"))
                    .otherwise(F.least("_limit", F.col("_level") * F.col("_weight"))).alias("target")))


def mix_sources(documents: DataFrame, size: Column, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 17, key: str = "doc_id", source: str = "source") -> DataFrame:
    """Add to each document how often a mix of the sources takes it.

    Returns all columns of ``documents`` and size (``size``, a non-negative
    whole number; null counts as 0), source_size, target (see
    ``source_targets``) and copies, a long of at most ``most`` rounded up.
    Input columns with these names are replaced, and names that begin with an
    underscore are reserved. Rows with a null source form a source of their
    own. Repeated rows count as often as they occur. In a source without words
    nothing is taken. An empty table gives an empty result.

    A source may hold most of the rows: its documents are dealt into cells by
    size class and by a hash of the key. Each cell is ordered by itself, and
    the sums over whole cells connect them.
    """
    slots = max(1, int(documents.count() ** 0.5 / 8))
    placed = (documents.withColumn("size", F.coalesce(size, F.lit(0)).cast("long"))
              .withColumns({"_named": F.col(source).isNotNull(), "_source": F.coalesce(F.col(source), F.lit("")),
                            "_class": F.floor(F.log2(F.col("size") + 1) * 8).cast("int"),
                            "_slot": F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(slots)).cast("int")}))
    cells = placed.groupBy(*_CELL).agg(F.count("*").alias("_rows"), F.sum("size").alias("_words"))
    targets = source_targets(cells.groupBy("_named", "_source").agg(F.sum("_words").alias("source_size")),
                             weights, share, most)
    earlier = (Window.partitionBy("_named", "_source").orderBy("_class", "_slot")
               .rowsBetween(Window.unboundedPreceding, -1))
    starts = (cells.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
              .join(targets, ["_named", "_source"]).select(*_CELL, "_before", "source_size", "target"))
    within = Window.partitionBy(*_CELL).orderBy("size", F.xxhash64(F.col(key), F.lit(seed + 1)), key)
    expected = F.coalesce(F.col("target") / F.nullif(F.col("source_size"), F.lit(0)), F.lit(0.0))
    offset = F.lit(random.Random(seed).random())
    ranked = (placed.drop("source_size", "target", "copies").withColumn("_rank", F.row_number().over(within))
              .join(starts, _CELL).withColumn("_rank", F.col("_rank") + F.col("_before")))
    copies = (F.floor(F.col("_rank") * expected + offset) - F.floor((F.col("_rank") - 1) * expected + offset))
    return (ranked.withColumn("copies", F.least(copies, F.ceil(expected)).cast("long"))
            .drop(*_CELL, "_rank", "_before"))


def mixed_documents(documents: DataFrame, key: str = "doc_id", source: str = "source", **settings) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns and no others."""
    rows = documents.select(F.struct("*").alias("_row"), F.col(key).alias("_key"), F.col(source).alias("_from"),
                            word_count(F.col("text")).alias("_size"))
    taken = mix_sources(rows, F.col("_size"), key="_key", source="_from", **settings)
    return (taken.filter("copies > 0")
            .select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
            .select("_row.*"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all documents takes from each, with source weights 5, 2, 1 in turn."""
    documents = read_table(spark, folder, "documents")
    sized = documents.select("doc_id", "source", word_count(F.col("text")).alias("words"))
    return (mix_sources(sized, F.col("words"))
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))
