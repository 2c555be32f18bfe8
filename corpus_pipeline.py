"""Prepare a text corpus: drop toxic documents and copies, cut repeated passages, mix sources, encode to tokens.

``STAGES`` names the steps in order. Each takes the documents that the step
before has kept and the folder of tables, and returns the documents it keeps
with their columns; the last one adds token ids. ``run`` applies all of them to
the folder's ``documents``, writing each result to the session's shared folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.bpe import with_tokens
from cadenza.llm.mixing import mixed_documents
from cadenza.llm.near_duplicates import without_near_duplicates
from cadenza.llm.repeats import without_repeats
from cadenza.llm.tables import read_table
from cadenza.llm.toxicity import train_toxicity
from cadenza.session import work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.3. Null and empty texts have a score too; repeated rows stay."""
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return model.score(docs, "_toxicity").filter("_toxicity < 0.3").select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id. Null and empty texts are one group."""
    return without_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes that occur elsewhere; n_chars follows the text.

    All rows stay, also those left without text; null texts stay null."""
    return without_repeats(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for; null and empty texts are taken like others."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their token ids in place of the text; null and empty texts have none."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return with_tokens(docs, ranks).drop("text")


STAGES = [("toxicity", drop_toxic), ("near_duplicates", drop_near_duplicates), ("repeats", cut_repeats),
          ("mixing", mix), ("tokens", encode)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the last one's result."""
    docs, folder = read_table(spark, sf_dir, "documents"), work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
