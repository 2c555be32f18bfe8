"""Each step of the corpus pipeline on a small folder of tables. All texts are made up for the test."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline
from cadenza.llm import bpe

WORDS = [f"{a}{b}" for a in ("river", "stone", "café", "walk", "bright", "slow") for b in ("", "s", "ing", "ed", "ly", "er")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = random.Random(8)

    def text(words: int) -> str:
        return " ".join(rng.choice(WORDS) for _ in range(words))

    passage = text(60)
    rows = [(i, text(80) + (" you stupid ugly fool" * 6 if i % 5 == 0 else "")) for i in range(300)]
    rows += [(300 + i, rows[1][1]) for i in range(4)] + [(310 + i, f"{text(50)} {passage} {text(50)}") for i in range(3)]
    rows += [(320, None), (321, ""), (322, None), (None, text(30))]
    path = str(tmp_path_factory.mktemp("corpus"))
    documents = [(i, t, "en", f"s{(i or 0) % 2}", len(t or "")) for i, t in rows]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{path}/documents.parquet")
    labels = [(i, int(i % 5 == 0), 1) for i in range(0, 300, 2)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{path}/labels.parquet")
    return path


def test_every_stage_keeps_the_columns_and_does_its_work(spark, folder, scratch):
    docs = before = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{scratch}/{name}")
        docs = kept[name] = spark.read.parquet(f"{scratch}/{name}")
        if name != "tokens":
            assert docs.columns == before.columns
    ids = {name: [r.doc_id for r in rows.select("doc_id").collect()] for name, rows in kept.items()}
    assert not any(i is not None and i < 300 and i % 5 == 0 for i in ids["toxicity"])
    assert sum(i is None or i % 5 > 0 for i in ids["toxicity"]) >= 240
    assert [i for i in ids["near_duplicates"] if i in (1, *range(300, 304))] == [1]
    assert sorted(map(str, ids["repeats"])) == sorted(map(str, ids["near_duplicates"]))
    texts = {r.doc_id: r.text for r in kept["repeats"].collect()}
    assert all(len(texts[i]) < 1000 for i in (311, 312) if i in texts)
    assert set(ids["tokens"]) <= set(ids["repeats"]) and len(ids["tokens"]) == len(ids["mixing"])
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    for row in bpe.with_decoded(kept["tokens"], ranks).collect():
        assert row.decoded.decode() == (texts[row.doc_id] or "")


def test_a_corpus_without_documents_gives_none(spark, folder, scratch):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{scratch}/{name}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
