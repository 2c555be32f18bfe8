"""Benchmark passages in documents and ranked search, against brute force. All texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cadenza.llm import contamination, search
from cadenza.llm.terms import terms

WORDS = "The of river STONE élan walks café Bright 42 slowly over q".split()


def words_of(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)

    def text(n: int) -> str:
        return "".join(rng.choice(WORDS) + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))

    items = [(i, text(rng.choice([1, 3, 6, 10, 14, 30]))) for i in range(12)]
    items += [(12, items[5][1]), (12, items[6][1]), (None, text(15)), (13, None), (14, "?!"), (15, "absent words"),
              (16, "Élan ÉLAN—élan")]
    long_items = [t for _, t in items if len(words_of(t)) > 12]
    docs = [None, "", "...", "q", *[text(rng.randrange(1, 60)) for _ in range(40)], text(8000)]
    docs += [f"{text(9)} {rng.choice(long_items)} {text(9)}" for _ in range(30)]
    docs += [" ".join(words_of(long_items[0])[2:14]).upper()] * 40
    rows = [(i, t, "clash", [1], 0, "k") for i, t in enumerate(docs)]
    rows += [rows[-1], (None, docs[-1], None, None, None, None), (None, None, None, None, None, None)]
    return (spark.createDataFrame(rows, "doc_id long, text string, items string, hits array<int>, n_words int, key string")
            .repartition(6), spark.createDataFrame(items, "item_id long, text string"), rows, items)


def test_terms_split_as_the_pattern_does():
    text = "".join(map(chr, range(1, 0x250))) + "x y—z 🎵"
    assert [t.decode() for t in terms(text.encode())] == words_of(text)
    assert terms(None) == []


@pytest.mark.parametrize("size", [4, 10])
def test_benchmark_hits_equal_a_search_for_every_window(tables, size):
    documents, benchmark, rows, items = tables
    found = contamination.with_benchmark_hits(documents, benchmark, size)
    assert set(found.columns) == set(documents.columns)
    got = Counter((r.doc_id, r.text, r.n_words, r.n_hit, tuple(r["items"])) for r in found.withColumn(
        "n_hit", contamination.covered(F.col("hits"))).collect())

    def expected(text):
        words, hit, ids = words_of(text), set(), set()
        for item, item_text in items:
            wanted = words_of(item_text)
            width = min(size, len(wanted))
            windows = {tuple(wanted[i:i + width]) for i in range(len(wanted) - width + 1)} if wanted else set()
            for i in range(len(words) - width + 1):
                if tuple(words[i:i + width]) in windows:
                    hit.update(range(i, i + width))
                    ids.add(str(item))
        return len(words), len(hit), tuple(sorted(ids - {"None"}))

    assert got == Counter((doc_id, text, *expected(text)) for doc_id, text, *_ in rows)


def test_clean_documents_keep_their_rows_and_columns(tables):
    documents, benchmark, *_ = tables
    kept = contamination.without_benchmark_passages(documents, benchmark)
    hit = contamination.with_benchmark_hits(documents, benchmark).filter("size(hits) > 0").count()
    assert kept.schema == documents.schema and kept.count() == documents.count() - hit > 0 and hit > 0


def test_empty_tables(tables):
    documents, benchmark, *_ = tables
    assert contamination.with_benchmark_hits(documents.limit(0), benchmark).count() == 0
    clean = contamination.with_benchmark_hits(documents, benchmark.limit(0))
    assert clean.filter("size(hits) = 0 and size(items) = 0").count() == documents.count()
    assert search.search(documents, benchmark.limit(0)).count() == 0
    assert search.search(documents.limit(0), benchmark).count() == 0


@pytest.mark.parametrize("block_bytes", [1 << 20, 500])
def test_search_equals_scoring_every_document(tables, monkeypatch, block_bytes):
    documents, benchmark, rows, items = tables
    monkeypatch.setattr(search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(search, "_CELLS", 300)
    got = Counter(tuple(r) for r in search.search(documents, benchmark, 7).collect())
    texts = [(doc_id, Counter(words_of(text))) for doc_id, text, *_ in rows]
    n_docs, length = sum(bool(t) for _, t in texts), sum(t.total() for _, t in texts)
    holding = Counter(word for _, t in texts for word in t)
    expected = Counter()
    for item, text in items:
        scored = []
        for doc_id, found in texts:
            norm = 75 + 25 * found.total() * n_docs // length
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1)))
                        * (10 ** 9 * found[w] // (1000 * found[w] + 12 * norm)) for w in words_of(text))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        best = sorted(scored)[:7]
        expected.update((item, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(best, 1))
    assert got == expected


def test_shared_sums_are_found_and_add_up():
    items = [[0, 1, 2, 3], [0, 1, 2, 3, 4], [0, 1, 2, 2], [5], []]
    sums = search.SharedSums.of(items, 6)
    assert sums.levels and sum(map(len, sums.items)) < sum(map(len, items))
    table = search.np.zeros((sums.values, 2), "int64")
    table[:6] = [[10 ** i, i] for i in range(6)]
    assert sums.scores(table, 6).tolist() == [[sum(10 ** t for t in item), sum(item)] for item in items]
