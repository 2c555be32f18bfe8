"""Spelling variants against a comparison of all pairs of words. The words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from cadenza.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[i + (len(a) == len(b)):] == b[i + 1:]


@pytest.fixture(scope="module")
def words() -> dict[str, int]:
    rng = random.Random(11)
    found = {"".join(rng.choices("aabnoéÿ", k=rng.randrange(5, 9))) for _ in range(500)}
    found |= {"a" * n for n in (5, 6, 7, 9, 300, 301)} | {"b" + "a" * 300}
    return {word: rng.choice([1, 2, 3, 4, 4, 8, 9, 20, 40]) for word in sorted(found)}


@pytest.mark.parametrize("sizes", [{}, {"index_letters": 900, "most_sharing": 5}])
def test_near_words_are_all_pairs_with_one_error(spark, words, sizes):
    vocabulary = spark.createDataFrame(list(words.items()), "word string, n long").repartition(3)
    got = Counter(tuple(r) for r in spelling.near_words(vocabulary, **sizes).collect())
    assert got == Counter((a, b, words[b]) for a in words for b in words if is_near(a, b))


def test_variants_follow_the_most_frequent_near_word(spark, words):
    rng = random.Random(2)
    runs = [w.upper() if w.isascii() and rng.random() < .5 else w for w, n in words.items() for _ in range(n)]
    rng.shuffle(runs)
    texts = [rng.choice([" ", "1", "Ā", "_"]).join(runs[i:i + 50]) for i in range(0, len(runs), 50)]
    documents = spark.createDataFrame([*[(t, 1) for t in texts], (None, 1), ("", 1), ("ab 12", None)], "text string, n int")
    got = {r.word: tuple(r)[1:] for r in spelling.spelling_variants(documents).collect()}

    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    forms = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best and counts[best] >= 2 * counts[w] else None

    def root(w):
        return w if forms[w] is None else root(forms[w])

    assert got == {w: (forms[w], root(w), n, len(near[w]), counts.get(forms[w])) for w, n in counts.items()}
    assert any(root(w) not in (w, forms[w]) for w in counts)


def test_no_words_give_no_variants(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("a b",)], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
