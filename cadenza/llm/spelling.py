"""Groups of spelling variants among the words of a corpus.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such an error lies in one half of a word, so the other half is the same in
both. Near words are found in an index of suffix ranks (an FM-index) that can be
read in both directions: one half of a word is matched exactly from the word's
end on, and the match is extended across the other half with one error allowed
at any place. Each direction needs only the ranks of its own, so words are
indexed once as they are and once reversed.

The vocabulary is cut into many indexes. A word goes to those of the halves that
it can share with a word one letter longer or shorter, and is looked up in the
two of its own halves. If very many words share a half, they are spread over
several indexes, and each word is looked up in all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root

#: For each Latin-1 character, its lower-case letter (A to Z only), or a space between words.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
_CELLS = 1 << 21


class SuffixRanks:
    """FM-index of distinct words, by which they are read from their first letter on.

    The words stand reversed and delimited in one text, whose suffixes are
    sorted. A range of suffix ranks stands for all words with a common beginning.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer("".join("\0" + word[::-1] for word in words).encode("utf-32-le"), "<u4")
        self.letters, codes = np.unique(text, return_inverse=True)
        size, bits = len(codes), max(1, int(len(self.letters)).bit_length())
        ranks, step = np.zeros(size, np.int64), 62 // bits
        for i in range(step):  # the first letters at once, then twice as many in each round
            ranks = ranks << bits | np.roll(codes, -i)
        while True:
            order = np.argsort(ranks, kind="stable")
            placed = np.cumsum(np.diff(ranks[order], prepend=ranks[order[0]]) != 0)
            if placed[-1] == size - 1:
                break
            ranks = np.empty(size, np.int64)
            ranks[order] = placed
            ranks, step = ranks * size + np.roll(ranks, -step), 2 * step
        self.count, self.size = len(words), size
        self.before = np.sort(codes[order - 1] * (size + 1) + np.arange(size))
        self.word = np.cumsum(codes == 0)[order[:self.count]] - 1

    def codes(self, words: list[str]) -> np.ndarray:
        """Letters of words of one length as a matrix; letters that are not in the index get a code of their own."""
        text = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").reshape(len(words), -1)
        found = np.searchsorted(self.letters, text)
        known = self.letters[np.minimum(found, len(self.letters) - 1)] == text
        return np.where(known, found, len(self.letters))

    def extend(self, code, low, high):
        """Ranks of the words in low .. high - 1 that go on with ``code``; 0 ends a word."""
        first = code * (self.size + 1)
        return np.searchsorted(self.before, first + low), np.searchsorted(self.before, first + high)

    def near(self, words: list[str], half: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``words``, word of the index) that share ``half`` letters and have one error after these.

        ``words`` have the same length. A pair is found more than once if its error can lie in several places.
        """
        letters = self.codes(words)
        length = letters.shape[1]
        at = np.arange(len(words))
        low, high = np.zeros_like(at), np.full_like(at, self.count)
        wrong = np.empty((3, 0), np.int64)  # position, low and high after the error
        for place in range(length + 1):
            if place >= half:
                added = self.extend(np.arange(1, len(self.letters))[:, None], low, high)
                code, match = np.nonzero(added[0] < added[1])
                follows = letters[at[match], place] if place < length else 0
                other = code + 1 != follows
                added = np.stack([at[match], added[0][code, match], added[1][code, match]])[:, other]
                wrong = np.hstack([wrong, added])
            next_ = letters[:, place] if place < length else np.zeros(len(words), np.int64)
            ends = self.extend(next_[wrong[0]], wrong[1], wrong[2])
            wrong = np.stack([wrong[0], *ends])
            if place < length:
                if place >= half:
                    wrong = np.hstack([wrong, added, np.stack([at, low, high])])  # replaced and left out
                low, high = self.extend(next_[at], low, high)
                at, low, high = (x[low < high] for x in (at, low, high))
            wrong = wrong[:, wrong[1] < wrong[2]]
        return wrong[0], self.word[wrong[1]]


def _near_in_index(table: pa.Table) -> pa.Table:
    """Near words (word, near, near_n) in one index; rows with a ``half`` are looked up, the others are indexed."""
    words = dict(zip(*(table.filter(pc.is_null(table["half"]))[c].to_pylist() for c in ("text", "n"))))
    asked = table.filter(pc.is_valid(table["half"])).group_by(["text", "half"]).aggregate([]).to_pydict()
    found: list[tuple[str, str, int]] = []
    if words:
        indexed = list(words)
        index = SuffixRanks(indexed)
        groups: dict[tuple[int, int], list[str]] = {}
        for text, half in zip(asked["text"], asked["half"]):
            groups.setdefault((len(text), half), []).append(text)
        most = max(1, _CELLS // len(index.letters))
        for (_, half), texts in groups.items():
            for start in range(0, len(texts), most):
                part = texts[start:start + most]
                pairs = np.unique(np.stack(index.near(part, half)), axis=1).tolist()
                found += [(part[a], indexed[b], words[indexed[b]]) for a, b in zip(*pairs)]
    columns = zip(*found) if found else [(), (), ()]
    side = table["side"][0].as_py()
    return pa.table([pa.array([side] * len(found), pa.int32()),
                     *(pa.array(x, kind) for x, kind in zip(columns, (pa.string(), pa.string(), pa.int64())))],
                    ["side", "text", "near", "near_n"])


def near_words(vocabulary: DataFrame, index_letters: int = 1_000_000, most_sharing: int = 50_000) -> DataFrame:
    """All pairs of near words of a ``vocabulary`` of distinct words (word, n), in both directions.

    Returns word, near and near_n, the n of the near word. An index holds about
    ``index_letters`` letters. If more than ``most_sharing`` words share a half, they are spread over several.
    """
    size = F.length("word")
    texts = vocabulary.select("n", F.inline(F.array(
        F.struct(F.lit(0).alias("side"), F.col("word").alias("text"), size.alias("size")),
        F.struct(F.lit(1).alias("side"), F.reverse("word").alias("text"), size.alias("size")))))
    halves = [F.floor((F.col("size") + F.col("side") + i) / 2).cast("int") for i in (-1, 0, 1)]
    indexed = texts.select("side", "text", "n", F.explode(F.array_distinct(F.array(*halves))).alias("shared")).select(
        "side", "text", "n", F.substring("text", F.lit(1), F.col("shared")).alias("key"))
    asked = texts.select("side", "text", halves[1].alias("half"), F.substring("text", F.lit(1), halves[1]).alias("key"))

    parts = F.ceil(F.count("*") / most_sharing).cast("int")
    large = indexed.groupBy("side", "key").agg(parts.alias("parts")).filter("parts > 1")
    part = F.pmod(F.xxhash64("text"), F.coalesce("parts", F.lit(1))).cast("int")
    all_parts = F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1))
    letters = vocabulary.select(F.sum(size)).first()[0] or 0
    shard = F.pmod(F.xxhash64("key", "part"), F.lit(1 + 2 * letters // index_letters)).cast("int").alias("shard")
    rows = (indexed.join(large, ["side", "key"], "left").withColumn("part", part)
            .select("side", shard, "text", "n", F.lit(None).cast("int").alias("half"))
            .unionByName(asked.join(large, ["side", "key"], "left").withColumn("part", all_parts)
                         .select("side", shard, "text", F.lit(0).cast("long").alias("n"), "half")))
    found = rows.groupBy("side", "shard").applyInArrow(
        _near_in_index, "side int, text string, near string, near_n long")
    original = [F.when(F.col("side") == 1, F.reverse(c)).otherwise(F.col(c)).alias(name)
                for c, name in (("text", "word"), ("near", "near"))]
    return found.select(*original, "near_n").distinct()


def word_counts(documents: DataFrame, shortest: int = 1, most_held: int = 100_000) -> DataFrame:
    """Occurrences (word, n) of all words of at least ``shortest`` letters in the ``text`` column.

    A word is a run of letters of the Latin-1 alphabet, A to Z lower-cased. A
    task passes its counts on when it holds ``most_held`` words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, int] = {}

        def counts() -> pa.RecordBatch:
            words = [word.decode("latin-1") for word in held]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(list(held.values()), pa.int64())],
                                              ["word", "n"])

        for batch in batches:
            for text in batch["text"]:  # one at a time, so that texts are not held twice
                for word in (text.as_py() or "").encode("latin-1", "replace").translate(_LETTERS).split():
                    if len(word) >= shortest:
                        held[word] = held.get(word, 0) + 1
                if len(held) > most_held:
                    yield counts()
                    held.clear()
        yield counts()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _roots(forms: DataFrame) -> DataFrame:
    """The last word (word, root) that each word reaches by its ``form``, the form of that, and so on."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:  # the way followed doubles each time, and n at least doubles with each form
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            return roots
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(documents: DataFrame, shortest: int = 5, fewest: int = 3, factor: int = 2) -> DataFrame:
    """Every word of the documents with the word that it seems to be a variant of.

    Words have at least ``shortest`` letters and ``fewest`` occurrences. Returns
    word; n, its occurrences; n_near, the number of near words; form, the near
    word with most occurrences (the first in code-point order among equals), if
    it has at least ``factor`` times as many as the word, else null; form_n; and
    root, the last word reached over forms. Null and empty texts have no words;
    repeated rows count each time; other columns are not read.
    """
    checkpoint_root(documents.sparkSession)
    vocabulary = word_counts(documents, shortest).filter(F.col("n") >= fewest).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= factor * F.col("n")
    words = vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.less")).alias("form_n")).checkpoint()
    roots = _roots(words.filter("form is not null"))
    return words.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
