"""The text operators against brute force, round trips and held-out labels.

All texts, pages and labels are made up for the tests. Each table has null,
empty, repeated and very long texts.
"""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm import (bpe, fingerprints, html, links, mixing, near_duplicates, ranking, repeats, rules, token_files,
                         toxicity, words)
from cadenza.session import work_dir

SCHEMA = "doc_id long, text string, lang string, source string, size string"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join(rng.choice("the of and river stone élan walks café bright 42 slowly over".split()) + str(
        rng.randrange(9)) * rng.randrange(2) for _ in range(words))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    rng = random.Random(3)
    shared = sentence(rng, 60)
    own = [sentence(rng, rng.randrange(1, 120)) for _ in range(40)]
    return [None, "", " \n\t ", "one", "a  b \n c", *own, own[7], own[7], own[8] + " end",
            *[f"{own[i][:90]}\n{shared}\n{own[i][90:]}" for i in range(6)], "ab" * 900, sentence(rng, 9000)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, "null id", None, None, None)], SCHEMA).repartition(5).persist()


def test_empty_tables_give_empty_results(spark, documents):
    none = documents.limit(0)
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    assert mixing.mixed_documents(none).count() == 0
    assert near_duplicates.without_near_duplicates(none).count() == 0
    assert repeats.without_repeats(none).count() == 0
    assert fingerprints.with_next_text(none).count() == 0
    assert rules.judge_documents(none, rules.language_references(none)).count() == 0
    assert toxicity.train_toxicity(none, labels).score(none).count() == 0
    assert ranking.train_ranking(none, labels).score(none).count() == 0


def test_targets_stop_at_the_limit_and_share_the_excess(spark):
    sizes = spark.createDataFrame([(True, "a", 100), (True, "b", 100), (False, "", 1000)],
                                  "_named boolean, _source string, source_size long")
    found = {r["_source"]: r["target"] for r in mixing.source_targets(sizes, (5, 2, 1), 1.5, 2.0).collect()}
    assert found == {"a": 200.0, "b": 200.0, "": 1400.0}


def test_mix_takes_whole_copies_near_the_target(documents):
    taken = mixing.mix_sources(documents, F.coalesce(F.length("text"), F.lit(0)))
    rows = taken.collect()
    assert len(rows) == documents.count() and all(0 <= r["copies"] <= 2 for r in rows)
    assert sorted(map(str, taken.collect())) == sorted(map(str, rows))
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        expected = own[0]["target"] / own[0]["source_size"] * len(own)
        assert abs(sum(r["copies"] for r in own) - expected) < 1
    mixed = mixing.mixed_documents(documents)
    assert mixed.columns == documents.columns


def test_repeated_passages_match_brute_force(documents, texts):
    found = {r["doc_id"]: r["repeats"] for r in repeats.with_repeats(documents, 50).collect()}
    data = {i: (t or "").encode() for i, t in enumerate(texts)}
    seen = Counter(d[a:a + 50] for d in data.values() for a in range(len(d) - 49))
    for i, d in data.items():
        covered = np.zeros(len(d), bool)
        for a in range(len(d) - 49):
            if seen[d[a:a + 50]] > 1:
                covered[a:a + 50] = True
        ours = np.zeros(len(d), bool)
        for a, b in zip(*(found[i]["starts"], found[i]["ends"])) if found[i] else ():
            ours[a:b] = True
        assert (ours == covered).all()


def test_near_duplicates_match_brute_force(documents, texts):
    prints = near_duplicates.with_simhash(documents).select("doc_id", "fingerprint").filter("doc_id is not null")
    groups = prints.join(near_duplicates.near_duplicate_groups(prints), "fingerprint").collect()
    values = np.array([near_duplicates.simhash(t) for t in texts]).view(np.uint64)
    near = np.bitwise_count(values[:, None] ^ values) <= 2
    lowest = np.arange(len(values))
    for _ in values:
        lowest = np.array([lowest[row].min() for row in near])
    assert {r["doc_id"]: r["component_id"] for r in groups} == dict(enumerate(lowest.tolist()))
    kept = near_duplicates.without_near_duplicates(documents.union(documents))
    assert kept.columns == documents.columns
    assert {r["doc_id"] for r in kept.collect()} - {None} == set(lowest.tolist())


@pytest.mark.parametrize("radius", [1, 2])
def test_large_sets_of_fingerprints_lose_no_link(spark, radius):
    values = [random.Random(radius).getrandbits(63) ^ (1 << i | 1 << i // 2) for i in range(40)]
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    roots = [sorted(map(tuple, links.linked_groups(near_duplicates.fingerprint_links(prints, radius, most)).collect()))
             for most in (2, 1000)]
    assert roots[0] == roots[1] and roots[0]


def test_block_tables_find_all_near_fingerprints(spark):
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(20)]
    values = base + [b ^ sum(1 << i for i in rng.sample(range(63), rng.randrange(1, 6))) for b in base]
    rows = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r["query"], r["fingerprint"]) for r in fingerprints.near_fingerprints(rows, rows, 3).collect()}
    assert found == {(a, b) for a in values for b in values if (a ^ b).bit_count() <= 3}


def test_fingerprints_of_a_table_count_their_near_ones(spark, data_dir):
    rows = fingerprints.document_fingerprints(spark, f"{data_dir}/sf0.001").collect()
    values = {int(r["fingerprint"], 16) for r in rows}
    for r in rows:
        near = sum((int(r["fingerprint"], 16) ^ v).bit_count() <= 3 for v in values) - 1
        assert r["n_near"] == (near if r["doc_id"] is not None and r["doc_id"] % 50 == 0 else None)
    assert any(r["n_near"] is not None for r in rows)


def test_next_texts_cross_ranges(spark):
    rows = spark.createDataFrame([(i * 3, str(i)) for i in range(50)], "doc_id long, text string")
    found = fingerprints.with_next_text(rows, rows_per_range=7).filter("not _visits").collect()
    assert {r["text"]: r["_next"] for r in found} == {str(i): str((i + 1) % 50) for i in range(50)}


def test_bpe_equals_the_library_and_decodes(documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("test", pat_str=words.PATTERN, mergeable_ranks=bpe.read_ranks(path), special_tokens={})
    rows = bpe.with_decoded(bpe.with_tokens(documents, path), path).filter("doc_id is not null").collect()
    for r in rows:
        assert r["tokens"] == library.encode_ordinary(texts[r["doc_id"]] or "")
        assert bytes(r["decoded"]) == (texts[r["doc_id"]] or "").encode()


def test_frequent_words_are_encoded_once_however_many_rare_ones_pass():
    encoded = []
    known = words.KnownWords(lambda word: encoded.append(word) or [len(word)], 10)
    for i in range(100):
        assert known.encode(f"The word{chr(0x4e00 + i)} of").tolist() == [3, 6, 3]
    assert encoded.count("The") == encoded.count(" of") == 1 and len(encoded) == 102


@pytest.mark.parametrize("text", ["".join(map(chr, range(128))), " a  b \x1c c\t d' 'll don't  ", "x_y 1a ~\x00 \x0b\n\x7f "])
def test_ascii_texts_split_like_all_others(text):
    assert words.split_words(text) == regex.findall(words.PATTERN, text)


def test_rows_with_many_tokens_leave_in_small_batches():
    texts = ["x" * 300_000, None, "", "y" * 400_000, "z" * 100_000, "w"]
    batch = pa.RecordBatch.from_pydict({"doc_id": [*range(6)], "text": texts})
    parts = [*bpe.token_batches(batch, lambda text: np.frombuffer((text or "").encode(), np.uint8).astype(np.int32),
                                ["doc_id", "tokens"], "tokens")]
    assert [part["doc_id"].to_pylist() for part in parts] == [[0, 1, 2, 3], [4, 5]]
    assert [bytes(ids).decode() for part in parts for ids in part["tokens"].to_pylist()] == [t or "" for t in texts]


def test_token_files_hold_what_the_library_encodes(spark, documents, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = token_files.write_token_files(documents, work_dir(spark, "test-tokens"), path)
    rows = sorted(token_files.read_token_files(spark, files).collect(), key=lambda r: r["start"])
    library, start = Tokenizer.from_file(path), 0
    for doc_id, text, row in zip([None, *range(len(texts))], ["null id", *texts], rows, strict=True):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@pytest.mark.parametrize("bits", [1, 7, 16, 17, 32])
def test_packed_ids_round_trip(bits):
    ids = np.random.default_rng(bits).integers(0, 2 ** bits, 1001).astype(np.uint32)
    data = token_files.pack(ids, bits)
    assert len(data) == -(-1001 * bits // 8) and (token_files.unpack(data, bits, 1001) == ids).all()


@pytest.mark.parametrize("page, text", [
    (None, ""), ("", ""), ("<p>short", "short"),
    ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two<br>three<p>End.</article><footer>x</footer>",
     "A & B\n\nOne two three\n\nEnd."),
    ("<script>'</p>' + 1 > 0</script><div class='ad'>Buy <div>now</div></div><div>" + "word " * 30 + "</div><p>Tail</p>",
     "word " * 29 + "word\n\nTail")])
def test_main_text(page, text):
    assert html.main_text(page) == text


STORY = [f"Paragraph {i} of the story. " + "It goes on. " * 12 for i in range(4)]
TEASERS = "".join(f"<article><h3><a href='/{i}'>Another story, number {i}</a></h3><p>{'What it is about. ' * 9}</p></article>"
                  for i in range(12))


@pytest.mark.parametrize("page", ["{0}<section>{1}</section>", "<main>{1}{0}</main>", "<article>{0}</article>{1}"])
def test_main_text_is_the_story_and_not_its_teasers(page):
    story = "<div><h1>Headline</h1>" + "".join(f"<div>{p}</div>" for p in STORY) + "</div>"
    found = html.main_text(f"<body><nav>Home</nav>{page.format(story, TEASERS)}<footer>End</footer></body>")
    assert found.split("\n\n") == ["Headline", *map(str.strip, STORY)]


def test_main_text_keeps_a_page_of_teasers_and_a_marked_short_story():
    assert html.main_text(TEASERS).count("Another story") == 12
    links = "".join(f"<li>Topic {i}</li>" for i in range(200))
    assert html.main_text(f"<ul>{links}</ul><article><h2>News</h2><p>{STORY[0]}</p></article>") == f"News\n\n{STORY[0].strip()}"


def test_main_text_keeps_short_lines_beside_what_is_left_out():
    page = ("<div>Site</div><nav>Home</nav><h1>Headline</h1><nav>Top / News</nav><div>By Ann</div><div class='share'>Share</div>"
            f"<p>{STORY[0]}</p><div class='ad'>Buy</div><p>It ended well.</p><footer>x</footer><p>Made by us</p>")
    assert html.main_text(page).split("\n\n") == ["Headline", "By Ann", STORY[0].strip(), "It ended well."]


@pytest.mark.parametrize("page", ["<article>{}</article>", "<main>{}</main>", "<div id='page'>{}</div>"])
def test_main_text_keeps_all_sections_whatever_they_are_called(page):
    names = ["related-work", "share-prices", "social-history", "comments-on-the-law", "banner-years"]
    story = "".join(f"<section class='{n}'><h2 id='{n}'>About {n}</h2><p class='notice'>{STORY[0]}</p></section>" for n in names)
    between = "<div class='share-bar'>Share</div><div class='adSlot ad-300x250'>Buy</div><ul id='comments'><li>First!</ul>"
    found = html.main_text(f"<body>{page.format(story + '<p>So <math><mi>x</mi><mo>=</mo><mn>2</mn></math>.</p>' + between)}</body>")
    assert found.split("\n\n") == [line for n in names for line in (f"About {n}", STORY[0].strip())] + ["So x=2."]


def test_repeat_figures_match_brute_force():
    rng = random.Random(2)
    for _ in range(50):
        words = [rng.choice([b"a", b"b", b"c"]) for _ in range(rng.randrange(60))]
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        covered = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
        assert rules.repeated_words(words) == len(covered)
    assert rules.repeated_lines(b"a\n\na\n \n\nb\na") == 2


def test_classifiers_on_held_out_labels(spark):
    rng = random.Random(4)
    rows = [(i, sentence(rng, 60) + (" you stupid fool" * 3 if i % 4 == 0 else ""), i % 4 == 0) for i in range(400)]
    rows += [(i, " ".join(w + "###" for w in sentence(rng, 60).split()), False) for i in range(400, 600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, marked boolean").repartition(4).persist()
    labels = table.filter("doc_id % 3 > 0").selectExpr("doc_id", "int(marked) as toxic", "int(doc_id < 400) as quality")
    toxic = toxicity.train_toxicity(table, labels).score(table).filter("doc_id % 3 = 0").collect()
    assert np.mean([(r["toxicity"] >= 0.3) == r["marked"] for r in toxic]) > 0.95
    good = ranking.train_ranking(table, labels).score(table).filter("doc_id % 3 = 0").collect()
    assert np.mean([(r["quality"] >= 0.5) == (r["doc_id"] < 400) for r in good]) > 0.95


def test_ranking_compares_every_labelled_document(spark):
    rows = spark.range(300).select(F.col("id").alias("doc_id"), (F.col("id") < 40).alias("good"),
                                   F.array(F.col("id").cast("double")).alias("figures"))
    pairs = ranking._paired(rows, 40, 260, 500).select(F.col("better")[0], F.col("worse")[0]).collect()
    assert {p[0] for p in pairs} == set(range(40)) and {p[1] for p in pairs} == set(range(40, 300))
    assert len(pairs) == 520 == len(set(pairs))
