"""Byte-level BPE encoding and decoding of whole texts.

A text is split into words by the tokenizer's pattern. A word starts as an array
of its single bytes, and a fold merges, again and again, the neighbours that
make up the token of lowest rank. Most of a text consists of words seen before,
so each Python process encodes a distinct word once and looks it up from then on.
Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from cadenza.llm.tables import read_table
from cadenza.llm.words import KnownWords

_NONE = 1 << 62
#: Rows with their ids leave a task's Python process as soon as they hold this many.
IDS_AT_ONCE = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token and a rank in each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _merge_everywhere(pieces: list[bytes], ranks: Mapping[bytes, int]) -> list[bytes]:
    """Merge all places of the best pair at once, from left to right, until no pair is a token."""
    while True:
        found = [ranks.get(a + b, _NONE) for a, b in zip(pieces, pieces[1:])]
        best = min(found, default=_NONE)
        if best == _NONE:
            return pieces
        merged, i = [], 0
        while i < len(pieces):
            step = 2 if i < len(found) and found[i] == best else 1
            merged.append(b"".join(pieces[i:i + step]))
            i += step
        pieces = merged


def merge_word(word: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Ids of one word, by merging its bytes in the order of the ranks.

    One pair is merged at a time, and only the ranks beside it change. In a very
    long word many places hold the same pair, so there they are merged together;
    the ids are the same.
    """
    if word in ranks:
        return [ranks[word]]
    pieces = [word[i:i + 1] for i in range(len(word))]
    if len(pieces) > 500:
        return [ranks[piece] for piece in _merge_everywhere(pieces, ranks)]
    get = ranks.get
    found = [get(word[i:i + 2], _NONE) for i in range(len(word) - 1)]
    while found:
        best = min(found)
        if best == _NONE:
            break
        i = found.index(best)
        pieces[i] += pieces.pop(i + 1)
        del found[i]
        if i < len(found):
            found[i] = get(pieces[i] + pieces[i + 1], _NONE)
        if i:
            found[i - 1] = get(pieces[i - 1] + pieces[i], _NONE)
    return [ranks[piece] for piece in pieces]


@lru_cache(maxsize=2)
def _coder(path: str) -> tuple[KnownWords, list[bytes]]:
    """What encodes texts by the ranks in a file, and the tokens by id; once per Python process."""
    ranks = read_ranks(path)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return KnownWords(lambda word: merge_word(word.encode(), ranks)), tokens


def _decoded(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, ids.tolist()))


def token_batches(batch: pa.RecordBatch, encode: Callable[[str | None], np.ndarray], names: list[str],
                  into: str) -> Iterator[pa.RecordBatch]:
    """The rows of ``batch`` with the columns ``names``, where ``into`` holds the ids of the text.

    Rows leave as soon as they hold ``IDS_AT_ONCE`` ids, because the ids of a
    whole batch would take much memory, in Python and in the JVM.
    """
    start, ids, size = 0, [], 0
    for end, text in enumerate(batch["text"], 1):
        ids.append(encode(text.as_py()))
        size += len(ids[-1])
        if size >= IDS_AT_ONCE or end == batch.num_rows:
            rows, ends = batch.slice(start, end - start), np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids)))
            yield pa.RecordBatch.from_arrays([lists if name == into else rows[name] for name in names], names)
            start, ids, size = end, [], 0


def with_tokens(documents: DataFrame, ranks_file: str, into: str = "tokens") -> DataFrame:
    """Add the token ids of each whole text as an array of int; an existing column ``into`` is replaced.

    ``ranks_file`` must be readable on every executor.
    """
    fields = {field.name: field for field in documents.schema} | {into: StructField(into, ArrayType(IntegerType()))}
    names = [*fields]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, _ = _coder(ranks_file)
        for batch in batches:
            yield from token_batches(batch, encoder.encode, names, into)

    return documents.mapInArrow(encode, StructType([*fields.values()]))


def with_decoded(documents: DataFrame, ranks_file: str, column: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that the ids in ``column`` stand for (null: none); an existing column ``into`` is replaced."""
    def decode(rows: pd.Series) -> pd.Series:
        _, tokens = _coder(ranks_file)
        return pd.Series([b"" if ids is None else _decoded(ids, tokens) for ids in rows], dtype=object)

    return documents.withColumn(into, F.pandas_udf(decode, "binary")(F.col(column)))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode the ids again; digests of both.

    Ids and decoded bytes of a text never leave the task."""
    ranks_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = _coder(ranks_file)
        numbers = [str(i) for i in range(len(tokens))]
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text.as_py())
                listed = " ".join(map(numbers.__getitem__, ids.tolist()))
                rows.append((len(ids), sha256(listed.encode()).hexdigest(), sha256(_decoded(ids, tokens)).hexdigest()))
            columns = list(zip(*rows)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(columns[0], pa.int64()), *(pa.array(c, pa.string()) for c in columns[1:])],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return read_table(spark, folder, "documents").select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
