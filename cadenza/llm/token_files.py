"""Token ids of a corpus in binary files of fixed-width bit fields.

Every id takes the fewest bits that hold the vocabulary. A file holds blocks of
``BLOCK`` ids, each packed by itself from a whole byte on, so that any range of
ids is found by arithmetic and unpacked with numpy. Layout, little-endian:

    blocks      of BLOCK ids each, the last one shorter
    doc_ids     int64 per document; the smallest int64 stands for null
    starts      uint64 per document and one more: first id of each, and the end
    offsets     uint64 per block: its first byte
    footer      uint32 bits per id, uint32 BLOCK, uint64 documents, uint64 ids, 8 bytes magic
"""

from __future__ import annotations

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from cadenza.llm.tables import read_table
from cadenza.llm.words import KnownWords
from cadenza.session import work_dir

BLOCK = 8192
_FOOTER = struct.Struct("<IIQQ8s")
_MAGIC = b"TOKENS01"
_NO_ID = np.iinfo(np.int64).min


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids below 2 ** bits as consecutive fields of ``bits`` bits, lowest bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(fields, bitorder="little").tobytes()


def unpack(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of packed ``data`` as uint32."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, f"<u{bits // 8}", count).astype("<u4")
    fields = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    whole = np.packbits(fields, axis=1, bitorder="little")
    return np.pad(whole, ((0, 0), (0, 4 - whole.shape[1]))).view("<u4").ravel()


class TokenWriter:
    """Writes one file; holds no more than one document and one block of ids."""

    def __init__(self, sink, bits: int):
        self.sink, self.bits = sink, bits
        self.doc_ids, self.starts, self.offsets = [], [0], []
        self.rest, self.written = np.empty(0, np.uint32), 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.doc_ids.append(_NO_ID if doc_id is None else doc_id)
        self.starts.append(self.starts[-1] + len(ids))
        self.rest = np.concatenate([self.rest, ids])
        while len(self.rest) >= BLOCK:
            self._block(self.rest[:BLOCK])
            self.rest = self.rest[BLOCK:]

    def _block(self, ids: np.ndarray) -> None:
        self.offsets.append(self.written)
        self.written += self.sink.write(pack(ids, self.bits))

    def close(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        for values, kind in ((self.doc_ids, "<i8"), (self.starts, "<u8"), (self.offsets, "<u8")):
            self.sink.write(np.array(values, kind).tobytes())
        self.sink.write(_FOOTER.pack(self.bits, BLOCK, len(self.doc_ids), self.starts[-1], _MAGIC))
        self.sink.close()


class TokenReader:
    """Random access to one file: its documents by position, and any range of ids."""

    def __init__(self, source):
        self.source = source
        size = source.size()
        source.seek(size - _FOOTER.size)
        self.bits, self.block, self.documents, self.ids, magic = _FOOTER.unpack(source.read(_FOOTER.size))
        if magic != _MAGIC:
            raise ValueError("not a file of token ids")
        blocks = -(-self.ids // self.block)
        source.seek(size - _FOOTER.size - 8 * (2 * self.documents + 1 + blocks))
        self.doc_ids = np.frombuffer(source.read(8 * self.documents), "<i8")
        self.starts = np.frombuffer(source.read(8 * (self.documents + 1)), "<u8").astype(np.int64)
        self.offsets = np.frombuffer(source.read(8 * blocks), "<u8").astype(np.int64)
        self._held = (-1, np.empty(0, np.uint32))

    def _ids_of(self, block: int) -> np.ndarray:
        if self._held[0] != block:
            count = min(self.block, self.ids - block * self.block)
            self.source.seek(int(self.offsets[block]))
            self._held = block, unpack(self.source.read(-(-count * self.bits // 8)), self.bits, count)
        return self._held[1]

    def range(self, start: int, end: int) -> np.ndarray:
        """Ids from position ``start`` up to ``end``."""
        parts = [self._ids_of(b)[max(0, start - b * self.block):end - b * self.block]
                 for b in range(start // self.block, -(-end // self.block))] if end > start else []
        return np.concatenate(parts) if parts else np.empty(0, np.uint32)

    def document(self, position: int) -> np.ndarray:
        return self.range(int(self.starts[position]), int(self.starts[position + 1]))


@lru_cache(maxsize=1)
def _encoder(path: str) -> tuple[KnownWords, int]:
    """What encodes words as the tokenizers library does, and the size of the vocabulary; once per Python process.

    The library's model takes one word at a time, with a character for each
    byte: printable ones stand for themselves, the others for those after U+00FF.
    """
    tokenizer = Tokenizer.from_file(path)
    alphabet = {*ByteLevel.alphabet()}
    others = iter(sorted(c for c in alphabet if ord(c) > 255))
    characters = {byte: chr(byte) if chr(byte) in alphabet else next(others) for byte in range(256)}
    tokenize = tokenizer.model.tokenize

    def encode(word: str) -> list[int]:
        return [token.id for token in tokenize(word.encode().decode("latin-1").translate(characters))]

    return KnownWords(encode), tokenizer.get_vocab_size()


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri if ":" in uri else f"file://{uri}"))


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end: int = 0) -> list[tuple[str, int]]:
    """Encode ``documents`` (doc_id, text) into files in ``folder``, in ascending order of doc_id.

    Every document is followed by the id ``end``; a null text is empty, and null
    ids come first. ``folder`` must be new and reachable from all executors.
    Each task writes one file under a name of its own, so that a repeated task
    does no harm. Returns (path, number of ids) in order: one entry per file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        encoder = writer = None
        path, first = f"{folder}/{uuid.uuid4().hex}.tokens", None
        for batch in batches:
            if writer is None and batch.num_rows:
                encoder, vocabulary = _encoder(tokenizer)
                system.create_dir(root, recursive=True)
                sink = system.open_output_stream(f"{root}/{path.rpartition('/')[2]}")
                writer = TokenWriter(sink, max(1, (vocabulary - 1).bit_length()))
                first = batch["part"][0].as_py()
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                writer.add(doc_id, np.append(encoder.encode(text.as_py()).view(np.uint32), np.uint32(end)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([first], pa.int32()), "path": [path],
                                              "ids": pa.array([writer.starts[-1]], pa.int64())})

    written = (documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
               .selectExpr("doc_id", "text", "spark_partition_id() as part")
               .mapInArrow(write, "part int, path string, ids long").collect())
    return [(r["path"], r["ids"]) for r in sorted(written, key=lambda r: r["part"])]


def read_token_files(spark: SparkSession, files: list[tuple[str, int]]) -> DataFrame:
    """The documents in the files of ``write_token_files``, a file per task.

    Returns doc_id, start (number of ids in all documents before), n_tokens and
    ids_crc32, the checksum of the ids as little-endian 32-bit numbers.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                system, name = _open(path)
                with system.open_input_file(name) as source:
                    tokens = TokenReader(source)
                    sums = [zlib.crc32(tokens.document(i).tobytes()) for i in range(tokens.documents)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tokens.doc_ids, pa.int64(), mask=tokens.doc_ids == _NO_ID),
                     pa.array(tokens.starts[:-1] + before, pa.int64()),
                     pa.array(np.diff(tokens.starts), pa.int64()), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    befores = np.cumsum([0, *[n for _, n in files]])
    rows = [(path, int(before)) for (path, _), before in zip(files, befores)]
    return (spark.createDataFrame(rows, "path string, before long").repartition(max(1, len(rows)))
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def tokenized_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents to new files in the session's shared folder, and read them back."""
    files = write_token_files(read_table(spark, folder, "documents"), work_dir(spark, "tokens"),
                              os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_token_files(spark, files)
