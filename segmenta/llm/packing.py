"""Pack documents into training sequences along a space-filling curve.

Each text becomes a hashed vector (counts of neighbouring byte pairs), projected to three
dimensions. Its place on a Hilbert curve through them is the sort key, so documents with similar
texts end up next to each other. Spark range-sorts by that key, and every task cuts its stretch of
the curve into full sequences.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmenta.llm.codes import texts
from segmenta.llm.scratch import frugal, small_batches

DIMENSIONS, BITS = 3, 16
#: A step of -1, 0, 1 or 2 in each dimension for every pair of bytes, 21 bits apart in one number.
STEPS = (np.random.default_rng(9).integers(0, 4, (65536, DIMENSIONS)) << (21 * np.arange(DIMENSIONS))).sum(1)
#: Pairs summed at once, so that a sum stays within its 21 bits.
STRIDE = 1 << 18
#: Words whose ids a worker remembers, about 60 MB.
REMEMBERED = 300_000
PIECES = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def hilbert_index(points: np.ndarray, bits: int) -> np.ndarray:
    """Place of each point (a row of coordinates below 2**bits) on the Hilbert curve."""
    x = points.astype(np.int64).copy()
    n = x.shape[1]
    q = 1 << (bits - 1)
    while q > 1:
        for i in range(n):
            high = (x[:, i] & q) > 0
            swap = np.where(high, 0, (x[:, 0] ^ x[:, i]) & (q - 1))
            x[:, 0] ^= np.where(high, q - 1, swap)
            x[:, i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[:, i] ^= x[:, i - 1]
    turn = np.zeros(len(x), np.int64)
    q = 1 << (bits - 1)
    while q > 1:
        turn ^= np.where((x[:, n - 1] & q) > 0, q - 1, 0)
        q >>= 1
    x ^= turn[:, None]
    key = np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << 1) | ((x[:, i] >> bit) & 1)
    return key


def curve_keys(column: pa.Array) -> np.ndarray:
    """The Hilbert key of every text."""
    keys = []
    for part in texts(column):
        pairs = np.maximum(np.diff(part.offsets) - 1, 0)
        totals = np.zeros((len(part), DIMENSIONS), np.int64)
        for at in range(0, len(part.data), STRIDE):
            own = part.data[at : at + STRIDE + 1].astype(np.int64)
            sums = np.concatenate([[0], np.cumsum(STEPS[own[:-1] << 8 | own[1:]])])
            first, last = (np.clip(x - at, 0, len(sums) - 1) for x in (part.offsets[:-1], part.offsets[:-1] + pairs))
            found = sums[last] - sums[first]
            totals += (found[:, None] >> (21 * np.arange(DIMENSIONS))) & (2**21 - 1)
        mean = totals / np.maximum(pairs, 1)[:, None] / 3
        keys.append(hilbert_index(np.minimum(mean * 2**BITS, 2**BITS - 1), BITS))
    return np.concatenate([*keys, np.zeros(0, np.int64)])


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["id"], batch["text"], pa.array(curve_keys(batch["text"]))], ["id", "text", "key"])


class WordIds(dict):
    """Token ids of words, as bytes. The tokenizer drops white space, so words are encoded on their own."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        if word[-1:] in (".", ",") and word[:-1].isalpha():
            ids = self[word[:-1]] + self._encode(word[-1])
        elif word.isascii() and word.isalpha() and not word.islower():
            ids = self[word.lower()]
        else:
            ids = self._encode(word)
        self[word] = ids
        return ids

    def _encode(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def of(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) if text else b""


_words: dict[str, WordIds] = {}


class Packer:
    """Fills sequences one after another; finished pieces come out of `pieces`."""

    def __init__(self, first: int, size: int):
        self.sequence, self.size, self.room = first, size, size
        self.open: list[tuple] = []
        self.pieces: list[tuple] = []

    def add(self, doc: int | None, ids: bytes) -> None:
        total, start = len(ids) // 4, 0
        while start < total:
            length = min(self.room, total - start)
            self.open.append((doc, start, ids[4 * start : 4 * (start + length)], total))
            self.room -= length
            start += length
            if not self.room:
                self._close()

    def _close(self) -> None:
        offset = 0
        for doc, start, ids, total in self.open:
            self.pieces.append((doc, start, len(ids) // 4, ids, total, self.sequence, offset))
            offset += len(ids) // 4
        self.open, self.room, self.sequence = [], self.size, self.sequence + 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        left = self.open
        count = sum(len(ids) // 4 for _, _, ids, _ in left)
        self.open = []
        while count:
            self.room = 1 << (count.bit_length() - 1)
            count -= self.room
            while self.room:
                doc, start, ids, total = left.pop(0)
                length = min(self.room, len(ids) // 4)
                self.open.append((doc, start, ids[: 4 * length], total))
                self.room -= length
                if 4 * length < len(ids):
                    left.insert(0, (doc, start + length, ids[4 * length :], total))
            self._close()


def _batch(pieces: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = ["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*pieces, strict=True), kinds, strict=True)], names)


def _pack(tokenizer: str, size: int, end: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if tokenizer not in _words:
            _words[tokenizer] = WordIds(tokenizer)
        cache = _words[tokenizer]
        packer = Packer(TaskContext.get().partitionId() << 33, size)
        last, closing = None, array("I", [end]).tobytes()
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                text = text.as_py() or ""
                if text != last:  # copies are neighbours on the curve
                    last, ids = text, cache.of(text) + closing
                packer.add(doc, ids)
                if len(packer.pieces) >= 2000:
                    yield _batch(packer.pieces)
                    packer.pieces = []
        packer.finish()
        if packer.pieces:
            yield _batch(packer.pieces)

    return pack


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 2048, end: int = 1, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Token sequences of at most `size` ids, neighbours on the curve packed together.

    tokenizer: a tokenizer file whose splits never cross white space
    end: id that closes every document

    Returns one row for each piece of a document: id, start (ids of the document before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens (with the closing id), sequence_id and offset in
    the sequence. Every id lies in one piece. Only the last sequences of a task are shorter than
    `size`; their lengths are powers of two. Null and empty texts are just the closing id.
    """
    small_batches(docs.sparkSession)
    keyed = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(frugal(_with_keys), "id long, text string, key long")
    order = ["key", F.xxhash64("text"), "id"]
    packed = keyed.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "text").mapInArrow(frugal(_pack(tokenizer, size, end)), PIECES)
    return packed.withColumnRenamed("id", id)


def packed_pieces(docs: DataFrame) -> DataFrame:
    """Pieces of 2048-id sequences under the tokenizer in TOKENIZER_DIR, with a checksum of their ids."""
    packed = pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents table, packed."""
    return packed_pieces(spark.read.parquet(f"{source_dir}/documents.parquet"))
