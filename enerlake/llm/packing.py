"""Pack token sequences so that documents about similar things stand together."""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from enerlake.llm.byte_grams import hashed_grams, sums
from enerlake.llm.corpus import documents, numbered

#: How the byte-level vocabulary cuts text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_DOCUMENT = 1
DIMENSIONS, BITS, BUCKETS = 3, 10, 1 << 16
#: Texts taken from a batch at a time.
DOCS_AT_ONCE = 256
_ID = np.dtype("<u4")


#: A name in the text that stands for a single id, and white space so long that the fast encoder gives up on it.
SPECIAL = "<|endoftext|>"
LONG_SPACE = 100_000


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Callable[[str], list[int]]:
    """The vocabulary's encoder, kept for a worker's later tasks.

    Texts are encoded from the rank file, which takes a sixth of the time of the whole tokenizer. That one (the JSON file
    of the same name) takes the few texts with a special token's name or very long white space, on which the two differ.
    """
    import tiktoken
    from tokenizers import Tokenizer

    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
    whole = lru_cache(maxsize=1)(lambda: Tokenizer.from_file(os.path.splitext(ranks_path)[0] + ".json"))

    def encode(text: str) -> list[int]:
        unusual = SPECIAL in text or len(text) >= LONG_SPACE and re.search(rf"\s{{{LONG_SPACE}}}", text)
        return whole().encode(text, add_special_tokens=False).ids if unusual else fast(text)

    return encode


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places along a Hilbert curve of whole points (n, dimensions), each below 2**bits.

    From the top bit down, each level says which half-cube holds the point; the
    lower bits are then flipped or swapped so that the next level's curve joins on.
    """
    axes = [a.astype(np.int64) for a in points.T]
    n = len(axes)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for k in range(n):
            high = (axes[k] >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axes[k]) & low)
            axes[0] ^= np.where(high, low, swap)
            if k:
                axes[k] ^= swap
    for k in range(1, n):
        axes[k] ^= axes[k - 1]
    turn = np.zeros_like(axes[0])
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros_like(axes[0])
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def curve_keys(texts: list[str | None]) -> np.ndarray:
    """Hilbert keys of texts: counts of hashed n-grams, projected at random to a few dimensions."""
    # The signs of the random directions are packed as 0 or 1 into one number, so one sum gives all dimensions.
    signs = np.random.default_rng(5).integers(0, 2, (BUCKETS, DIMENSIONS))
    packed = (signs << 21 * np.arange(DIMENSIONS)).sum(axis=1)
    ones, counts = np.zeros((len(texts), DIMENSIONS)), np.zeros(len(texts))
    for which, n, gram in hashed_grams(texts, BUCKETS):
        total = sums(packed[gram], n)  # a text has at most 2**20 n-grams in a chunk, so each sum fits into 21 bits
        np.add.at(ones, which, total[:, None] >> 21 * np.arange(DIMENSIONS) & (1 << 21) - 1)
        np.add.at(counts, which, n)
    mean = 2 * ones / np.maximum(counts, 1)[:, None] - 1
    points = (0.5 + 0.5 * np.tanh(6 * mean)) * (1 << BITS)
    return hilbert_keys(np.minimum(points.astype(np.int64), (1 << BITS) - 1), BITS)


@F.pandas_udf(LongType())
def curve_key(texts: pd.Series) -> pd.Series:
    return pd.Series(curve_keys(texts.tolist()))


class _Packer:
    """Fills sequences with the ids of documents in the order they come."""

    COLUMNS = {"row_no": pa.int64(), "doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
               "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64(), "ids": pa.list_(pa.int32())}

    def __init__(self, length: int, first_sequence: int, with_ids: bool):
        self.length, self.sequence, self.with_ids = length, first_sequence, with_ids
        self.open: list[tuple] = []  # pieces of the sequence being filled: row_no, doc_id, doc_tokens, start, ids
        self.filled = 0
        self.done: list[tuple] = []

    def add(self, row_no: int, doc_id: int | None, ids: bytes) -> None:
        total, at = len(ids) // 4, 0
        while at < total:
            n = min(total - at, self.length - self.filled)
            self.open.append((row_no, doc_id, total, at, ids[4 * at:4 * (at + n)]))
            at, self.filled = at + n, self.filled + n
            if self.filled == self.length:
                self._close()

    def _close(self) -> None:
        offset = 0
        for row_no, doc_id, total, start, ids in self.open:
            n = len(ids) // 4
            self.done.append((row_no, doc_id, start, n, zlib.crc32(ids), total, self.sequence, offset,
                              np.frombuffer(ids, _ID).astype(np.int32) if self.with_ids else None))
            offset += n
        self.open, self.filled, self.sequence = [], 0, self.sequence + 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, which need no padding."""
        rest, left, whole = self.open, self.filled, self.length
        self.open, self.filled = [], 0
        for row_no, doc_id, total, start, ids in rest:
            while ids:
                if not self.filled:
                    self.length = 1 << left.bit_length() - 1
                    left -= self.length
                n = min(len(ids) // 4, self.length - self.filled)
                self.open.append((row_no, doc_id, total, start, ids[:4 * n]))
                start, ids, self.filled = start + n, ids[4 * n:], self.filled + n
                if self.filled == self.length:
                    self._close()
        self.length = whole

    def taken(self) -> pa.RecordBatch:
        columns = list(zip(*self.done)) or [[]] * len(self.COLUMNS)
        self.done = []
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, self.COLUMNS.values())], names=list(self.COLUMNS))


def packed(docs: DataFrame, ranks_path: str, length: int = 2048, with_ids: bool = True) -> DataFrame:
    """Pack the tokens of all documents into sequences of ``length`` tokens, without padding.

    Each document is placed by a vector of its hashed n-grams, projected to three
    dimensions and put in order along a Hilbert curve; neighbours on the curve
    fill sequences one after another and are cut wherever a sequence is full.
    A document's tokens are those of its text and END_OF_DOCUMENT; a null text
    is empty. What is left at the end of a partition becomes sequences whose
    lengths are smaller powers of two.

    Returns one row per piece of a document: (row_no, doc_id, start, length,
    ids_crc32, doc_tokens, sequence_id, offset, ids). ``start`` counts the document's
    tokens before the piece, ``offset`` the sequence's; ``ids`` is null unless ``with_ids``.
    Rows that repeat a doc_id, or have none, are documents of their own.

    ``ranks_path`` names the vocabulary file, which every executor must be able to open.
    Texts are shuffled once, by ranges of the key and then of the row number, so copies
    that share one key are still spread over tasks. A task holds one Arrow batch of texts.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path)
        packer = _Packer(length, TaskContext.get().partitionId() << 40, with_ids)
        for batch in batches:
            for at in range(0, len(batch), DOCS_AT_ONCE):
                row_nos, doc_ids, texts = (batch.column(c).slice(at, DOCS_AT_ONCE).to_pylist() for c in ("row_no", "doc_id", "text"))
                for row_no, doc_id, text in zip(row_nos, doc_ids, texts):
                    packer.add(row_no, doc_id, np.array([*encode(text), END_OF_DOCUMENT], _ID).tobytes())
                yield packer.taken()
        packer.finish()
        yield packer.taken()

    rows = numbered(docs, F.coalesce("text", F.lit("")).alias("text"))
    along = rows.withColumn("curve_key", curve_key("text")).repartitionByRange("curve_key", "row_no").sortWithinPartitions("curve_key", "row_no")
    return along.select("row_no", "doc_id", "text").mapInArrow(pack, (
        "row_no long, doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, ids array<int>"))


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of every document with its place in the packed sequences."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return packed(documents(spark, data_dir), ranks, with_ids=False).drop("row_no", "ids")
