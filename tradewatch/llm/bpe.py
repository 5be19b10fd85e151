"""Byte-level BPE encoding and decoding with a given vocabulary file.

Each pre-token is merged on a contiguous array: the current parts and, beside them, the rank of
every adjacent pair. The smallest rank is found by scanning, its right part is deleted, and the
two neighbouring ranks are refreshed. Scanning is quadratic, so pre-tokens longer than
``SCAN_LIMIT`` bytes take the same merges from a heap instead.
"""

from __future__ import annotations

import heapq
import json
import sys
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SCAN_LIMIT = 200
#: Memory that the pre-tokens met so far, and their ids, may take in one Python worker.
CACHED_BYTES = 48 << 20
#: How the vocabulary's texts are split before merging.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
_NEVER = 1 << 60


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairCodec(dict):
    """Encoder and decoder; as a mapping it holds the packed ids of pre-tokens met so far."""

    def __init__(self, definition: dict):
        super().__init__()
        self._held = 0
        alphabet, vocab = _byte_alphabet(), definition["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in definition["model"]["merges"]]
        added = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self._width = max([*vocab.values(), *added.values()]) + 1
        self._ranks = {vocab[a] * self._width + vocab[b]: i for i, (a, b) in reversed(list(enumerate(merges)))}
        self._merged = [vocab[a + b] for a, b in merges]
        self._byte_ids = [0] * 256
        for char, byte in alphabet.items():
            self._byte_ids[byte] = vocab[char]
        self._bytes = [b""] * self._width
        for token, i in vocab.items():
            self._bytes[i] = bytes(alphabet[c] for c in token)
        for token, i in added.items():
            self._bytes[i] = token.encode()
        self._added = {t: np.array([i], "<u4").tobytes() for t, i in added.items()}
        self._split = regex.compile(SPLIT)
        self._specials = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None

    def __missing__(self, word: str) -> bytes:
        parts = [self._byte_ids[b] for b in word.encode()]
        packed = np.array(self._scan(parts) if len(parts) <= SCAN_LIMIT else self._heap(parts), "<u4").tobytes()
        if len(parts) <= SCAN_LIMIT:
            self._held += sys.getsizeof(word) + sys.getsizeof(packed) + 100
            if self._held > CACHED_BYTES:
                self.clear()
                self._held = 0
            self[word] = packed
        return packed

    def _scan(self, parts: list[int]) -> list[int]:
        rank_of, width = self._ranks.get, self._width
        ranks = [rank_of(a * width + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while ranks and (rank := min(ranks)) != _NEVER:
            i = ranks.index(rank)
            parts[i] = self._merged[rank]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = rank_of(parts[i] * width + parts[i + 1], _NEVER)
            if i:
                ranks[i - 1] = rank_of(parts[i - 1] * width + parts[i], _NEVER)
        return parts

    def _heap(self, parts: list[int]) -> list[int]:
        rank_of, width, n = self._ranks.get, self._width, len(parts)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        rank_at = lambda i: rank_of(parts[i] * width + parts[after[i]], _NEVER) if after[i] < n else _NEVER
        waiting = [(r, i) for i in range(n) if (r := rank_at(i)) != _NEVER]
        heapq.heapify(waiting)
        while waiting:
            rank, i = heapq.heappop(waiting)
            if parts[i] < 0 or rank_at(i) != rank:
                continue
            gone = after[i]
            parts[i], parts[gone], after[i] = self._merged[rank], -1, after[gone]
            if after[i] < n:
                before[after[i]] = i
            for j in (before[i], i):
                if j >= 0 and (r := rank_at(j)) != _NEVER:
                    heapq.heappush(waiting, (r, j))
        return [p for p in parts if p >= 0]

    def encode(self, text: str | None) -> bytes:
        """Token ids as packed little-endian unsigned 32-bit integers; empty for null.

        The vocabulary's added tokens are recognised in the text.
        """
        if not text:
            return b""
        if not self._specials or not self._specials.search(text):
            return b"".join(map(self.__getitem__, self._split.findall(text)))
        return b"".join(
            self._added[piece] if i % 2 else b"".join(map(self.__getitem__, self._split.findall(piece)))
            for i, piece in enumerate(self._specials.split(text))
        )

    def decode(self, packed: bytes | None) -> str:
        """The text of packed ids, special tokens included; bytes that are no UTF-8 become U+FFFD."""
        return b"".join(map(self._bytes.__getitem__, np.frombuffer(packed or b"", "<u4").tolist())).decode("utf-8", "replace")


@cache
def _codec(definition: str) -> BytePairCodec:
    with open(SparkFiles.get(definition), encoding="utf-8") as file:
        return BytePairCodec(json.load(file))


def codec_columns(spark: SparkSession, vocabulary: str):
    """Two column functions, (encode, decode), for the vocabulary file at this path.

    encode(text) gives the packed ids of ``BytePairCodec.encode`` and decode(ids) the text. Spark
    ships the file to every executor, and each Python worker loads it once. The path may name any
    store that Spark reads. Null texts encode to no ids.
    """
    spark.sparkContext.addFile(vocabulary)
    name = vocabulary.rstrip("/").rpartition("/")[2]

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(name)
        for batch in texts:
            yield pd.Series([codec.encode(t) for t in batch], dtype=object)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        codec = _codec(name)
        for batch in ids:
            yield pd.Series([codec.decode(i) for i in batch], dtype=object)

    return encode, decode


def token_array(packed: Column) -> Column:
    """Packed ids as array<int>, for readers that want no binary."""

    @F.pandas_udf("array<int>")
    def unpack(ids: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(i or b"", "<u4").astype(np.int32) for i in ids], dtype=object)

    return unpack(packed)
