"""Removal of every byte that lies in a passage of ``LENGTH`` bytes found twice or more in the corpus.

The suffixes that start at the places of a difference cover are sorted over the cluster, and each is compared with its
neighbours in that order. For any two places of two texts, some step of less than ``PERIOD`` bytes leads from both to places of the
cover. So two equal passages hold suffixes of the cover at the same step, and these agree in their first
``LENGTH - PERIOD + 1`` bytes, their prefix. Suffixes are sorted by names, hashes of their prefix and then of all text that
passages around them can cover. Where that whole text is found again, all its passages repeat. Where only the
prefix is, at the edges of repeated text, the passages are compared one by one.
"""

from __future__ import annotations

import hashlib
import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.wordhash import HashedText
from tradewatch.session import materialize

LENGTH = 400
#: Of the hash of the whole text around a suffix, the bits that are kept: it only tells apart texts that share a 64-bit prefix hash.
WHOLE_MASK = np.uint64((1 << 40) - 1)


def difference_cover(prime: int) -> tuple[int, np.ndarray]:
    """(period, residues): every difference modulo the period is one of two residues.

    The period is prime² + prime + 1, and there are prime + 1 residues, the fewest possible: where a recurrence of order 3
    modulo the prime is zero.
    """
    period = prime * prime + prime + 1
    for a, b, c in itertools.product(range(prime), range(prime), range(1, prime)):
        terms = [0, 0, 1]
        while len(terms) < period:
            terms.append((a * terms[-1] + b * terms[-2] + c * terms[-3]) % prime)
        zeros = np.flatnonzero(np.array(terms) == 0)
        if len(zeros) == prime + 1 and len(np.unique((zeros[:, None] - zeros) % period)) == period:
            return period, zeros
    raise ValueError(f"{prime} is not a prime")


PERIOD, RESIDUES = difference_cover(13)


def _passages_at(places: np.ndarray, n_bytes: int) -> tuple[np.ndarray, np.ndarray]:
    """First and last start of the passages that hold the prefix of the suffix at each place."""
    return np.maximum(places - PERIOD + 1, 0), np.minimum(places, n_bytes - LENGTH)


def _tag(data: bytes) -> int:
    """Tells texts of one id apart: 32 bits, the last two of them free."""
    return zlib.crc32(data) & ~3


def _suffixes(docs: DataFrame) -> DataFrame:
    """(doc, at, prefix, whole) for every suffix of the cover; ``at`` holds its place above the text's tag.

    These rows are most of what is moved. What suffixes of a text have in common stands together, so that it compresses.
    """

    def name(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 200):
                columns = []
                for doc, data in zip(batch["doc"][part : part + 200], batch["text"][part : part + 200]):
                    text, end = HashedText(data), len(data) - LENGTH + PERIOD
                    places = (np.arange(0, end, PERIOD)[:, None] + RESIDUES).ravel()
                    places = places[places < end]
                    first, last = _passages_at(places, len(data))
                    prefix = text.slices(places, places + LENGTH - PERIOD + 1)
                    whole = (text.slices(first, last + LENGTH) + (places - first).astype(np.uint64)) & WHOLE_MASK
                    columns.append((np.full(len(places), doc), (places << 32) | _tag(data), prefix.view(np.int64), whole.view(np.int64)))
                yield pd.DataFrame(dict(zip(["doc", "at", "prefix", "whole"], map(np.concatenate, zip(*columns)))))

    return docs.mapInPandas(name, "doc long, at long, prefix long, whole long")


def _compare_neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Of sorted suffixes, those like a neighbour: repeated if the whole text is, compared if only the prefix is.

    The neighbours beyond a task's first and last suffix are unknown, so the passages of these two are compared.
    """
    other, prefix_only, alike = 0, 1, 2
    held, before = None, prefix_only

    def found(rows: pd.DataFrame, likeness: np.ndarray) -> pd.DataFrame:
        left, right = likeness[:-1], likeness[1:]
        marked = rows.drop(columns=["prefix", "whole"]).assign(repeated=(left == alike) | (right == alike), compared=(left == prefix_only) | (right == prefix_only))
        return marked[(left != other) | (right != other)]

    for batch in batches:
        if len(batch):
            rows = pd.concat([held, batch], ignore_index=True)
            prefix, whole = rows["prefix"].to_numpy(), rows["whole"].to_numpy()
            same = prefix[1:] == prefix[:-1]
            likeness = np.concatenate(([before], np.where(same, np.where(whole[1:] == whole[:-1], alike, prefix_only), other)))
            yield found(rows[:-1], likeness)
            held, before = rows[-1:], likeness[-1]
    if held is not None:
        yield found(held, np.array([before, prefix_only]))


def _starts(places: np.ndarray, n_bytes: int) -> np.ndarray:
    """For each start of a passage in a text, whether the passage holds the prefix of a suffix at one of ``places``."""
    change = np.zeros(max(n_bytes - LENGTH + 1, 0) + 1, np.int64)
    if len(places):
        first, last = _passages_at(places, n_bytes)
        np.add.at(change, first, 1)
        np.add.at(change, last + 1, -1)
    return np.cumsum(change[:-1]) > 0


def _without(data: bytes, starts: np.ndarray) -> tuple[int, int, str, str]:
    """(bytes removed, removed runs, digest of the rest, where the runs lie) when the passages at ``starts`` go."""
    change = np.zeros(len(data) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
    edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=0, append=0))
    removed = ",".join(f"{start}:{end}" for start, end in edges.reshape(-1, 2))
    return int(gone.sum()), len(edges) // 2, hashlib.sha256(kept).hexdigest(), removed


def cut_out(text: Column, removed: Column) -> Column:
    """The UTF-8 bytes of ``text`` without the runs that ``removed`` lists as remove_repeated_passages does; null for a null text.

    A run can begin or end inside a character, so the rest need not be valid UTF-8.
    """

    @F.pandas_udf("binary")
    def cut(texts: pd.Series, runs: pd.Series) -> pd.Series:
        kept = []
        for data, spans in zip(texts, runs):
            edges = [0, *(int(n) for span in (spans or "").split(",") if span for n in span.split(":")), None]
            kept.append(None if data is None else b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
        return pd.Series(kept, dtype=object)

    return cut(text.cast("binary"), removed)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, removed) per row of ``docs``.

    A byte is removed if a ``LENGTH``-byte string that covers it also starts anywhere else, in any text or
    in the same one; strings may overlap and are judged on the input. n_spans counts the removed
    runs and kept_sha256 is the digest of the other bytes, joined. removed lists the runs as "start:end", joined by commas, in bytes
    with the end exclusive; ``cut_out`` applies it to the text. A null text counts as empty. Null and repeated ids stay, a row each.
    """
    missing = -(1 << 63)
    source = docs.select(
        F.coalesce(F.col(doc_id).cast("long"), F.lit(missing)).alias("doc"), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("text")
    )
    suffixes = _suffixes(source.filter(F.octet_length("text") >= LENGTH))
    ordered = suffixes.repartitionByRange("prefix", "whole", "doc", "at").sortWithinPartitions("prefix", "whole")
    marks = materialize(ordered.mapInPandas(_compare_neighbours, "doc long, at long, repeated boolean, compared boolean"))
    mark = F.col("at") + F.col("repeated").cast("long") + 2 * F.col("compared").cast("long")
    marks = marks.groupBy("doc").agg(F.collect_list(mark).alias("marks"))

    def settle(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, data, marks in zip(batch["doc"], batch["text"], batch["marks"]):
                tag, own = _tag(data), np.array([] if marks is None else marks, np.int64)
                own = own[(own & 0xFFFFFFFC) == tag]
                sure = _starts(own[own & 1 > 0] >> 32, len(data))
                compared = np.flatnonzero(_starts(own[own & 2 > 0] >> 32, len(data)))
                hashes = HashedText(data).slices(compared, compared + LENGTH).view(np.int64) if len(compared) else None
                asked = np.where(sure[compared], -1, compared).astype(np.int32)
                asks, sure = (asked >= 0).any(), np.flatnonzero(sure)
                done = (None,) * 4 if asks else _without(data, sure)
                rows.append((doc, tag, len(data), *done, data if asks else None, sure.astype(np.int32) if asks else None, asked, hashes))
            columns = ["doc", "tag", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed", "text", "sure", "places", "hashes"]
            yield pd.DataFrame(rows, columns=columns).astype({"n_removed": "Int64", "n_spans": "Int64"})

    result = "doc long, tag long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, removed string"
    settled = materialize(
        source.join(marks, "doc", "left").mapInPandas(settle, result + ", text binary, sure array<int>, places array<int>, hashes array<long>")
    )
    again = settled.select(F.explode("hashes").alias("hash")).groupBy("hash").agg(F.count("*").alias("n")).filter("n > 1").select("hash")
    asked = settled.filter("text is not null").select("doc", "tag", F.explode(F.arrays_zip("places", "hashes")).alias("p"))
    asked = asked.select("doc", "tag", F.col("p.places").alias("place"), F.col("p.hashes").alias("hash")).filter("place >= 0")
    found = materialize(asked.join(materialize(again), "hash", "left_semi").groupBy("doc", "tag").agg(F.collect_list("place").alias("more")))

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                more = np.array([] if row.more is None else row.more, int)
                rows.append((row.doc, row.tag, row.n_bytes, *_without(row.text, np.union1d(np.array(row.sure, int), more))))
            yield pd.DataFrame(rows, columns=["doc", "tag", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"])

    pending = settled.filter("text is not null").select("doc", "tag", "n_bytes", "text", "sure").join(found, ["doc", "tag"], "left")
    rest = settled.filter("text is null").select("doc", "tag", "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed")
    return rest.unionByName(pending.mapInPandas(finish, result)).select(
        F.when(F.col("doc") != missing, F.col("doc")).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept_sha256", "removed"
    )
