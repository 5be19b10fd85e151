"""Near-duplicate texts: fast similarity sketches, banding, and exact checks on full shingle sets.

A sketch holds ``BANDS * ROWS`` minima. In each round every shingle is thrown into one bin, and a
bin keeps the smallest hash of the first round that reached it; bins still empty after as many
rounds as there are bins take the minimum over all shingles, so every coordinate is filled. Two
texts agree in a coordinate with a chance equal to their similarity. Texts that agree on all rows
of a band meet in a bucket. At a similarity of 0.75 a pair meets in no bucket with a chance of
about 2 in 100,000.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.wordhash import mix, shingle_set
from tradewatch.operators.patterns import connected_components
from tradewatch.session import materialize

BANDS, ROWS = 40, 5
BLOCK = 256
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)
_SEEDS = np.random.default_rng(7).integers(0, 1 << 64, 2 * BANDS * ROWS, dtype=np.uint64)


def similarity_sketch(shingles: np.ndarray, size: int = BANDS * ROWS) -> np.ndarray:
    """The sketch of a non-empty set of 64-bit shingle hashes."""
    sketch, done = np.full(size, _EMPTY), 0
    while done < size and (sketch == _EMPTY).any():
        rounds = min(size - done, max(1, 2 * size // len(shingles)))
        hashes = mix(shingles ^ _SEEDS[done : done + rounds, None])
        bins = np.full((rounds, size), _EMPTY)
        np.minimum.at(bins.reshape(-1), (hashes % np.uint64(size)).astype(np.int64) + size * np.arange(rounds)[:, None], hashes)
        first = bins[(bins != _EMPTY).argmax(axis=0), np.arange(size)]
        sketch, done = np.where(sketch == _EMPTY, first, sketch), done + rounds
    for i in np.flatnonzero(sketch == _EMPTY):
        sketch[i] = mix(shingles ^ _SEEDS[size + i]).min()
    return sketch


def band_keys(sketch: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key for each band; different bands never share a bucket."""
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for row in sketch.reshape(BANDS, ROWS).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    """(doc, n_shingles, digest, bands) per row; digest names the shingle set, null if there is none."""

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc"], batch["text"]):
                found = shingle_set(text)
                linked = len(found) and doc is not None and doc == doc
                rows.append((doc, len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest() if linked else None,
                             band_keys(similarity_sketch(found)) if linked else None))
            yield pd.DataFrame(rows, columns=["doc", "n_shingles", "digest", "bands"]).astype({"doc": batch["doc"].dtype})

    return docs.mapInPandas(sketch, "doc long, n_shingles long, digest binary, bands array<long>")


def _shingles(docs: DataFrame) -> DataFrame:
    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc": batch["doc"], "shingles": [shingle_set(t).view(np.int64) for t in batch["text"]]})

    return docs.mapInPandas(collect, "doc long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (src, dst) whose full sets share at least ``percent`` % of their union."""
    size = F.size
    both = pairs.join(sets.select(F.col("doc").alias("src"), F.col("shingles").alias("a")), "src")
    both = both.join(sets.select(F.col("doc").alias("dst"), F.col("shingles").alias("b")), "dst")
    both = both.filter(100 * F.least(size("a"), size("b")) >= percent * F.greatest(size("a"), size("b")))
    shared = both.select("src", "dst", (size("a") + size("b")).alias("total"), size(F.array_intersect("a", "b")).alias("shared"))
    return shared.filter(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared"))).select("src", "dst")


def _links_between(left: pd.DataFrame, right: pd.DataFrame, percent: int) -> pd.DataFrame:
    """For each left text and each other group of right texts, one link if any pair reaches ``percent`` %."""
    lengths = right["shingles"].map(len).to_numpy()
    values, ids = np.unique(np.concatenate(right["shingles"].to_list()), return_inverse=True)
    offsets, found = np.concatenate(([0], np.cumsum(lengths)[:-1])), []
    docs, labels = right["doc"].to_numpy(), right["label"].to_numpy()
    for doc, label, own in zip(left["doc"], left["label"], left["shingles"]):
        marked = np.zeros(len(values), np.int64)
        at = np.minimum(np.searchsorted(values, own), len(values) - 1)
        marked[at[values[at] == own]] = 1
        shared = np.add.reduceat(marked[ids], offsets)
        linked = np.flatnonzero((100 * shared >= percent * (lengths + len(own) - shared)) & (labels != label))
        for i in linked[np.unique(labels[linked], return_index=True)[1]]:
            found.append((min(doc, docs[i]), max(doc, docs[i])))
    return pd.DataFrame(found, columns=["src", "dst"], dtype="int64")


def _links_across(met: DataFrame, labels: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between texts that share a bucket and are in different groups.

    Buckets with the same main group form a family. Its texts outside the main group are compared
    with the whole family, in blocks of about ``BLOCK`` by ``BLOCK`` texts.
    """
    grouped = materialize(
        met.join(labels, met["doc"] == labels["node"], "left").select("bucket", "doc", F.coalesce("label", "doc").alias("label"))
    )
    counted = grouped.groupBy("bucket", "label").agg(F.count("*").alias("n"))
    mains = counted.groupBy("bucket").agg(F.max(F.struct("n", "label"))["label"].alias("main"), F.count("*").alias("groups"))
    family = materialize(grouped.join(materialize(mains.filter("groups > 1").drop("groups")), "bucket").select("main", "doc", "label").distinct())
    sizes = family.groupBy("main").agg(
        F.ceil(F.count("*") / BLOCK).alias("columns"), F.ceil(F.count_if(F.col("label") != F.col("main")) / BLOCK).alias("rows")
    )
    placed = family.join(materialize(sizes), "main").join(sets, "doc")
    part = lambda n: F.pmod(F.xxhash64("doc"), F.col(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    outside = placed.filter("label != main").withColumn("i", part("rows")).withColumn("j", every("columns")).withColumn("outside", F.lit(True))
    everyone = placed.withColumn("j", part("columns")).withColumn("i", every("rows")).withColumn("outside", F.lit(False))

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        left, right = block[block["outside"]], block[~block["outside"]]
        return _links_between(left, right, percent) if len(left) and len(right) else pd.DataFrame({"src": [], "dst": []}, dtype="int64")

    return outside.unionByName(everyone).groupBy("main", "i", "j").applyInPandas(compare, "src long, dst long")


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) per row of ``docs``.

    Two texts are linked when their sets of 5-word shingles share at least ``percent`` % of their
    union (A-Z lower-cased; a text of fewer words is one shingle). A component's id is the smallest
    id in it, and that document alone is kept. Null, empty and wordless texts, and rows with a null
    id, link with nothing; a row with a null id is kept.

    Texts with equal sets are one candidate. Within a bucket all texts are first compared with the
    one of the smallest id, which joins a large group of near copies in linear time. Only texts that
    share a bucket and are still in different groups are then compared with each other.
    """
    source = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    sketches = materialize(_sketches(source))
    classes = materialize(sketches.filter("digest is not null").groupBy("digest").agg(F.min("doc").alias("rep")))
    members = (
        sketches.join(classes.select("digest", F.col("rep").alias("doc")), ["digest", "doc"], "left_semi")
        .dropDuplicates(["doc"])
        .select("doc", F.explode("bands").alias("bucket"))
    )
    members = materialize(members)
    hubs = materialize(members.groupBy("bucket").agg(F.min("doc").alias("hub"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    met = materialize(members.join(hubs, "bucket"))
    pairs = met.filter("doc != hub").select(F.col("hub").alias("src"), F.col("doc").alias("dst")).distinct()
    candidates = met.select("doc").distinct()
    sets = materialize(_shingles(source.join(candidates, "doc", "left_semi").dropDuplicates(["doc"])))
    links = materialize(_confirmed(pairs, sets, percent))
    labels = connected_components(links)

    more = materialize(_links_across(met, labels, sets, percent))
    if not more.isEmpty():
        labels = connected_components(links.unionByName(more))

    named = materialize(
        classes.join(labels, classes["rep"] == labels["node"], "left").select("digest", F.coalesce("label", "rep").alias("component"))
    )
    component = F.coalesce("component", "doc")
    return sketches.join(named, "digest", "left").select(
        F.col("doc").alias("doc_id"), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc") == component, F.lit(True)).alias("kept"),
    )
