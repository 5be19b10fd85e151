"""Near-duplicate embeddings: one small-world graph per shard, every shard searched, exact cosines."""

from __future__ import annotations

import hashlib
import pickle
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.vector_graph import SmallWorldGraph
from tradewatch.operators.patterns import connected_components
from tradewatch.session import materialize, scratch_root

MIN_SHARDS, SHARD_VECTORS = 6, 20_000
AUDITED, NEEDED_RECALL = 128, 0.99


def cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Cosine of each row of ``a`` with the same row of ``b``, in double precision."""
    product = lambda x, y: np.einsum("nd,nd->n", x, y)
    return product(a, b) / np.sqrt(product(a, a) * product(b, b))


def audited_pairs(graph: SmallWorldGraph, queries: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places of close pairs; beams widen until recall suffices.

    Recall is measured on made queries, each just close enough to one vector of the graph, so that every audit has links to
    find, and those at the limit, which are the hardest. They are also answered by brute force.
    """
    near, beam = graph.vectors[np.linspace(0, len(graph.vectors) - 1, min(AUDITED, len(graph.vectors))).astype(int)], 16
    aside = np.random.default_rng(5).standard_normal(near.shape)
    aside -= (aside * near).sum(axis=1, keepdims=True) * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    probes = ((least + 1e-4) * near + np.sqrt(1 - (least + 1e-4) ** 2) * aside).astype(np.float32)
    true = (probes @ graph.vectors.T >= least).sum()
    while True:
        found = len(graph.within(probes, least, beam)[0])
        if found >= NEEDED_RECALL * true or beam >= len(graph.vectors):
            return graph.within(queries, least, beam)
        beam *= 2


def _groups(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place that it is linked to, directly or not."""
    label = np.arange(n)
    while True:
        new = label.copy()
        np.minimum.at(new, left, label[right])
        np.minimum.at(new, right, label[left])
        new = new[new]
        if (new == label).all():
            return label
        label = new


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.9, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """(vec_id, n_links, component_id, kept) per row of ``vectors``.

    Vectors of one dimension are linked when their cosine, in double precision, is at least ``least``.
    A component's id is the smallest id in it, and that row is kept. Vectors that are null, empty or zero, or
    hold nulls or non-finite numbers, link with nothing. Ids are unique and not null.

    Equal vectors enter the graphs once, with their number of copies. Shards hold about
    ``SHARD_VECTORS`` vectors. Each shard's graph is written once to a file under the checkpoint folder, which may lie in
    any store that pyarrow writes to. Each pair of shards is searched by a task that reads their two files and returns a link count
    and a group for each vector, not the pairs. Only file names are shuffled for every pair of shards.
    """
    spark = vectors.sparkSession
    folder = scratch_root(spark, "vector_graphs")
    folder = folder if ":" in folder else f"file://{folder}"

    def prepare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for values in batch["embedding"]:
                v = np.array([] if values is None else values, dtype=float) + 0.0
                usable = len(v) and np.isfinite(v).all() and v.any()
                rows.append((hashlib.blake2b(v.tobytes(), digest_size=16).digest(), v.tobytes()) if usable else (None, None))
            yield pd.DataFrame({"vec": batch["vec"], "digest": [r[0] for r in rows], "vector": [r[1] for r in rows]})

    rows = vectors.select(F.col(vec_id).cast("long").alias("vec"), F.col(embedding).alias("embedding"))
    rows = materialize(rows.mapInPandas(prepare, "vec long, digest binary, vector binary"))
    distinct = materialize(
        rows.filter("digest is not null").groupBy("digest").agg(F.min("vec").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    )
    shards = max(MIN_SHARDS, -(-distinct.count() // SHARD_VECTORS))

    def build(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("rep")
        table = np.stack([np.frombuffer(v) for v in part["vector"]])
        scale = np.abs(table).max(axis=1, keepdims=True)
        graph = SmallWorldGraph(table / scale / np.linalg.norm(table / scale, axis=1, keepdims=True))
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        path = f"{root}/{uuid.uuid4().hex}"
        with store.open_output_stream(path, compression=None) as file:
            file.write(pickle.dumps((part["rep"].to_numpy(), part["copies"].to_numpy(), table / scale, graph)))
        return pd.DataFrame({"width": [table.shape[1]], "shard": [part["shard"].iloc[0]], "path": [path]})

    placed = distinct.withColumn("width", F.octet_length("vector")).withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)).cast("int"))
    graphs = materialize(placed.groupBy("width", "shard").applyInPandas(build, "width int, shard int, path string"))
    asking = graphs.select("width", F.col("shard").alias("a"), F.col("path").alias("own"))
    asked = graphs.select("width", F.col("shard").alias("b"), F.col("path").alias("other"))
    pairs = asking.join(asked, "width").filter("a <= b").select("own", "other")

    def search(own_shard: tuple, other_shard: tuple, same: bool) -> pd.DataFrame:
        (ids, copies, table, own), (other_ids, other_copies, other_table, graph) = own_shard, other_shard
        left, right = audited_pairs(graph, own.vectors, least - 1e-5)
        close = cosines(table[left], other_table[right]) >= least
        left, right = left[close], right[close]
        if same:
            pairs = np.unique(np.sort(np.stack([left, right], axis=1)[left != right], axis=1), axis=0)
            left, right = pairs[:, 0], pairs[:, 1]
        reps = ids if same else np.concatenate((ids, other_ids))
        right_at = right if same else right + len(ids)
        links = np.bincount(left, other_copies[right], len(reps)) + np.bincount(right_at, copies[left], len(reps))
        found = pd.DataFrame({"rep": reps, "links": links.astype(int), "root": reps[_groups(len(reps), left, right_at)]})
        return found[found["links"] > 0]

    def search_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, _ = fs.FileSystem.from_uri(folder)

        def load(path: str) -> tuple:
            with store.open_input_stream(path, compression=None) as file:
                return pickle.loads(file.read())

        held, shard = None, None
        for batch in batches:
            for own, other in zip(batch["own"], batch["other"]):
                if own != held:
                    held, shard = own, load(own)
                yield search(shard, shard if own == other else load(other), own == other)

    tasks = min(shards * (shards + 1) // 2, max(shards * 8, 64))
    found = materialize(pairs.repartitionByRange(tasks, "own", "other").sortWithinPartitions("own").mapInPandas(search_all, "rep long, links long, root long"))
    labels = connected_components(found.filter("rep != root").select(F.col("root").alias("src"), F.col("rep").alias("dst")))
    counted = found.groupBy("rep").agg(F.sum("links").alias("links"))
    named = distinct.select("digest", "rep", "copies").join(counted, "rep", "left").join(labels, F.col("rep") == F.col("node"), "left")
    named = materialize(named.select("digest", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("label", "rep").alias("component")))
    component = F.coalesce("component", "vec")
    return rows.select("vec", "digest").join(named, "digest", "left").select(
        F.col("vec").alias("vec_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec") == component).alias("kept"),
    )
