"""Ranked search for the documents that share the most telling terms with each query text.

A dual-tree search: one tree groups the queries, another the documents, and each node holds, by term, the maximum
over all below it. The product of two nodes' maxima bounds every score between them, so when it falls short of the
weakest score still listed for any of the node's queries, the whole group of documents is left out without changing the result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradewatch.session import materialize

# ASCII letters and digits and everything beyond ASCII, in UTF-8.
_TERM, _GAP = re.compile(rb"[0-9a-z\x80-\xff]+"), re.compile(rb"[^0-9a-z\x80-\xff]")
_PIECE = 1 << 20
#: Documents in a tree's leaf, nodes below a parent in both trees, and term occurrences that a tree holds at most beside one document.
LEAF, FAN_OUT, TREE_TERMS = 64, 8, 2_000_000


def term_counts(text: str | None) -> Counter:
    """How often each term occurs, as UTF-8 bytes with A-Z lower-cased; long texts are read in pieces."""
    data, start, counts = (text or "").encode("utf-8", "surrogatepass").lower(), 0, Counter()
    while start < len(data):
        gap = _GAP.search(data, start + _PIECE)
        end = gap.start() if gap else len(data)
        counts.update(_TERM.findall(data, start, end))
        start = end
    return counts


@dataclass
class Level:
    """Maxima by node and term: those of node i lie from starts[i] to starts[i + 1]."""

    starts: np.ndarray
    terms: np.ndarray
    maxima: np.ndarray

    @classmethod
    def build(cls, n_nodes: int, node: np.ndarray, term: np.ndarray, value: np.ndarray, n_terms: int) -> Level:
        key = node * n_terms + term
        order = np.argsort(key, kind="stable")
        first = np.flatnonzero(np.diff(key[order], prepend=-1))
        found = key[order][first]
        return cls(np.searchsorted(found, np.arange(n_nodes + 1) * n_terms), found % n_terms, np.maximum.reduceat(value[order], first))

    def __len__(self) -> int:
        return len(self.starts) - 1

    def above(self, fan_out: int, n_terms: int) -> Level:
        node = np.repeat(np.arange(len(self)), np.diff(self.starts)) // fan_out
        return Level.build(-(-len(self) // fan_out), node, self.terms, self.maxima, n_terms)


@dataclass
class QueryTree:
    """Queries in leaf order: levels[0] has a row of term weights per query, the last one a single row.

    Weights and scores are whole numbers in float64, exact because every sum stays below 2**53.
    """

    levels: list[np.ndarray]
    leaf: int
    fan_out: int

    @classmethod
    def build(cls, weights: np.ndarray, leaf: int, fan_out: int) -> QueryTree:
        levels = [weights]
        while len(levels[-1]) > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), fan_out)))
        return cls(levels, leaf, fan_out)

    def weakest(self, scores: np.ndarray) -> list[np.ndarray]:
        """The smallest of the queries' scores below each node, by level."""
        found = [scores]
        for level in self.levels[1:]:
            found.append(np.minimum.reduceat(found[-1], np.arange(0, len(found[-1]), self.fan_out)))
        return found


class BestDocuments:
    """The highest-scoring documents of each query so far; equal scores by ascending id."""

    def __init__(self, tree: QueryTree, k: int):
        self.tree, self.k = tree, k
        self.scores = np.zeros((len(tree.levels[0]), k))
        self.ids = np.full((len(tree.levels[0]), k), np.iinfo(np.int64).max)
        self.weakest = tree.weakest(self.scores[:, -1])

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in documents with their scores for some queries (one row each)."""
        better = (scores >= self.scores[queries, -1:]).any(axis=1) & (scores > 0).any(axis=1)
        queries, scores = queries[better], scores[better]
        if not len(queries):
            return
        all_scores = np.concatenate([self.scores[queries], scores], axis=1)
        all_ids = np.concatenate([self.ids[queries], np.broadcast_to(ids, scores.shape)], axis=1)
        best = np.lexsort((all_ids, -all_scores), axis=1)[:, : self.k]
        self.scores[queries] = np.take_along_axis(all_scores, best, axis=1)
        self.ids[queries] = np.take_along_axis(all_ids, best, axis=1)
        self.weakest = self.tree.weakest(self.scores[:, -1])

    def search(self, ids: np.ndarray, doc: np.ndarray, term: np.ndarray, value: np.ndarray) -> None:
        """Score documents, given the positions in ``ids``, terms and values of all their postings."""
        if not len(doc):
            return
        n_terms, weights, leaf, fan_out = self.tree.levels[0].shape[1], self.tree.levels[0], self.tree.leaf, self.tree.fan_out
        # Documents whose most telling term is the same lie side by side, which keeps the maxima tight.
        telling = np.full(len(ids), -1)
        by_weight = np.argsort(weights.max(axis=0)[term] * value, kind="stable")
        telling[doc[by_weight]] = term[by_weight]
        order = np.argsort(telling, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        ids, docs = ids[order], Level.build(len(ids), place[doc], term, value, n_terms)
        levels = [docs.above(leaf, n_terms)]
        while len(levels[-1]) > 1:
            levels.append(levels[-1].above(fan_out, n_terms))

        def visit(level: int, node: int, query_level: int, queries: np.ndarray) -> None:
            tree = levels[level]
            own = slice(tree.starts[node], tree.starts[node + 1])
            terms = tree.terms[own]
            bounds = self.tree.levels[query_level][np.ix_(queries, terms)] @ tree.maxima[own]
            queries = queries[(bounds > 0) & (bounds >= self.weakest[query_level][queries])]
            if not len(queries):
                return
            if not level and not query_level:
                first, last = node * leaf, min((node + 1) * leaf, len(ids))
                part = slice(docs.starts[first], docs.starts[last])
                dense = np.zeros((last - first, len(terms)))
                row = np.repeat(np.arange(last - first), np.diff(docs.starts[first : last + 1]))
                dense[row, np.searchsorted(terms, docs.terms[part])] = docs.maxima[part]
                self.offer(queries, ids[first:last], weights[np.ix_(queries, terms)] @ dense.T)
                return
            if query_level:
                below = (queries[:, None] * fan_out + np.arange(fan_out)).ravel()
                queries = below[below < len(self.tree.levels[query_level - 1])]
            children = range(node * fan_out, min((node + 1) * fan_out, len(levels[level - 1]))) if level else [node]
            for child in children:
                visit(max(level - 1, 0), child, max(query_level - 1, 0), queries)

        visit(len(levels) - 1, 0, len(self.tree.levels) - 1, np.arange(1))


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, n, terms, counts) per document with an id: how many terms it has, and how often those in ``vocabulary`` occur."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        numbers = shared.value
        for batch in batches:
            rows = []
            for value in batch["text"]:
                counts = term_counts(value)
                known = sorted((numbers[t], c) for t, c in counts.items() if t in numbers)
                rows.append((counts.total(), [t for t, _ in known], [c for _, c in known]))
            found = pd.DataFrame(rows, columns=["n", "terms", "counts"])
            yield found.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n", "terms", "counts"]]

    rows = docs.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<long>")


def _search_block(docs: DataFrame, block: list, k: int, doc_id: str, text: str) -> DataFrame:
    """(query, doc_id, score) of the best documents of each task for a block of queries, numbered in ``block``'s order."""
    spark = docs.sparkSession
    vocabulary = {term: i for i, term in enumerate(sorted({bytes(t) for row in block for t in row["terms"]}))}
    index = materialize(index_documents(docs, vocabulary, doc_id, text))
    n_docs, n_terms = index.filter("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.zeros((len(block), len(vocabulary)))
    weight = np.zeros(len(vocabulary))
    for term, df in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weight[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    for i, row in enumerate(block):
        own = [vocabulary[bytes(t)] for t in row["terms"]]
        weights[i, own] = weight[own]
    shared = spark.sparkContext.broadcast(QueryTree.build(weights, LEAF, FAN_OUT))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = BestDocuments(shared.value, k)
        for batch in batches:
            batch = batch[batch["terms"].map(len) > 0]
            sizes = batch["terms"].map(len).to_numpy()
            for part in np.split(np.arange(len(batch)), np.flatnonzero(np.diff(np.cumsum(sizes) // TREE_TERMS)) + 1):
                rows = batch.iloc[part]
                if len(rows):
                    doc = np.repeat(np.arange(len(rows)), sizes[part])
                    count = np.concatenate(rows["counts"].to_numpy())
                    length = 50 + 50 * rows["n"].to_numpy() * n_docs // n_terms
                    value = 1_000_000_000 * count // (1000 * count + 20 * length[doc])
                    best.search(rows["doc_id"].to_numpy(), doc, np.concatenate(rows["terms"].to_numpy()).astype(np.int64), value.astype(np.float64))
        query, place = np.nonzero(best.scores > 0)
        yield pd.DataFrame({"query": query, "doc_id": best.ids[query, place], "score": best.scores[query, place].astype(np.int64)})

    return index.select("doc_id", "n", "terms", "counts").mapInPandas(search, "query int, doc_id long, score long")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, doc_id: str = "doc_id", text: str = "text", query_id: str = "item_id", block_size: int = 1000
) -> DataFrame:
    """(query_id, rank, doc_id, score): the ``k`` best documents of each query with a score above 0, best first.

    A term's weight falls with the number of documents that hold it; its value in a document grows with its count
    there and falls with the document's length. Scores are whole numbers, and equal ones are ranked by ascending doc_id.

    Documents are searched for ``block_size`` queries at a time, which bounds what is broadcast. A null text has no terms.
    Documents and queries without an id are left out. Rows that repeat a document are listed
    each; rows that repeat a query count once, and a query id with several texts has a ranking for each.
    """
    spark = docs.sparkSession

    @F.pandas_udf("array<binary>")
    def distinct_terms(texts: pd.Series) -> pd.Series:
        return pd.Series([sorted(term_counts(t)) for t in texts], dtype=object)

    items = queries.select(F.col(query_id).alias("item"), F.col(text).cast("string").alias("text")).filter("item is not null").distinct()
    items = materialize(items.select("item", distinct_terms("text").alias("terms")).filter("size(terms) > 0"))
    n_blocks = -(-items.count() // block_size)
    item_type = queries.schema[query_id].dataType.simpleString()
    results = spark.createDataFrame([], f"item {item_type}, query int, doc_id long, score long, block int")
    for number in range(n_blocks):
        block = items.filter(F.pmod(F.xxhash64("item", "terms"), F.lit(n_blocks)) == number).orderBy("terms").collect()
        if block:
            names = spark.createDataFrame([(i, row["item"]) for i, row in enumerate(block)], f"query int, item {item_type}")
            found = _search_block(docs, block, k, doc_id, text).join(F.broadcast(names), "query")
            results = results.unionByName(found.withColumn("block", F.lit(number)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = results.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(query_id), "rank", "doc_id", "score")
