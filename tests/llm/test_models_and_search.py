"""Ranked search, whitening and the language model against brute force, on made-up rows with odd ones among them."""

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import no_documents, odd_documents, sentence
from tradewatch.llm import lexical_search, pitman_yor, seating, whitening
from tradewatch.llm.exact_eigen import characteristic_modulo, combine, largest_roots, primes_for, unit_vectors

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("block_size", [1000, 2])
def test_search_matches_brute_force(spark, block_size, monkeypatch):
    monkeypatch.setattr(lexical_search, "LEAF", 3)
    monkeypatch.setattr(lexical_search, "FAN_OUT", 2)
    texts = [(r["doc_id"], r["text"]) for r in odd_documents(spark).collect()]
    texts += [(100 + i, sentence(i, 5 + i % 9) + f" rare{i % 4}") for i in range(60)] + [(None, "the of and")]
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in texts], "doc_id long, text string, terms string, rank int").repartition(3)
    queries = [(1, "The of RARE1, and"), (2, None), (3, "..."), (4, "nowhere"), (5, sentence(9, 30)), (6, "señor 日本 rare2 rare3"), (6, "rare0"), (None, "the"), (1, "The of RARE1, and")]
    found = lexical_search.search_documents(docs, spark.createDataFrame(queries, "item_id long, text string"), k=7, block_size=block_size).collect()

    counts = [(i, Counter(TERM.findall(lower(t)))) for i, t in texts if i is not None and TERM.search(t or "")]
    n, length = len(counts), sum(c.total() for _, c in counts)
    df = Counter(term for _, c in counts for term in c)
    want = []
    for item, text in {q for q in queries if q[0] is not None}:
        scores = []
        for doc, c in counts:
            m = 50 + 50 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 20 * m)) for t in set(TERM.findall(lower(text))) if c[t])
            scores += [(-score, doc)] * (score > 0)
        want += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:7], 1)]
    assert sorted(map(tuple, found)) == sorted(want) and want


def test_search_without_documents_or_queries(spark):
    queries = spark.createDataFrame([(1, "the")], "item_id long, text string")
    assert lexical_search.search_documents(no_documents(spark), queries).isEmpty()
    assert lexical_search.search_documents(odd_documents(spark), queries.filter("false")).isEmpty()


def test_repeated_eigenvalues_are_exact():
    matrix = np.diag([5, 5, 3, 3, 3, 0, 1]).astype(object)
    matrix[0, 1] = matrix[1, 0] = 2
    roots = largest_roots(combine((p, characteristic_modulo(matrix, p)) for p in primes_for(30**7)), 6)
    assert [(round(float(r) * 20, 12), n) for r, n in roots] == [(7, 1), (3, 4), (1, 1)]
    vectors = np.concatenate([unit_vectors(matrix, 20, r, n) for r, n in roots], axis=1)
    assert np.allclose(vectors.T @ vectors, np.eye(6), atol=1e-15)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [7, 3, 3, 3, 3, 1], atol=1e-14)


def test_whitening_matches_a_plain_decomposition(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(v) for v in row], "clash") for i, row in enumerate(rng.normal(size=(80, 5)) @ np.diag([3, 2, 1, 0.5, 0]))]
    odd = [(90, None), (91, []), (92, [1.0, None, 0.0, 0.0, 0.0]), (93, [math.nan] * 5), (94, [math.inf] * 5), (95, [1.0, 2.0]), (None, rows[0][1]), (3, rows[3][1])]
    vectors = spark.createDataFrame(rows + [(i, v, "clash") for i, v in odd], "vec_id long, embedding array<double>, whitened string")
    found = whitening.whiten_vectors(vectors, n_components=16).collect()
    x = np.floor(64 * np.array([v for _, v, _ in rows])).astype(int)
    values, directions = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(found) == 82 and {r["n"] for r in found} == {80} and found[0]["identity_error"] < 1e-12
    for row in found:
        i = row["vec_id"] or 0
        assert row["deviation"] == sum((80 * int(a) - int(b)) ** 2 for a, b in zip(x[i], x.sum(axis=0)))
        expected = (x[i] - x.mean(axis=0)) @ directions[:, :0:-1] / np.sqrt(values[:0:-1])
        assert np.allclose(np.abs(row["whitened"]), np.abs(expected), atol=1e-10)
        assert np.allclose(row["explained"], values[:0:-1] / values.sum())
    for few in (vectors.filter("false"), vectors.filter("vec_id = 1"), vectors.filter("vec_id > 89")):
        assert whitening.whiten_vectors(few).count() == 0


def test_tables_follow_their_exact_distribution():
    discount, others, parent, total, strength = 0.6, 40, 3.0, 500.0, 1.0
    for customers in (2, 5, 12):
        # Every way to seat the customers one by one, summed by the number of tables.
        weights = {0: 1.0}
        for seated in range(customers):
            following = Counter()
            for tables, weight in weights.items():
                following[tables] += weight * max(seated - discount * tables, 0)
                following[tables + 1] += weight * (strength + discount * (others + tables)) * (parent + tables) / total
            weights = following
        n = 40_000
        drawn = seating.draw_tables(
            np.full(n, customers), np.full(n, float(others)), np.full(n, parent), math.log(total), discount, strength, np.random.default_rng(1)
        )
        for tables, weight in weights.items():
            assert abs((drawn == tables).mean() - weight / sum(weights.values())) < 0.01


def test_language_model_beats_single_words_and_counts_exactly(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(pitman_yor, "PART_PAIRS", 300)
    # Made-up texts in which each word tells the next.
    chain = [(100 + i, " ".join(f"w{(i + 7 * j) % 40}" for j in range(60))) for i in range(120)]
    texts = [(r["doc_id"], r["text"]) for r in odd_documents(spark).collect()] + chain + [(None, "W1 w8"), (100, "w1 unseen")]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t in texts], "doc_id long, text string, score double").repartition(4)
    found = pitman_yor.score_texts(docs, F.col("doc_id") % 5 == 1, context_share=0.001).collect()
    tokens = [(i, WORD.findall(lower(t)) + ["\0"]) for i, t in texts]
    counts = Counter(w for i, words in tokens if i is None or i % 5 != 1 for w in words)
    n, v = counts.total(), len(counts)
    base = lambda words: round(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words), 6)
    want = sorted((str(i), i is not None and i % 5 == 1, len(words), sum(counts[w] > 0 for w in words), n, base(words)) for i, words in tokens)
    assert sorted((str(r["doc_id"]), r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 6)) for r in found) == want
    unseen = [r for r in found if r["held_out"] and r["doc_id"] >= 100]
    assert unseen and sum(r["score"] for r in unseen) > 0.4 * sum(r["base_score"] for r in unseen)
    assert pitman_yor.score_texts(no_documents(spark), F.lit(False)).isEmpty()
    assert {r["score"] for r in pitman_yor.score_texts(docs, F.lit(True)).collect()} == {0.0}


def test_model_probabilities_sum_to_one(spark):
    # With a single context, a text of one word has the probability of the word times that of the end mark.
    asked = ["a", "b", "c", "never", ""]
    rows = [(i, t, False) for i, t in enumerate(["a b a b c a b", "b a c", "a b"])] + [(10 + i, t, True) for i, t in enumerate(asked)]
    scored = pitman_yor.score_texts(spark.createDataFrame(rows, "doc_id long, text string, asked boolean"), F.col("asked"), context_share=1)
    score = {r["doc_id"]: r["score"] for r in scored.filter("held_out").collect()}
    assert 10 ** score[14] + sum(10 ** (score[i] - score[14]) for i in range(10, 14)) == pytest.approx(1, abs=1e-5)


def test_each_rare_word_is_a_context_of_its_own(spark, monkeypatch):
    monkeypatch.setattr(pitman_yor, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(pitman_yor, "PART_PAIRS", 5_000)
    # Made-up texts: 3,000 rare words, each always followed by the same one of 50 others.
    pairs = [f"rare{i} next{i * 7 % 50}" for i in range(3000)]
    texts = [(i, " ".join(pairs[(i * 50 + j * 11) % 3000] for j in range(100))) for i in range(300)]
    asked = [(1000, "rare5 next35"), (1001, "rare5 next36"), (1002, "rare2999 next43"), (1003, "rare2999 next44")]
    docs = spark.createDataFrame(texts + asked, "doc_id long, text string").repartition(3)
    score = {r["doc_id"]: r["score"] for r in pitman_yor.score_texts(docs, F.col("doc_id") >= 1000).collect()}
    assert score[1000] > score[1001] + 1 and score[1002] > score[1003] + 1
