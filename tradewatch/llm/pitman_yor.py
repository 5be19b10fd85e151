"""A hierarchical Pitman-Yor language model, trained on and applied to any number of texts.

Restaurants stand for contexts (the word before) and share one parent, the restaurant of all words. Gibbs sampling seats the
customers. Each word is a context of its own, so the model grows with the texts and is cut into parts: words are numbered, the
most frequent ones first, and each belongs to a part. A pair of word and context is kept with the rarer of the two, so no part
holds much more than the others, however frequent a word is. In every pass each part updates its pairs at once, given the totals of
their words and contexts, which travel between the parts that need them and the part that owns the word.

Texts are kept as blocks of some million words. A block asks the model for each distinct pair once and then adds up its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradewatch.llm.seating import draw_tables
from tradewatch.llm.wordhash import HashedText
from tradewatch.session import materialize

# Ends every text. The byte never occurs in UTF-8, so no word equals it.
_END = b" \xff "
_PIECE = 1 << 20
#: Bytes of text in a block, and tokens for each part of the model, which has fewer distinct pairs than that.
BLOCK_BYTES, PART_PAIRS = 16 << 20, 1 << 21
# Number 0 stands for all words without a number: never seen in training or, as contexts, too rare to be one of their own.
_LOW = np.uint64(0xFFFFFFFF)

BLOCK = "block long, docs array<string>, held_out array<boolean>, n_tokens long, lengths binary, tokens binary"
TOTALS = "part int, other int, counts binary, contexts binary, words binary, parents binary, sums array<double>"


def token_hashes(texts: list[str | None]) -> np.ndarray:
    """Hashes of the words of all texts in turn, A-Z lower-cased, each text closed by an end mark."""
    found, held, size = [], [], 0
    for text in texts:
        data, start = (text or "").encode("utf-8", "surrogatepass") + _END, 0
        while start < len(data):
            end = len(data) if len(data) - start <= 2 * _PIECE else data.find(b" ", start + _PIECE) + 1
            held.append(data[start:end])
            size += end - start
            start = end
            if size >= _PIECE:
                found.append(HashedText(b"".join(held), fold_case=True).words())
                held, size = [], 0
    return np.concatenate([*found, HashedText(b"".join(held), fold_case=True).words()])


END_HASH = token_hashes([None])[0]


def _store(numbers: np.ndarray, kind: type) -> bytes:
    """Numbers compressed byte plane by byte plane."""
    return zstandard.compress(numbers.astype(kind).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes(), 1)


def _load(stored: bytes | pd.Series, kind: type) -> np.ndarray:
    """The numbers of one stored array, or of a column of them in turn."""
    if isinstance(stored, pd.Series):
        return np.concatenate([np.empty(0, kind), *(_load(data, kind) for data in stored)])
    return np.frombuffer(zstandard.decompress(stored), np.uint8).reshape(np.dtype(kind).itemsize, -1).T.copy().view(kind).ravel()


def _lengths(stored: pd.Series, width: int) -> np.ndarray:
    return np.array([zstandard.frame_content_size(data) // width for data in stored], np.int64)


def text_blocks(docs: DataFrame) -> DataFrame:
    """Blocks of ``docs`` (_doc, _held_out, _text): their distinct words, how often training texts hold them, and which word each token is."""

    def pack(docs: list, held_out: list, texts: list, number: int) -> dict:
        hashes = token_hashes(texts)
        lengths = np.diff(np.flatnonzero(hashes == END_HASH), prepend=-1)
        words, tokens = np.unique(hashes, return_inverse=True)
        trained = np.repeat(~np.array(held_out, bool), lengths)
        return {
            "block": (TaskContext.get().partitionId() << 32) + number, "docs": docs, "held_out": held_out, "n_tokens": len(tokens), "n_trained": int(trained.sum()),
            "lengths": _store(lengths, np.uint32), "tokens": _store(tokens, np.uint32), "hashes": _store(words, np.uint64),
            "counts": _store(np.bincount(tokens[trained], minlength=len(words)), np.uint32),
        }

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, number = ([], [], []), 0, 0
        for batch in batches:
            for row in zip(batch["_doc"], batch["_held_out"], batch["_text"]):
                for column, value in zip(held, row):
                    column.append(value)
                size += len(row[2] or "")
                if size >= BLOCK_BYTES:
                    yield pd.DataFrame([pack(*held, number)])
                    held, size, number = ([], [], []), 0, number + 1
        if held[0]:
            yield pd.DataFrame([pack(*held, number)])

    return docs.select("_doc", "_held_out", "_text").mapInPandas(cut, f"{BLOCK}, n_trained long, hashes binary, counts binary")


def number_words(blocks: DataFrame, n_parts: int) -> DataFrame:
    """Numbers for the words of each block, in its order, and for each part (block -1) the training counts of its words.

    A part's words are those in a range of hashes. Its most frequent word gets the number n_parts + part, the next one 2 * n_parts + part.
    """

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                hashes, counts = _load(row.hashes, np.uint64), _load(row.counts, np.uint32)
                edges = np.searchsorted((hashes >> np.uint64(32)) * np.uint64(n_parts) >> np.uint64(32), np.arange(n_parts + 1))
                yield pd.DataFrame([
                    {"part": part, "block": row.block, "hashes": _store(hashes[a:b], np.uint64), "counts": _store(counts[a:b], np.uint32)}
                    for part, (a, b) in enumerate(zip(edges, edges[1:]))
                ])

    def number(asked: pd.DataFrame) -> pd.DataFrame:
        words, at = np.unique(_load(asked["hashes"], np.uint64), return_inverse=True)
        counts = np.bincount(at, _load(asked["counts"], np.uint32), len(words)).astype(np.int64)
        order = np.argsort(-counts, kind="stable")[: (counts > 0).sum()]
        numbers = np.zeros(len(words), np.int64)
        numbers[order] = np.arange(1, len(order) + 1) * n_parts + asked["part"][0]
        if numbers.max(initial=0) > _LOW:
            raise ValueError("the texts hold more than 4 billion different words")
        answers = np.split(numbers[at], np.cumsum(_lengths(asked["hashes"], 8))[:-1])
        return pd.DataFrame({
            "part": asked["part"][0], "block": [*asked["block"], -1],
            "numbers": [*(_store(a, np.uint32) for a in answers), _store(np.append(0, counts[order]), np.int64)],
        })

    asked = blocks.select("block", "hashes", "counts").mapInPandas(ask, "part int, block long, hashes binary, counts binary")
    return asked.repartition(n_parts, "part").groupBy("part").applyInPandas(number, "part int, block long, numbers binary")


def numbered_blocks(blocks: DataFrame, numbers: DataFrame) -> DataFrame:
    """The blocks with the number of each token's word."""

    def number(rows: pd.DataFrame, numbers: pd.DataFrame) -> pd.DataFrame:
        of_word = _load(numbers.sort_values("part")["numbers"], np.uint32)
        return rows.assign(tokens=[_store(of_word[_load(tokens, np.uint32)], np.uint32) for tokens in rows["tokens"]])

    return blocks.drop("n_trained", "hashes", "counts").groupBy("block").cogroup(numbers.filter("block >= 0").groupBy("block")).applyInPandas(number, BLOCK)


def _cut(parts: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The order that brings equal parts together, and where each part begins and ends in it."""
    order = np.argsort(parts, kind="stable")
    return order, np.searchsorted(parts[order], np.arange(n_parts + 1))


def distinct_pairs(tokens: np.ndarray, contexts: np.ndarray | None, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs (word << 32 | context) by part, the pair of each token, and where each part begins and ends."""
    before = np.roll(tokens, 1)
    if contexts is not None:
        before = np.where(np.isin(before, contexts), before, 0)
    pairs, pair = np.unique(tokens.astype(np.uint64) << np.uint64(32) | before.astype(np.uint64), return_inverse=True)
    order, edges = _cut((np.maximum(pairs >> np.uint64(32), pairs & _LOW) % np.uint64(n_parts)).astype(np.int64), n_parts)
    place = np.empty(len(pairs), np.int64)
    place[order] = np.arange(len(pairs))
    return pairs[order], place[pair], edges


def members(pairs: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in ``pairs`` by the part that owns them, where each pair's word and context are among them, and the parts' edges."""
    numbers, at = np.unique(np.concatenate([pairs >> np.uint64(32), pairs & _LOW]).astype(np.uint32), return_inverse=True)
    order, edges = _cut((numbers % np.uint32(n_parts)).astype(np.int64), n_parts)
    place = np.empty(len(numbers), np.int64)
    place[order] = np.arange(len(numbers))
    return numbers[order], place[at[: len(pairs)]], place[at[len(pairs) :]], edges


@dataclass(frozen=True)
class Restaurants:
    """Totals that all words share: customers of the context that rare words share, and customers and tables of the parent restaurant."""

    discount: float
    parent_discount: float
    strength: float
    shared_customers: int
    parent_customers: float
    parent_tables: float
    n_words: int

    def new_word(self) -> float:
        """What the parent restaurant holds for any one word beyond its own customers."""
        return (self.strength + self.parent_discount * self.parent_tables) / (self.n_words + 1)

    def parent_share(self, customers: np.ndarray, tables: np.ndarray) -> np.ndarray:
        return (customers - self.parent_discount * tables + self.new_word()) / (self.strength + self.parent_customers)


def count_pairs(blocks: DataFrame, contexts: np.ndarray | None, n_parts: int) -> DataFrame:
    """The customers of the model: per part its pairs and how often training texts hold them."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs, pair, edges = distinct_pairs(_load(row.tokens, np.uint32), contexts, n_parts)
                trained = np.repeat(~np.array(row.held_out, bool), _load(row.lengths, np.uint32))
                counts = np.bincount(pair[trained], minlength=len(pairs))
                found = [(part, slice(a, b), counts[a:b] > 0) for part, (a, b) in enumerate(zip(edges, edges[1:]))]
                yield pd.DataFrame([
                    {"part": part, "pairs": _store(pairs[of][seen], np.uint64), "customers": _store(counts[of][seen], np.int64)} for part, of, seen in found if seen.any()
                ], columns=["part", "pairs", "customers"])

    def merge(rows: pd.DataFrame) -> pd.DataFrame:
        pairs, at = np.unique(_load(rows["pairs"], np.uint64), return_inverse=True)
        customers = np.bincount(at, _load(rows["customers"], np.int64)).astype(np.int64)
        return pd.DataFrame([{
            "part": rows["part"][0], "pairs": _store(pairs, np.uint64), "customers": _store(customers, np.int64),
            "sums": [float((customers == k).sum()) for k in (1, 2)],
        }])

    counted = blocks.select("held_out", "lengths", "tokens").mapInPandas(cut, "part int, pairs binary, customers binary")
    return counted.repartition(n_parts, "part").groupBy("part").applyInPandas(merge, "part int, pairs binary, customers binary, sums array<double>")


def _tables(customers: np.ndarray, stored: pd.Series) -> np.ndarray:
    """Tables of each pair. Only those of pairs with several customers are stored; before any seating all have one."""
    tables = np.ones(len(customers))
    if len(stored):
        tables[customers > 1] = _load(stored, np.float32)
    return tables


def share_totals(pairs: DataFrame, tables: DataFrame, owned: DataFrame, totals: Restaurants | None, n_parts: int, sweeps: int, seed: int) -> DataFrame:
    """Add up the tables of each context and each word over all parts, and seat the words in the parent restaurant.

    The result has a row for each part with the totals of its own words (other = -1), and one for each other part that it needs them from.
    """

    def send(rows: pd.DataFrame, seated: pd.DataFrame) -> pd.DataFrame:
        pairs = _load(rows["pairs"], np.uint64)
        numbers, word, context, edges = members(pairs, n_parts)
        held = _tables(_load(rows["customers"], np.int64), seated["tables"])
        words, contexts = np.bincount(word, held, len(numbers)), np.bincount(context, held, len(numbers))
        return pd.DataFrame([
            {"part": part, "other": rows["part"][0], "numbers": _store(numbers[a:b] // n_parts, np.uint32), "contexts": _store(contexts[a:b], np.float32), "words": _store(words[a:b], np.float32)}
            for part, (a, b) in enumerate(zip(edges, edges[1:])) if a < b
        ])

    def add_up(sent: pd.DataFrame, owned: pd.DataFrame) -> pd.DataFrame:
        part, counts = owned["part"][0], _load(owned["counts"][0], np.int64)
        numbers = _load(sent["numbers"], np.uint32)
        contexts, words = (np.bincount(numbers, _load(sent[name], np.float32), len(counts)) for name in ("contexts", "words"))
        parents = np.minimum(words, 1)
        if totals is not None:
            rng, before = np.random.default_rng([seed, part, 1]), np.rint(_load(owned["parents"][0], np.float32))
            others, base = np.maximum(totals.parent_tables - before, 0), np.full(len(words), 1 / (totals.n_words + 1))
            customers = np.rint(words).astype(np.int64)
            parents = sum(draw_tables(customers, others, base, 0.0, totals.parent_discount, totals.strength, rng) for _ in range(sweeps)) / sweeps
        edges = np.cumsum(_lengths(sent["numbers"], 4))[:-1]
        answers = zip(sent["other"], *(np.split(values[numbers], edges) for values in (contexts, words, parents)))
        sums = [words.sum(), parents.sum(), (words == 1).sum(), (words == 2).sum(), (counts > 0).sum()]
        own = {"part": part, "other": -1, "counts": owned["counts"][0], "sums": [float(n) for n in sums]}
        return pd.DataFrame([
            {"part": p, "other": other, "contexts": _store(c, np.float32), "words": _store(w, np.float32), "parents": _store(t, np.float32)} | more
            for p, other, c, w, t, more in [(part, -1, contexts, words, parents, own), *((other, part, *values, {"counts": None, "sums": None}) for other, *values in answers)]
        ])

    sent = _together(pairs, tables, n_parts).applyInPandas(send, "part int, other int, numbers binary, contexts binary, words binary")
    return _together(sent, owned, n_parts).applyInPandas(add_up, TOTALS)


def _together(left: DataFrame, right: DataFrame, n_parts: int):
    """The rows of both tables for each part."""
    return left.repartition(n_parts, "part").groupBy("part").cogroup(right.repartition(n_parts, "part").groupBy("part"))


def reseat(pairs: DataFrame, tables: DataFrame, shared: DataFrame, totals: Restaurants, n_parts: int, sweeps: int, seed: int) -> DataFrame:
    """Seat the customers of all pairs ``sweeps`` times anew, given everyone else's tables, and keep the mean numbers of tables."""

    def seat(rows: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        part, customers = rows["part"][0], _load(rows["customers"], np.int64)
        _, word, context, _ = members(_load(rows["pairs"], np.uint64), n_parts)
        several = customers > 1
        before = np.rint(_tables(customers, given["tables"].dropna()))[several]
        given = given[given["tables"].isna()].sort_values("other")
        contexts, words, parents = (_load(given[name], np.float32).astype(float) for name in ("contexts", "words", "parents"))
        word, context, rng = word[several], context[several], np.random.default_rng([seed, part])
        others = np.maximum(contexts[context] - before, 0)
        held = np.maximum(words[word] - before - totals.parent_discount * parents[word], 0) + totals.new_word()
        total = np.log(totals.strength + totals.parent_customers)
        drawn = sum(draw_tables(customers[several], others, held, total, totals.discount, totals.strength, rng) for _ in range(sweeps))
        return pd.DataFrame([{"part": part, "tables": _store(drawn / sweeps, np.float32)}])

    given = shared.filter("other >= 0").select("part", "other", "contexts", "words", "parents").unionByName(tables, allowMissingColumns=True)
    return _together(pairs, given, n_parts).applyInPandas(seat, "part int, tables binary")


def answer(blocks: DataFrame, known: DataFrame, contexts: np.ndarray | None, totals: Restaurants, n_parts: int) -> DataFrame:
    """For each block and part, what the model knows of the block's pairs, words and contexts, in the block's order."""

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pairs, _, edges = distinct_pairs(_load(row.tokens, np.uint32), contexts, n_parts)
                numbers, _, _, ends = members(pairs, n_parts)
                yield pd.DataFrame([
                    {"part": part, "block": row.block, "pairs": _store(pairs[a:b], np.uint64), "numbers": _store(numbers[c:d] // n_parts, np.uint32)}
                    for part, (a, b, c, d) in enumerate(zip(edges, edges[1:], ends, ends[1:])) if a < b or c < d
                ])

    def look_up(asked: pd.DataFrame, known: pd.DataFrame) -> pd.DataFrame:
        if asked.empty:
            return pd.DataFrame(columns=["block", "part", "seen", "counts", "tables", "shares"])
        model, own = known[known["pairs"].notna()], known[known["counts"].notna()]
        pairs, customers = _load(model["pairs"], np.uint64), _load(model["customers"], np.int64)
        seen = np.append(customers - totals.discount * _tables(customers, known["tables"].dropna()), 0)
        counts = _load(own["counts"], np.int64)
        tables, words, parents = (_load(own[name], np.float32).astype(float) for name in ("contexts", "words", "parents"))
        shares, answers = totals.parent_share(words, parents), []
        for row in asked.itertuples():
            wanted, numbers = _load(row.pairs, np.uint64), _load(row.numbers, np.uint32)
            at = np.searchsorted(pairs, wanted)
            at[np.append(pairs, 0)[at] != wanted] = len(pairs)
            answers.append({
                "block": row.block, "part": row.part, "seen": _store(seen[at], np.float32), "counts": _store(counts[numbers], np.int64),
                "tables": _store(tables[numbers], np.float32), "shares": _store(shares[numbers], np.float32),
            })
        return pd.DataFrame(answers)

    asked = blocks.select("block", "tokens").mapInPandas(ask, "part int, block long, pairs binary, numbers binary")
    return _together(asked, known, n_parts).applyInPandas(look_up, "block long, part int, seen binary, counts binary, tables binary, shares binary")


def score_blocks(blocks: DataFrame, answers: DataFrame, contexts: np.ndarray | None, totals: Restaurants, n_tokens: int, n_parts: int) -> DataFrame:
    """(_doc, held_out, n_tokens, n_known, base_score, score) of each text from the answers to its block."""

    def add_up(rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        row, answers = rows.iloc[0], answers.sort_values("part")
        pairs, pair, _ = distinct_pairs(_load(row["tokens"], np.uint32), contexts, n_parts)
        numbers, word, context, _ = members(pairs, n_parts)
        seen, tables, shares = (_load(answers[name], np.float32).astype(float) for name in ("seen", "tables", "shares"))
        counts = _load(answers["counts"], np.int64)
        weight = totals.strength + np.where(numbers == 0, totals.shared_customers, counts)
        back_off = (totals.strength + totals.discount * tables) / weight
        score = np.log10(seen / weight[context] + back_off[context] * shares[word])
        base = np.log10((counts + 1) / (n_tokens + totals.n_words + 1))[word]
        lengths = _load(row["lengths"], np.uint32).astype(np.int64)
        starts = np.cumsum(lengths) - lengths
        return pd.DataFrame({
            "_doc": row["docs"], "held_out": row["held_out"], "n_tokens": lengths, "n_known": np.add.reduceat((counts > 0)[word][pair], starts, dtype=np.int64),
            "base_score": np.add.reduceat(base[pair], starts), "score": np.add.reduceat(score[pair], starts),
        })

    together = blocks.groupBy("block").cogroup(answers.groupBy("block"))
    return together.applyInPandas(add_up, "_doc string, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def _sums(table: DataFrame, n: int) -> list[float]:
    row = table.agg(*(F.sum(F.col("sums")[i]) for i in range(n))).first()
    return [value or 0.0 for value in row]


def frequent_words(owned: DataFrame, at_least: float, n_parts: int) -> tuple[np.ndarray, int]:
    """Numbers of the words with ``at_least`` so many tokens, and how many tokens they have together."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, stored in zip(batch["part"], batch["counts"]):
                counts = _load(stored, np.int64)
                often = np.flatnonzero((counts > 0) & (counts >= at_least))
                yield pd.DataFrame({"number": often * n_parts + part, "n": counts[often]})

    found = owned.select("part", "counts").mapInPandas(find, "number long, n long").toPandas()
    return found["number"].to_numpy(np.uint32), int(found["n"].sum())


def score_texts(
    docs: DataFrame, held_out: Column, doc_id: str = "doc_id", text: str = "text", context_share: float = 0.0, strength: float = 1.0,
    passes: int = 3, sweeps: int = 3, seed: int = 0,
) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) per row of ``docs``.

    The model learns from the rows where ``held_out`` is not true. Tokens are words with A-Z lower-cased and an end
    mark per text; all words never seen in training count as one. ``score`` is the log10 probability of the text, by the
    predictive probabilities averaged over the last pass's seatings; -score / n_tokens gives its perplexity. base_score is
    the same for single words with add-one smoothing.

    Every word is a context of its own. For a smaller model, name a ``context_share``: words that make up less of the tokens then share
    one context. Null and empty texts consist of an end mark. Null and repeated ids stay, a row each. Without training texts every score
    is 0. An empty table gives an empty result.
    """
    if context_share and not 1 / 60_000 <= context_share <= 1:
        raise ValueError("context_share must be 0 or lie between 1/60000 and 1")
    rows = docs.select(
        F.col(doc_id).cast("string").alias("_doc"), F.coalesce(held_out, F.lit(False)).alias("_held_out"), F.col(text).cast("string").alias("_text")
    )
    found = materialize(text_blocks(rows))
    n_all, n_tokens = (n or 0 for n in found.agg(F.sum("n_tokens"), F.sum("n_trained")).first())
    n_parts = max(-(-n_all // PART_PAIRS), 1)
    numbers = materialize(number_words(found, n_parts))
    blocks = materialize(numbered_blocks(found, numbers))
    owned = numbers.filter("block = -1").select("part", F.col("numbers").alias("counts"))
    contexts, in_contexts = frequent_words(owned, context_share * n_tokens, n_parts) if context_share else (None, n_tokens)

    pairs = materialize(count_pairs(blocks, contexts, n_parts))
    once, twice = _sums(pairs, 2)
    tables = pairs.select("part", F.lit(None).cast("binary").alias("tables")).filter("false")
    shared = materialize(share_totals(pairs, tables, owned, None, n_parts, sweeps, seed))
    customers, parents, in_one, in_two, n_words = _sums(shared, 5)
    discounts = (float(np.clip(a / max(a + 2 * b, 1), 0.1, 0.85)) for a, b in ((once, twice), (in_one, in_two)))
    totals = Restaurants(*discounts, strength, n_tokens - in_contexts, customers, parents, int(n_words))
    for i in range(passes if n_tokens else 0):
        tables = materialize(reseat(pairs, tables, shared, totals, n_parts, sweeps, seed + i))
        shared = materialize(share_totals(pairs, tables, shared.filter("other = -1"), totals, n_parts, sweeps, seed + i))
        customers, parents = _sums(shared, 2)
        totals = replace(totals, parent_customers=customers, parent_tables=parents)
    known = shared.filter("other = -1").drop("other", "sums").unionByName(pairs.drop("sums"), allowMissingColumns=True).unionByName(tables, allowMissingColumns=True)
    answers = materialize(answer(blocks, known, contexts, totals, n_parts))
    scored = score_blocks(blocks, answers, contexts, totals, n_tokens, n_parts)
    return scored.select(
        F.col("_doc").cast(docs.schema[doc_id].dataType).alias(doc_id), "held_out", "n_tokens", "n_known", F.lit(n_tokens).cast("long").alias("train_tokens"),
        "base_score", "score",
    )
