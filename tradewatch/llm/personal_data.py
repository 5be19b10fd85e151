"""Personal data in texts: fixed patterns, plus spans that a semi-Markov CRF finds.

The patterns give e-mail addresses, IP addresses, card numbers and phone numbers in their usual form.
The conditional random field learns from them what such spans look like as a whole, and adds spans
that the patterns miss, such as phone numbers without a plus sign. It cuts the text around digits and
@ signs into pieces, scores candidate segments of at most ``MAX_PIECES`` pieces by features of the
whole span, and picks boundaries and kinds together by dynamic programming. Elsewhere in the text
no segment is a candidate, so nothing is scored there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import zip_longest

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradewatch.session import materialize

KINDS = ["email", "ip", "card", "phone"]
MAX_PIECES = 16
Span = tuple[int, int, int]  # start, kind's place in KINDS, end

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_QUAD = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
# The usual groups of a phone number: area, three and four digits.
_IN_GROUPS = re.compile(r"(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3}[ .-][0-9]{4}")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_ISLAND = re.compile(r"(?<!\S)\S*[0-9@]\S*(?: \S*[0-9@]\S*)*")
_PIECE = re.compile(r"[0-9]+|[^\W\d_]+|\S| ")
#: Ordinary numbers, as examples of what is no personal data.
PLAIN_NUMBERS = [
    "2024-01-15", "2024-01-15 12:30:45", "1.2.3", "3.14159265", "1,234,567.89", "10-20", "1 2 3 4 5 6 7 8 9 10 11 12", "20240115123045",
    "0.123456789012", "$1,000,000", "12:30:45.123456", "1999 2000 2001 2002", "v1.2.3-4567890", "a3f9c01b77de42f09912", "100000000", "#1234567",
]


def digits_of(span: str) -> str:
    return "".join(c for c in span if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _is_quad(span: str) -> bool:
    parts = span.split(".")
    return len(parts) == 4 and all(p.isdecimal() and len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the fixed patterns, by start, then kind; spans of one kind don't overlap. Linear in the text."""
    found, end = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > end and text[start - 1] in _LOCAL_CHARS:
            start -= 1
        if start < m.start():
            found.append((start, 0, end := m.end()))
    found += [(m.start(), 1, m.end()) for m in _QUAD.finditer(text) if _is_quad(m[0])]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(d := digits_of(m[0])) <= 19 and passes_luhn(d):
            found.append((m.start(), 2, m.end()))
    found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= len(digits_of(m[0])) <= 15]
    return sorted(found)


def _is_plain(stretch: str) -> bool:
    """Digits and signs that are no personal data in any spelling: too few or too many digits for most phone numbers, and no card number."""
    n = len(digits := digits_of(stretch))
    return "@" not in stretch and (7 <= n < 10 or n > 15) and not (14 <= n <= 19 and passes_luhn(digits))


def _features(span: str, before: str, after: str) -> list[float]:
    """What a whole candidate span looks like, with the characters beside it."""
    n, groups = len(digits_of(span)), len(re.findall(r"[0-9]+", span))
    card = 14 <= n <= 19 and passes_luhn(digits_of(span))
    address = bool(re.fullmatch(r"[\w.%+-]+@[\w-]+(\.[\w-]+)+", span))
    return [
        1, before.isalnum() or after.isalnum() or before in "@._-+" and before != "" or after == "@", address,
        not address and any(c.isalpha() or c == "@" for c in span), span[0] == "+", _is_quad(span), 10 <= n <= 15, card, n < 10 or n > 15 and not card,
        groups == 1, groups > 5, 10 <= n <= 15 and 2 <= groups <= 5, not (span[0].isalnum() or span[0] in "+("), not span[-1].isalnum(), not address and bool(re.search(r"[^\w ().+-]|\.[^.]*$", span)),
        span.count("(") != span.count(")"), bool(re.search(r"\([0-9]+\)", span)), len(span) > n + 2 * groups + 2, bool(_IN_GROUPS.fullmatch(span)),
    ]


def _segments(island: str) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Piece boundaries; candidate segments [first piece, past last piece]; their features."""
    ends = [0, *(m.end() for m in _PIECE.finditer(island))]
    digits = np.concatenate(([0], np.cumsum([sum("0" <= c <= "9" for c in island[a:b]) for a, b in zip(ends, ends[1:])])))
    found, rows = [], []
    for i in range(len(ends) - 1):
        for j in range(i + 1, min(i + MAX_PIECES, len(ends) - 1) + 1):
            if digits[j] - digits[i] > 19 and "@" not in island[ends[i] : ends[j]]:
                break
            span = island[ends[i] : ends[j]]
            if (digits[j] - digits[i] >= 7 or "@" in span or span.count(".") == 3) and span[0] != " " and span[-1] != " ":
                found.append((i, j))
                rows.append(_features(span, island[ends[i] - 1 : ends[i]] if i else "", island[ends[j] : ends[j] + 1]))
    return ends, np.array(found, int).reshape(-1, 2), np.array(rows, float)


class SegmentModel:
    """Weights [feature, kind]; a piece outside all segments scores 0."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    def spans(self, text: str) -> list[Span]:
        """The best segmentation of each stretch of the text that holds digits or @ signs."""
        found = []
        for m in _ISLAND.finditer(text):
            if "@" not in m[0] and len(digits_of(m[0])) < 7 and m[0].count(".") < 3:
                continue
            ends, segments, rows = _segments(m[0])
            if not len(segments):
                continue
            scores = rows @ self.weights
            by_end: dict[int, list[int]] = {}
            for k, (_, j) in enumerate(segments):
                by_end.setdefault(int(j), []).append(k)
            best, chosen = [0.0] * len(ends), [-1] * len(ends)
            for j in range(1, len(ends)):
                best[j] = best[j - 1]
                for k in by_end.get(j, ()):
                    if (score := best[segments[k, 0]] + scores[k].max()) > best[j]:
                        best[j], chosen[j] = score, k
            j = len(ends) - 1
            while j > 0:
                if (k := chosen[j]) < 0:
                    j -= 1
                else:
                    found.append((m.start() + ends[segments[k, 0]], int(scores[k].argmax()), m.start() + ends[j]))
                    j = int(segments[k, 0])
        return sorted(found)


def _gradient(weights: np.ndarray, ends: list[int], segments: np.ndarray, rows: np.ndarray, gold: dict[tuple[int, int], int]) -> np.ndarray:
    """Observed minus expected features of one labelled stretch."""
    scores, n = rows @ weights, len(ends)
    total = np.logaddexp.reduce(scores, axis=1)
    forward, backward = np.full(n, -np.inf), np.full(n, -np.inf)
    forward[0] = backward[-1] = 0
    for j in range(1, n):
        into = segments[:, 1] == j
        forward[j] = np.logaddexp.reduce([forward[j - 1], *(forward[segments[into, 0]] + total[into])])
    for i in range(n - 2, -1, -1):
        out = segments[:, 0] == i
        backward[i] = np.logaddexp.reduce([backward[i + 1], *(backward[segments[out, 1]] + total[out])])
    chance = np.exp(forward[segments[:, :1]] + scores + backward[segments[:, 1:]] - forward[-1])
    seen = np.zeros_like(chance)
    for k, segment in enumerate(map(tuple, segments)):
        if segment in gold:
            seen[k, gold[segment]] = 1
    return rows.T @ (seen - chance)


def fit_segment_model(examples: list[str], steps: int = 200, rate: float = 0.5, penalty: float = 0.001, max_shapes: int = 400, max_plain: int = 40) -> SegmentModel | None:
    """Maximum likelihood on stretches of text, labelled by the fixed patterns.

    A stretch counts if the patterns label it without overlaps. Each phone number is also shown without
    its country code, as it is and with hyphens, and each card number in groups of four. Other numbers of the texts, and ``PLAIN_NUMBERS``, are shown as no personal data. Stretches of one
    shape count once. At most ``max_plain`` shapes of other numbers and ``max_shapes`` of personal data are used, the latter from each kind in turn, so that none is crowded out.
    None without a labelled stretch.
    """
    shapes: dict[str, tuple[str, list[Span]]] = {}
    plain: dict[str, str] = {}
    for text in examples:
        spans = pattern_spans(text)
        if not spans and _is_plain(text):
            plain.setdefault(re.sub("[a-z]+", "a", re.sub("[0-9]", "9", text.lower())), text)
        if not spans or any(a[2] > b[0] for a, b in zip(spans, spans[1:])):
            continue
        shown = [(text, spans)]
        if len(spans) == 1 and spans[0][1] == 3 and (m := re.match(r"\+[0-9]+ ", text[spans[0][0] :])):
            start, _, end = spans[0]
            own = text[start + m.end() : end]
            for spelling in (own, re.sub("[ ().]+", "-", own).strip("-")):
                shown.append((text[:start] + spelling + text[end:], [(start, 3, start + len(spelling))]))
        if len(spans) == 1 and spans[0][1] == 2 and text[slice(*spans[0][::2])].isdecimal():
            start, _, end = spans[0]
            grouped = " ".join(re.findall("[0-9]{1,4}", text[start:end]))
            shown.append((text[:start] + grouped + text[end:], [(start, 2, start + len(grouped))]))
        for example, labels in shown:
            shapes.setdefault(re.sub("[a-z]+", "a", re.sub("[0-9]", "9", example.lower())), (example, labels))
    if not shapes:
        return None
    by_kind = [[shape for shape, (_, spans) in shapes.items() if any(k == kind for _, k, _ in spans)] for kind in range(len(KINDS))]
    in_turn = dict.fromkeys(shape for turn in zip_longest(*by_kind) for shape in turn if shape)
    prepared = []
    for text, spans in [*(shapes[shape] for shape in list(in_turn)[:max_shapes]), *((t, []) for t in [*PLAIN_NUMBERS, *list(plain.values())[:max_plain]])]:
        ends, segments, rows = _segments(text)
        place = {end: k for k, end in enumerate(ends)}
        if len(segments) and len(ends) < 100:
            prepared.append((ends, segments, rows, {(place[a], place[b]): kind for a, kind, b in spans if a in place and b in place}))
    weights = np.zeros((prepared[0][2].shape[1], len(KINDS)))
    scale = np.full_like(weights, 1e-6)
    for _ in range(steps):
        gradient = sum(_gradient(weights, *p) for p in prepared) - penalty * len(prepared) * weights
        scale += gradient**2
        weights = weights + rate * gradient / np.sqrt(scale)
    return SegmentModel(weights)


def train_segment_model(docs: DataFrame, text: str = "text", max_examples: int = 4_000) -> SegmentModel | None:
    """Fit on at most ``max_examples`` different stretches of each kind of personal data and of other numbers, chosen by their hash."""

    def stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            short = {m[0] for t in batch["text"] if t for m in _ISLAND.finditer(t) if m.end() - m.start() < 80}
            kinds = {(s, kind) for s in short for kind in {k for _, k, _ in pattern_spans(s)} or ({len(KINDS)} if _is_plain(s) else ())}
            yield pd.DataFrame(sorted(kinds), columns=["stretch", "kind"]).astype({"kind": int})

    found = docs.select(F.col(text).cast("string").alias("text")).mapInPandas(stretches, "stretch string, kind long").distinct()
    found = materialize(found.withColumn("order", F.pmod(F.xxhash64("stretch"), F.lit(1 << 30))))
    sizes = {row["kind"]: row["count"] for row in found.groupBy("kind").count().collect()}
    # Every task sends its smallest hashes, so the rest is left out before: about twice as many as needed remain.
    few = [found.filter((F.col("kind") == kind) & (F.col("order") < (2 * max_examples << 30) // n)) for kind, n in sorted(sizes.items())]
    return fit_segment_model([row["stretch"] for rows in few for row in rows.orderBy("order", "stretch").limit(max_examples).collect()])


def all_spans(text: str | None, model: SegmentModel | None) -> tuple[list[Span], list[Span]]:
    """(pattern spans, those and the model's further spans), each by start, then kind."""
    base = pattern_spans(text or "")
    added = model.spans(text) if model and text else []
    return base, sorted(base + [s for s in added if all(s[2] <= b[0] or s[0] >= b[2] for b in base)])


def with_personal_data(docs: DataFrame, model: SegmentModel | None, text: str = "text") -> DataFrame:
    """``docs`` with the struct column ``personal_data``: base and spans, "kind:start:end" joined by commas,
    n_email, n_ip, n_card, n_phone (of base), and masked, the text with each span replaced by its <kind>.

    Positions are code points, the end exclusive. A null text has no spans and stays null when masked.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    written = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    @F.pandas_udf("base string, spans string, masked string, " + ", ".join(f"n_{k} long" for k in KINDS))
    def search(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for t in texts:
            base, spans = all_spans(t, shared.value)
            rows.append((written(base), written(spans), mask(t, spans), *(sum(s[1] == k for s in base) for k in range(len(KINDS)))))
        return pd.DataFrame(rows, columns=["base", "spans", "masked", *(f"n_{k}" for k in KINDS)])

    return docs.withColumn("personal_data", search(F.col(text).cast("string")))


def mask(text: str | None, spans: list[Span]) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text or not spans:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])
