"""Numbers of tables in the restaurants of a Pitman-Yor process, drawn from their exact conditional distribution.

Customers of one dish (word) in one restaurant (context) sit at one or more tables. Gibbs sampling only needs the number
of tables: all seatings with the same number are equally good for everyone else, and generalised Stirling numbers count them.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np

#: Up to this many customers every number of tables is weighed; beyond it the distribution is taken as normal around its mode.
COUNTED = 64


@lru_cache(4)
def log_stirling(discount: float) -> np.ndarray:
    """log of the weight of all seatings of c customers at t tables, at [c, t], for c up to COUNTED."""
    table = np.full((COUNTED + 1, COUNTED + 1), -np.inf)
    table[0, 0] = 0
    for c in range(1, COUNTED + 1):
        t = np.arange(1, c + 1)
        with np.errstate(divide="ignore"):
            table[c, 1 : c + 1] = np.logaddexp(table[c - 1, :c], table[c - 1, 1 : c + 1] + np.log(np.maximum(c - 1 - discount * t, 0)))
    return table


def _log_gamma(x: np.ndarray) -> np.ndarray:
    y = x + 8
    series = (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3)
    return series - np.log(x * (x + 1) * (x + 2) * (x + 3)) - np.log((x + 4) * (x + 5) * (x + 6) * (x + 7))


@lru_cache(4)
def _saddle(discount: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """By log of customers a table: log weight a table, and log variance, from the generating function 1 - (1 - x)**discount."""
    u = np.concatenate([1 - np.geomspace(1e-6, 0.5, 50_000)[:-1], np.geomspace(0.5, 1e-60, 150_000)])
    x, g = 1 - u, -np.expm1(discount * np.log(u))
    mean = x * discount * u ** (discount - 1) / g
    variance = mean + x**2 * discount * (1 - discount) * u ** (discount - 2) / g - mean**2
    return np.log(mean), np.log(g) - mean * np.log1p(-u), np.log(np.maximum(variance, 1e-12))


def log_seatings(c: np.ndarray, t: np.ndarray, discount: float) -> np.ndarray:
    """Saddle-point value of log_stirling's entries for any numbers, without terms that depend on ``c`` only.

    It leans towards fewer tables where few are likely at a high discount, by about one or two tables.
    """
    at, per_table, variance = _saddle(discount)
    place = np.log(c / t)
    return t * (np.interp(place, at, per_table) - np.log(discount)) - _log_gamma(t + 1) - 0.5 * (np.log(t) + np.interp(place, at, variance))


def draw_tables(
    customers: np.ndarray, others: np.ndarray, parent: np.ndarray, log_total: float, discount: float, strength: float, rng: np.random.Generator
) -> np.ndarray:
    """Draw the number of tables for each dish and restaurant, given everyone else's.

    ``others`` counts the restaurant's tables with other dishes, ``parent`` what the parent holds for the dish without these
    tables (positive), and ``log_total`` is the log of all that the parent holds.
    """
    tables = np.minimum(customers, 1).astype(np.int64)
    opened = strength / discount + others
    log_discount = np.log(discount)
    few = np.flatnonzero((customers > 1) & (customers <= COUNTED))
    few = few[np.argsort(customers[few], kind="stable")]
    for rows in np.split(few, np.flatnonzero(np.diff(customers[few])) + 1):
        if not len(rows):
            continue
        c = int(customers[rows[0]])
        t = np.arange(c)
        weight = np.cumsum(np.log((opened[rows, None] + t) * (parent[rows, None] + t)) + log_discount - log_total, axis=1)
        weight += log_stirling(discount)[c, 1 : c + 1]
        share = np.cumsum(np.exp(weight - weight.max(axis=1, keepdims=True)), axis=1)
        tables[rows] = 1 + (share < rng.random((len(rows), 1)) * share[:, -1:]).sum(axis=1)

    many = np.flatnonzero(customers > COUNTED)
    if len(many):
        c, a, b = customers[many].astype(np.float64), opened[many], parent[many]

        def weigh(t: np.ndarray) -> np.ndarray:
            return log_seatings(c, t, discount) + t * (log_discount - log_total) + _log_gamma(a + t) + _log_gamma(b + t)

        low, high = np.zeros(len(c)), np.log(c)
        for _ in range(40):
            left, right = low + (high - low) / 3, high - (high - low) / 3
            rising = weigh(np.exp(left)) < weigh(np.exp(right))
            low, high = np.where(rising, left, low), np.where(rising, high, right)
        mode = np.exp((low + high) / 2)
        step = np.maximum(0.5, mode * 0.02)
        inside = np.clip(mode, 1 + step, np.maximum(c - step, 1 + step))
        bend = (2 * weigh(inside) - weigh(inside - step) - weigh(inside + step)) / step**2
        drawn = mode + rng.standard_normal(len(c)) / np.sqrt(np.maximum(bend, 1 / mode**2))
        tables[many] = np.clip(np.rint(drawn), 1, c)
    return tables
