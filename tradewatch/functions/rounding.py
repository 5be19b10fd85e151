"""Decimal rounding of a double by its exact binary value."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134_217_729.0  # 2**27 + 1, splits a double into two 26-bit halves (Veltkamp)


def round_half_up(x: Column, decimals: int = 2) -> Column:
    """Round a non-negative double to ``decimals`` places, halves up, by its exact binary value.

    0.575 is stored as 0.57499999999999995559..., so it rounds to 0.57, as exact decimal
    arithmetic on the stored value would. Spark's ``round`` rounds the shortest decimal text of
    the double instead (0.575 -> 0.58), which is why it is not used.

    The product x * 10**decimals is split into its rounded value p and its exact rounding error
    e with Dekker's two-product; the exact product p + e then decides the direction at a tie.
    Everything stays in JVM-side double arithmetic. ``decimals`` must be at most 7.
    """
    if not 0 <= decimals <= 7:
        raise ValueError("decimals must be between 0 and 7")
    scale = float(10**decimals)
    c = x * F.lit(_SPLITTER)
    x_hi = c - (c - x)
    x_lo = x - x_hi
    p = x * F.lit(scale)
    err = (x_hi * F.lit(scale) - p) + x_lo * F.lit(scale)
    base = F.floor(p)
    d = p - base - F.lit(0.5)
    up = (d > 0) | ((d == 0) & (err >= 0))
    rounded = F.when(up, base + F.lit(1)).otherwise(base).cast("double") / F.lit(scale)
    return F.when(x.isNull() | F.isnan(x), x).otherwise(rounded)
