"""Severity grades and the signed notional."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def risk_level(score: Column) -> Column:
    """Trade severity from its risk score: 3 or more HIGH, 2 MEDIUM, 1 LOW, else CLEAN."""
    return (
        F.when(score >= 3, F.lit("HIGH"))
        .when(score == 2, F.lit("MEDIUM"))
        .when(score == 1, F.lit("LOW"))
        .otherwise(F.lit("CLEAN"))
    )


def trader_tier(rate_pct: Column) -> Column:
    """Trader tier from the rounded suspicious-label rate in percent."""
    return (
        F.when(rate_pct >= 20, F.lit("HIGH RISK"))
        .when(rate_pct >= 10, F.lit("MEDIUM RISK"))
        .when(rate_pct >= 5, F.lit("LOW RISK"))
        .otherwise(F.lit("CLEAN"))
    )


def signed_notional(side: Column, quantity: Column, price: Column) -> Column:
    """quantity * price for a side exactly 'BUY', its negative for exactly 'SELL', else NULL."""
    notional = quantity * price
    return F.when(side == "BUY", notional).when(side == "SELL", notional * F.lit(-1))
