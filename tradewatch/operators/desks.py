"""Desks whose name is spelled in several ways, brought under one name."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tradewatch.config import DEFAULT_RULES
from tradewatch.operators.stats import attach_group_stats
from tradewatch.session import materialize


@F.pandas_udf(StringType())
def _decomposed(text: pd.Series) -> pd.Series:
    return text.map(lambda t: unicodedata.normalize("NFD", t), na_action="ignore")


def spelling_key(name: str) -> Column:
    """Equal for names that differ only by case, white space or accents; NULL for NULL."""
    return F.lower(F.regexp_replace(_decomposed(name), r"(?U)[\s\p{M}]+", ""))


def with_merged_desks(trades: DataFrame, max_broadcast_rows: int = DEFAULT_RULES.max_broadcast_rows) -> DataFrame:
    """``trades`` with each trader_desk replaced by the most frequent spelling of that desk in them.

    Ties go to the smallest spelling in binary order, and NULL stays a desk of its own. Only the
    distinct spellings are compared, not the trades.
    """
    spellings = trades.filter("trader_desk IS NOT NULL").groupBy("trader_desk").agg(F.count("*").alias("n"))
    spellings = materialize(spellings.withColumn("key", spelling_key("trader_desk")))
    names = spellings.groupBy("key").agg(F.min(F.struct(-F.col("n"), "trader_desk"))["trader_desk"].alias("merged_desk"))
    merged = spellings.join(names, "key").select("trader_desk", "merged_desk")
    named = attach_group_stats(trades, merged, ["trader_desk"], max_broadcast_rows)
    return named.withColumn("trader_desk", F.col("merged_desk")).select(*trades.columns)
