"""Jobs over the order-event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradewatch.operators.orders import order_lifecycles
from tradewatch.session import scratch_root
from tradewatch.sources.topic import table_path


def order_lifecycle(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Every order rebuilt from its events, with what was executed and withdrawn and how it ended.

    The orders, and the events of those that don't add up, are written under ``root`` (by default a new folder).
    """
    root = root or scratch_root(spark, "order_lifecycle")
    events = spark.read.parquet(table_path(data_dir, "order_events"))
    order_lifecycles(events).write.mode("overwrite").parquet(f"{root}/orders")
    orders = spark.read.parquet(f"{root}/orders")
    broken = orders.filter("status = 'BROKEN'").select("order_id")
    events.join(broken, "order_id", "left_semi").write.mode("overwrite").parquet(f"{root}/broken_order_events")
    return orders
