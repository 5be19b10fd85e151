"""tradewatch: trade surveillance on Spark.

Reads equity trades from a topic or a stored log, cleans them, compares each trade with its
trader's typical size and its symbol's typical price within its run, scores it against
configurable rules, finds matching buy/sell pairs, and builds trade-level and trader-level risk
reports guarded by data-quality checks. Every step is a DataFrame transformation, so the same
functions serve batch jobs and Structured Streaming.

Entry points:

- ``tradewatch.plans``: jobs over a folder of tables, each ``job(spark, data_dir)``;
  ``python -m tradewatch list`` names them.
- ``tradewatch.streaming.ingest.run_ingest``: drain a topic stream into run-partitioned tables.
- ``tradewatch.plans.reporting.refresh_reports``: rebuild the reports and run the data checks.
- ``tradewatch.operators``: the DataFrame operators the jobs are built from.
"""

from tradewatch.config import RuleConfig

__all__ = ["RuleConfig"]
