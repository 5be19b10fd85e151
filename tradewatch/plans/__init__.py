"""Jobs: each reads tables from a data folder and returns (or writes) a result.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds the tables as
``<name>.parquet``; jobs that write tables put them in a fresh folder under the session's
checkpoint folder and return what they wrote.
"""
