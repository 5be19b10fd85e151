"""Sources and sinks: the trade topic (Kafka or a file archive of it) and the Parquet tables."""
