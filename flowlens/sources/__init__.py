"""Sources and sinks: declared schemas, Parquet tables, text files, databases and the outbox."""
