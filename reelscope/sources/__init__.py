"""Table sources and sinks: Parquet tables, '::'-delimited text files, raw catalog lines."""
