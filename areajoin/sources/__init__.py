"""Table sources and sinks: Parquet directories, the session catalog, JDBC and text files."""
