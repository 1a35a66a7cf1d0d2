"""Read-only reports. Each takes a SparkSession and a directory or table source, and returns a DataFrame."""
