"""Data sources and sinks: Parquet folders, CSV extracts, databases and the warehouse."""
