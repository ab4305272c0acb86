"""Data sinks: Parquet tables with retry-safe writes, and the shared result tables."""
