"""Data sources: Parquet tables, text file directories, ordered replays and message topics."""
