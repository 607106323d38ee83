"""Table sources and sinks: explicit-schema Parquet reads and idempotent writes."""
