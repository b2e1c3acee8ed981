"""Generic operators: deduplication, running aggregates, watermarks and joins."""
