"""Data sources and sinks: schemas, topics, stored tables and raw log parsers."""
