"""Data sources and sinks: till files, file-based tables, databases and scratch storage."""
