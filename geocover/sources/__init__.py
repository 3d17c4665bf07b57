"""Table readers, sinks and ingestion of stored service responses."""
