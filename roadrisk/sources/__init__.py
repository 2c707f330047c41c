"""Table schemas, readers, writers and ingestion with quarantine."""
