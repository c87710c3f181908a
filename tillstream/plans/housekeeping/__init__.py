"""Table maintenance: retention, compaction, export and deduplication."""
