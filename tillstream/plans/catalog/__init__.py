"""Product catalogue views, event enrichment and reconciliation."""
