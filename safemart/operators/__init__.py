"""DataFrame operators: cleaning, safe tables, quality, privacy checks, marts and insights."""
