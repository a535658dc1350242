"""Data quality audits for what the pipeline silently drops, deduplicates or converts to null."""
