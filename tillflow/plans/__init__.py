"""DataFrame transforms that define each layer's tables, shared by batch and streaming jobs."""
