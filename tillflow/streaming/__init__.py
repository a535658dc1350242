"""Incremental jobs. Each run processes new input, writes its output exactly once, and stops."""
