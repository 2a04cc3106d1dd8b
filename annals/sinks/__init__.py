"""File-based tables with partition-level overwrites."""
