"""Change tracking and incremental table updates across releases."""
