"""Entity resolution: find IDs that refer to the same company or person."""
