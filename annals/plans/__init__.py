"""ETL jobs for unpacking, loading, backfilling and exporting data."""
