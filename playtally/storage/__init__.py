"""Storage for job outputs in plain, append-only Parquet directories."""
