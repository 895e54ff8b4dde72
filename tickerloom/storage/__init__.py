"""Output storage: published Parquet tables, CSV exports, SQL databases and scratch space."""
