"""Readers for YAML price files, CSV sector lists and Parquet tables."""
