"""Structured Streaming jobs that keep published tables current.

Corrections arrive months late, so there is no watermark. State lives in the published tables, laid
out by month and bucket of stocks, and a micro-batch reads and rewrites only the cells that it
touches. Results do not depend on how input is ordered or split into batches.
"""
