"""Prepare text corpora for training: filter, deduplicate, scan, mix and pack documents.

Nothing else in the library depends on this subpackage.
"""
