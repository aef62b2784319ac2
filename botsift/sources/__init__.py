"""Readers and writers for bundles, unbundled files, collections, databases and Parquet tables."""
