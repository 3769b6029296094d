"""Readers: named Parquet tables, raw text bytes and adjacency text."""
