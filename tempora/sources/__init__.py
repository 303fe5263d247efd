"""Readers and writers: parquet tables, raw text feeds and text outputs."""
