"""Readers and writers: delimited text, Parquet trees, relational extracts and paged JSON."""
