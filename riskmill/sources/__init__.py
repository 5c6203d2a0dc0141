"""Data sources: explicit schemas and readers for tables, text files, shards and the message feed."""
