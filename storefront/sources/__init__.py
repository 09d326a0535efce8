"""Readers and writers of the shop tables: typed loading, clean ingest and merges."""
