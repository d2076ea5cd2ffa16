"""Readers and writers: landing tables, JSON Lines files and the request fetcher."""
