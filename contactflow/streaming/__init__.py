"""Incremental usage counts: a Structured Streaming job and a batch upsert store."""
