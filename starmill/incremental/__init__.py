"""Incremental updates to stored tables without a full refresh. Every step is idempotent."""
