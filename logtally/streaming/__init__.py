"""Structured Streaming versions of the log jobs, idempotent across replays and restarts."""
