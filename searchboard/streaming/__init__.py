"""Structured Streaming: running aggregates, replay of stored records, job runners."""
