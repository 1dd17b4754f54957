"""Replay-safe sinks for the result tables."""
