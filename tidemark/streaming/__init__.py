"""Structured Streaming jobs: continuous replication and the current-state tables."""
