"""Structured Streaming jobs: watched landing folders, exactly-once sinks and keyed state."""
