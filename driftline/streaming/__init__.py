"""Structured Streaming jobs: landing, taps, event-time window counts and dedup."""
