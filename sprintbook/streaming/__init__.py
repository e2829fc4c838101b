"""Structured Streaming jobs: admission as requests arrive, the live booking view, counts."""
