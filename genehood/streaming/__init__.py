"""Incremental runs with Structured Streaming: new files update the result tables."""
