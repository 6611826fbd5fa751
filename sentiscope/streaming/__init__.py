"""Structured Streaming jobs: new URLs, page index, retry status and review scoring."""
