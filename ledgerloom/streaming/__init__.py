"""Structured Streaming jobs: archive landing, live power report, hourly totals."""
