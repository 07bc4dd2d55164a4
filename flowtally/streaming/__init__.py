"""Structured Streaming jobs: watermarked sources, windowed aggregations and exactly-once sinks."""
