"""Structured Streaming jobs over raw order tables, with exactly-once micro-batch sinks."""
