"""Structured Streaming jobs: sources with declared schemas, exactly-once
batch sinks, windowed aggregations and custom keyed state."""
