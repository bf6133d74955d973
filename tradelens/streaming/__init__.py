"""Structured Streaming jobs (CSV load, running totals, current corrections,
daily revision counts) and the exactly-once table sinks they write with."""
