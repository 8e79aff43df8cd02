"""Structured Streaming jobs and the idempotent micro-batch sinks they write
through."""
