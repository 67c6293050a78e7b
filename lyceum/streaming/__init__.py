"""Structured Streaming support: job configuration, event-time windows and state across micro-batches."""
