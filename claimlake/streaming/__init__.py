"""Structured Streaming: claim lines as keyed messages, streamed curation and reporting."""
