"""Structured Streaming sinks and pipelines."""
