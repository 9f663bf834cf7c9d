"""Structured Streaming pipelines over the tick topic and landed vendor responses."""
