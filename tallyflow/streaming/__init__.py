"""Structured Streaming sources, operators, replay-safe sinks and jobs."""
