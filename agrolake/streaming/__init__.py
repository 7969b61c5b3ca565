"""Continuous versions of the loads, on Structured Streaming."""
