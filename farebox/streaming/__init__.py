"""Structured Streaming sinks and runners shared by the streaming jobs."""
