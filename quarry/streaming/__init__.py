"""Structured Streaming sources, a checkpointed runner and the streaming jobs."""
