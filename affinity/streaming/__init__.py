"""Structured Streaming versions of the change-event and receipt jobs."""
