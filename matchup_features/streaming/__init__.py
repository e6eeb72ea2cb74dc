"""Continuous maintenance of the feature snapshots with Structured Streaming."""
