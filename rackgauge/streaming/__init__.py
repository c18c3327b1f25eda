"""Structured Streaming jobs that consume the topic, each resuming from its own lake checkpoint."""
