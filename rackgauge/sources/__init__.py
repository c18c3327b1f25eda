"""Data sources and sinks: input tables, the topic, the lake and scratch storage."""
