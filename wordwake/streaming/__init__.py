"""Structured Streaming jobs. Each can be stopped and restarted without double counting."""
