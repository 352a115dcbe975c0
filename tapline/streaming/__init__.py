"""Structured Streaming versions of the model's loads."""
