"""Preparing text for training language models: cleaning, deduplication, packing and encoding."""
