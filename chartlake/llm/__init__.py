"""Preparing text for training language models: score, filter, deduplicate, pack, archive and search."""
