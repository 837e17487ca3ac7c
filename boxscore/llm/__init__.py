"""Operators for preparing documents as training data for language models."""
