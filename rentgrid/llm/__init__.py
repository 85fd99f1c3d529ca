"""Preparation of text and embedding collections for language-model training."""
