"""Preparation of text corpora for language-model training: repeats, quality, mixing, tokens."""
