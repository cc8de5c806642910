"""Preparing text corpora for language-model training: language, duplicates, leaks, personal data, packing and more."""
