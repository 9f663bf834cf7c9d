"""Operators that prepare text corpora for training: measure, deduplicate, redact, mix, encode."""
