"""Preparation of text corpora for training: deduplication, scanning, scoring, mixing, encoding, sharding."""
