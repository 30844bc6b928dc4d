"""Preparation of text corpora for training language models: scoring, scanning, deduplication and packing."""
