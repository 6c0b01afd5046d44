"""Preparing text corpora for training: cleaning, deduplication, mixing, tokenizing and packing."""
