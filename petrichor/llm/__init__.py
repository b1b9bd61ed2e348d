"""Preparation of text corpora for training: cleaning, duplicates, scans, mixing, sharding and packing."""
