"""Preparing text corpora for language-model training: de-duplication, filtering, scanning, sharding, mixing, packing."""
