"""Corpus preparation for language-model training: sharding, cleaning, de-duplication, scoring and packing."""
