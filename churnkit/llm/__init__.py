"""Corpus preparation for language-model training: filtering, near-duplicate
removal, token counting, packing, storing, searching and sharding."""
