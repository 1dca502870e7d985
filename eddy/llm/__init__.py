"""Operators for preparing training text at scale: deduplication, filtering,
language identification, mixing, sharding, tokenisation and packing."""
