"""Preparation of training text: duplicates, leaks, quality, licences, token counts, mixing and shards."""
