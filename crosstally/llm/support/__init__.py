"""Shared corpus utilities: tokenisation, hashing, Arrow batches, counts, connected components."""
