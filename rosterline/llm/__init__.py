"""Preparing training text: filtering, deduplication, mixing, tokenizing, extraction, archives and privacy."""
