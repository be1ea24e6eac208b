"""Readers, writers and declared schemas of the raw and curated tables."""
