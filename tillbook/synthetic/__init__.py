"""Synthetic retail data at any scale. Output is deterministic for a given seed on any cluster."""
