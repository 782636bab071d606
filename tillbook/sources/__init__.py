"""Readers and writers for input tables, delivered files, CSV extracts and warehouse tables."""
