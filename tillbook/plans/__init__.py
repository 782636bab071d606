"""Idempotent batch jobs that operate on paths and are run by a scheduler."""
