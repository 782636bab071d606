"""Upsert new and corrected order lines, and report the resulting changes.

Each update contains the full row. For each row id, the update with the latest ``changed_at`` takes
precedence regardless of arrival order, with ties broken by the highest ``update_id``.
"""
