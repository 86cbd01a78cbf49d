"""Continuous maintenance of the clean tables from delivery streams."""
