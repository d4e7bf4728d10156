"""Readers of stored tables and landed sheets, and writers of exports."""
