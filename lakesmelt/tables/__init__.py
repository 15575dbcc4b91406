"""Refresh, append, merge and maintenance operations for catalog tables."""
