"""Dimension table maintenance jobs and lookups."""
