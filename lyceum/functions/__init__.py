"""Shared column expressions for parsing dirty text consistently across jobs."""
