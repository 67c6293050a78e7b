"""Lyceum: a PySpark data warehouse for an online learning site."""

__version__ = "0.1.0"
