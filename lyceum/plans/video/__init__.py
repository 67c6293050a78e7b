"""Summaries and analyses of video viewing."""
