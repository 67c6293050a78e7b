"""Summaries and analyses of exams, papers and questions."""
