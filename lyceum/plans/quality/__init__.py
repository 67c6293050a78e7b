"""Data quality checks on the inputs: malformed lines, late rows, orphan keys and hot keys."""
