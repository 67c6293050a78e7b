"""Learner-level reports and models spanning videos, exams and devices."""

from datetime import date

# Default train/test split: models train on data before this date and are evaluated on data from this date onward.
MODEL_CUTOFF = date(2025, 2, 24)
