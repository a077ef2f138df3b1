"""Scoring and prediction models trained on the cleaned tables."""
