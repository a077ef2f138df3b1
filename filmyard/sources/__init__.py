"""Readers for input tables and for raw files in landing directories."""
