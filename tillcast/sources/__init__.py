"""Readers and writers for feeds, delivered files, models and result tables."""
