"""Helpers for comparing a DataFrame with rows computed another way."""
