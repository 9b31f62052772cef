"""Condition co-occurrence and patient similarity analysis."""
